"""Discover the library's jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("tieout.plans", "tieout.diagnostics", "tieout.models", "tieout.streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    jobs_by_name = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _has_job_signature(member)
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def _has_job_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
