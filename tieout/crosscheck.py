"""DuckDB reference queries that the tests use to verify each job's output.

Each statement is stored in the ``sql`` directory of its job's package and reads the input tables as
views of the same names. A ``-- uses: a, b`` line declares other statements that it reads as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_crosscheck_names() -> set[str]:
    """Return the names of all statements, including those for intermediate results."""
    return set(_load_statements())


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by ``name``."""
    declarations = re.findall(
        r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE
    )
    dependencies = [
        dep
        for line in declarations
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
