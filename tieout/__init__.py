"""Reconcile metrics between two systems with Apache Spark."""

import sys

from pyspark import cloudpickle

from tieout.operators.cleanup import Cleanup, DropRows, Rewrite
from tieout.operators.compare import ComparisonSpec, compare, compare_lines

__all__ = [
    "Cleanup",
    "ComparisonSpec",
    "DropRows",
    "Rewrite",
    "compare",
    "compare_lines",
]

# Pickle the few Python helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
