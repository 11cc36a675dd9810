"""Helpers for combining boolean columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Check whether the condition is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def first_matching_label(
    rules: Iterable[tuple[str | None, Column]], default: str | None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    (label, condition), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
