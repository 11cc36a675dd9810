"""Compare two tables on shared keys and flag the metrics that differ."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import all_of
from tieout.functions.numbers import TOTAL_TYPE, zero_if_null, total

FLAG = "hasDiff"


@dataclass(frozen=True)
class ComparisonSpec:
    """Configuration for comparing two tables.

    Attributes:
        keys: The join key columns.
        metrics: The numeric columns to compare.
        attributes: Columns passed through from each side, but not joined on or compared.
        tolerance: A metric matches if its absolute difference is strictly below this.
        suffixes: The suffixes for the left and right columns in the result.
        metric_type: The Spark type used to compute differences.
    """

    keys: tuple[str, ...]
    metrics: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    tolerance: Decimal = Decimal("0.01")
    suffixes: tuple[str, str] = ("_left", "_right")
    metric_type: str = TOTAL_TYPE

    def __post_init__(self) -> None:
        names = [*self.keys, *self.metrics, *self.attributes]
        if not self.keys or not self.metrics:
            raise ValueError("a comparison needs at least one key and one metric")
        if len(set(names)) < len(names):
            raise ValueError(f"a column is named twice among {names}")
        if self.tolerance <= 0:
            raise ValueError("the tolerance must be positive, or no row could match")

    def per(self, *keys: str) -> ComparisonSpec:
        """Return a copy with ``keys`` prepended to the join keys."""
        return replace(self, keys=(*keys, *self.keys))

    def left(self, column: str) -> str:
        return column + self.suffixes[0]

    def right(self, column: str) -> str:
        return column + self.suffixes[1]

    @property
    def side_metrics(self) -> list[str]:
        """The suffixed metric column names, left side first."""
        return [metric + suffix for suffix in self.suffixes for metric in self.metrics]

    @property
    def differences(self) -> list[str]:
        return [f"{metric}_diff" for metric in self.metrics]

    @property
    def columns(self) -> list[str]:
        """The output columns in order: keys, left side, right side, differences, flag."""
        value_cols = (*self.attributes, *self.metrics)
        suffixed_cols = [
            column + suffix for suffix in self.suffixes for column in value_cols
        ]
        return [*self.keys, *suffixed_cols, *self.differences, FLAG]

    def agrees(self, differences: Iterable[Column | str] | None = None) -> Column:
        """Return whether all differences (default: ``self.differences``) are within tolerance."""
        differences = self.differences if differences is None else differences
        return all_of(
            F.abs(difference) < F.lit(self.tolerance) for difference in differences
        )

    def flag(self, differences: Iterable[Column | str] | None = None) -> Column:
        """Return the mismatch flag column: 0 if all differences are within tolerance, else 1."""
        return F.when(self.agrees(differences), 0).otherwise(1).alias(FLAG)


def is_mismatch() -> Column:
    """Return whether a comparison row is flagged as a mismatch."""
    return F.col(FLAG) == 1


def compare(left: DataFrame, right: DataFrame, spec: ComparisonSpec) -> DataFrame:
    """Full outer join two tables and flag the rows whose metrics differ.

    Missing metrics count as 0, so a one-sided row of zeros matches. Null keys never join.
    A key with m rows on the left and n on the right produces m * n rows; use
    ``compare_lines`` to get one row per key.
    """
    joined_df = align(left, right, spec, (*spec.attributes, *spec.metrics))
    return with_differences(joined_df, spec).select(spec.columns)


def align(
    left: DataFrame, right: DataFrame, spec: ComparisonSpec, value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on the keys, keeping a suffixed copy of ``value_cols`` from each side."""
    left, right = (
        df.select(
            *spec.keys, *[F.col(column).alias(column + suffix) for column in value_cols]
        )
        for df, suffix in zip((left, right), spec.suffixes)
    )
    return left.join(right, list(spec.keys), "full")


def with_differences(joined_df: DataFrame, spec: ComparisonSpec) -> DataFrame:
    """Fill null metrics with 0, then add the differences (left - right) and the mismatch flag."""
    filled = {
        name: zero_if_null(name).cast(spec.metric_type) for name in spec.side_metrics
    }
    differences = {
        name: F.col(spec.left(metric)) - F.col(spec.right(metric))
        for name, metric in zip(spec.differences, spec.metrics)
    }
    return (
        joined_df.withColumns(filled)
        .withColumns(differences)
        .withColumn(FLAG, spec.flag())
    )


def compare_lines(
    lines: DataFrame, is_left: Column, spec: ComparisonSpec, *extra: Column
) -> DataFrame:
    """Aggregate the unioned lines of both sides into one row per key, with a mismatch flag.

    This uses a single aggregation instead of a join, so map-side partial aggregation handles hot
    keys. Null keys form their own group. The ``extra`` aggregates come last in the result.

    The differences are summed directly and the right side is derived from them, so Spark can
    prune half of the sums when the caller selects only the differences.
    """
    aggregates, right_sums = [], {}
    for metric, difference in zip(spec.metrics, spec.differences):
        amount = F.col(metric)
        aggregates.append(total(F.when(is_left, amount)).alias(spec.left(metric)))
        aggregates.append(
            total(F.when(is_left, amount).otherwise(-amount)).alias(difference)
        )
        right_sums[spec.right(metric)] = F.col(spec.left(metric)) - F.col(difference)
    totals = lines.groupBy(*spec.keys).agg(*aggregates, *extra)
    extra_cols = totals.columns[len(spec.keys) + len(aggregates) :]
    return totals.withColumns(right_sums).select(
        *spec.keys, *spec.side_metrics, *spec.differences, spec.flag(), *extra_cols
    )
