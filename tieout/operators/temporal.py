"""Point-in-time comparisons of metrics that change as rows arrive.

Each value is stored once with its validity period, from ``valid_from`` (inclusive) to ``valid_to``
(exclusive). This allows many overlapping runs to be evaluated in a single pass, instead of reading
and shuffling the input once per run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.logic import is_false_or_null
from tieout.operators.compare import ComparisonSpec, align, with_differences


def valid_at(timestamp: Column) -> Column:
    """Check whether a row is valid at ``timestamp``. A null ``valid_to`` is open-ended."""
    return (F.col("valid_from") <= timestamp) & is_false_or_null(
        F.col("valid_to") <= timestamp
    )


def running_totals(
    deltas: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Convert deltas, one per key and ``valid_from``, to running totals and add ``valid_to``."""
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {column: F.sum(column).over(cumulative_window) for column in amount_cols}
    return deltas.withColumns(
        {**totals, "valid_to": F.lead("valid_from").over(key_window)}
    )


def compare_over_time(
    left: DataFrame, right: DataFrame, spec: ComparisonSpec
) -> DataFrame:
    """Return each row that ``compare`` would produce at any time, once, with its validity period.

    Both inputs contain deltas: the metrics are increments applied at ``valid_from``, and all other
    columns identify the row they apply to. A row exists from its first delta onward.
    """
    value_cols = (*spec.attributes, *spec.metrics)
    passthrough_cols = (*value_cols, "valid_from", "valid_to", "opens_key")
    pairs = align(
        _build_versions(left, spec),
        _build_versions(right, spec),
        spec,
        passthrough_cols,
    )

    starts = [F.col(spec.left("valid_from")), F.col(spec.right("valid_from"))]
    ends = [F.col(spec.left("valid_to")), F.col(spec.right("valid_to"))]
    left_starts_first = (starts[0] < starts[1]) & F.col(spec.right("opens_key"))
    right_starts_first = (starts[1] < starts[0]) & F.col(spec.left("opens_key"))

    # A version that predates the other side's first version is unmatched until that one starts.
    unmatched_flags = F.when(
        left_starts_first | right_starts_first, F.lit([False, True])
    ).otherwise(F.lit([False]))
    is_unmatched = F.col("alone")
    masked_cols = {
        column + suffix: F.when(~is_unmatched | starts_first, F.col(column + suffix))
        for suffix, starts_first in zip(
            spec.suffixes, (left_starts_first, right_starts_first)
        )
        for column in value_cols
    }
    periods = pairs.withColumn("alone", F.explode(unmatched_flags)).withColumns(
        {
            **masked_cols,
            "valid_from": F.when(is_unmatched, F.least(*starts)).otherwise(
                F.greatest(*starts)
            ),
            "valid_to": F.least(*ends, F.when(is_unmatched, F.greatest(*starts))),
        }
    )
    comparison = with_differences(periods.filter(valid_at(F.col("valid_from"))), spec)
    return comparison.select(*spec.columns, "valid_from", "valid_to")


def _build_versions(deltas: DataFrame, spec: ComparisonSpec) -> DataFrame:
    """Compute one side's totals per period. The windows and downstream join share one shuffle."""
    row_keys = [
        name for name in deltas.columns if name not in (*spec.metrics, "valid_from")
    ]
    key_window = Window.partitionBy(*spec.keys).orderBy("valid_from")
    flagged_deltas = deltas.withColumn(
        "opens_key", F.row_number().over(key_window) == 1
    )
    return running_totals(flagged_deltas, row_keys, spec.metrics)
