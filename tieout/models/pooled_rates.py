"""Per-group rates with partial pooling, which shrinks small groups toward their parent's rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.numbers import zero_if_null, sum_columns
from tieout.storage import checkpoint_to_table


def with_pooled_rate(
    scoring_df: DataFrame,
    train_df: DataFrame,
    levels: Sequence[Sequence[str]],
    prior_exposure: float,
) -> DataFrame:
    """Add ``rate``, the smoothed training ``outcome`` per ``exposure`` for each row's group.

    Each level adds grouping columns. A group's estimate combines its own totals with
    ``prior_exposure`` at the parent group's rate, so an unseen group falls back to that rate.
    The rate is null if there are no training rows.

    Training is a single aggregation of exact sums. It needs no iteration, and the result is
    independent of row order and partitioning.
    """
    level_cols = [column for level in levels for column in level]
    leaf_totals = checkpoint_to_table(
        train_df.groupBy(level_cols).agg(*sum_columns("outcome", "exposure"))
    )
    global_rate_df = leaf_totals.select(
        F.try_divide(F.sum("outcome").cast("double"), F.sum("exposure"))
    )
    rates_df = scoring_df.withColumn(
        "rate", F.lit(global_rate_df.first()[0]).cast("double")
    )
    group_cols: list[str] = []
    for level in levels:
        group_cols += level
        outcome = zero_if_null("group_outcome") + prior_exposure * F.col("rate")
        group_totals = leaf_totals.groupBy(group_cols).agg(
            F.sum("outcome").alias("group_outcome"),
            F.sum("exposure").alias("group_exposure"),
        )
        rates_df = rates_df.join(group_totals, group_cols, "left").select(
            *scoring_df.columns,
            (outcome / (zero_if_null("group_exposure") + prior_exposure)).alias("rate")
        )
    return rates_df
