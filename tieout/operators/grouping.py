"""Repartitioning for high-cardinality aggregations with almost as many groups as rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame

from tieout.session import MAX_PARTITIONS

ROWS_PER_TASK = 400_000


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Repartition by ``keys``, sizing the partition count for an aggregation over ``num_rows``.

    Spark partially aggregates each task's input, then coalesces shuffle partitions by compressed
    size, so high-cardinality keys can fill task memory in both stages. Grouping the result by
    these keys, or a superset, needs no further shuffle, and a larger input produces more tasks
    instead of larger ones. ``num_rows`` may be an upper bound: it does not affect results.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(max(ceil(num_rows / ROWS_PER_TASK), parallelism), MAX_PARTITIONS), *keys
    )
