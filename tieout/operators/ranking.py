"""Ranks and running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.storage import checkpoint_to_table


def rank_with_totals(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` and the ``running_total`` and ``group_total`` of ``amount_col``.

    A window over the whole group would sort it in a single task. Instead, rows are range
    partitioned, ranked within each partition, and offset by the totals of preceding partitions.
    ``order`` must have no ties, and ``group_cols`` must not contain nulls.
    """
    # Range boundaries are sampled, so checkpoint to give both reads the same partition IDs.
    partitioned_df = checkpoint_to_table(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = (
        partitioned_df.groupBy(partition_keys)
        .agg(F.count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            *partition_keys,
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("_rows_before"),
            (F.sum("_amount").over(offset_window) - F.col("_amount")).alias(
                "_amount_before"
            ),
            F.sum("_amount").over(Window.partitionBy(*group_cols)).alias("group_total"),
        )
    )
    local_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets, partition_keys).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(local_window)).alias("rank"),
        (F.col("_amount_before") + F.sum(amount_col).over(local_window)).alias(
            "running_total"
        ),
        "group_total",
    )
