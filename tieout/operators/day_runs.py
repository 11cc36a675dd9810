"""Consecutive date ranges (gaps and islands) and calendar-day windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def find_consecutive_day_ranges(
    df: DataFrame, partition_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``first_day``, ``last_day`` and ``num_days`` for each maximal run of consecutive days.

    ``df`` must have one row per ``partition_cols`` and ``date``, so the size of each window
    partition is bounded by the number of days.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("date")
    )
    return (
        df.withColumn("run", F.unix_date("date") - row_number)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").cast("int").alias("num_days"),
            *aggregates,
        )
        .drop("run")
    )


def calendar_window(partition_cols: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` days after the current row's ``date``."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("date"))
        .rangeBetween(start, end)
    )
