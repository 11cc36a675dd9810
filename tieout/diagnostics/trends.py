"""Time-series diagnostics for reconciliation mismatches.

Every window here runs over daily aggregates, so partition size is bounded by the number of days
regardless of how large a site, channel or hotel is.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.numbers import sum_columns, total
from tieout.operators.compare import FLAG, is_mismatch
from tieout.operators.day_runs import calendar_window, find_consecutive_day_ranges
from tieout.plans import rules
from tieout.plans.lines import (
    read_cleaned_lines,
    key_counts,
    line_counts,
    missing_side,
    reconcile_by_key,
    signed_metric,
)
from tieout.plans.rules import CHANNEL_KEY, HOTEL_KEY, SERIES_KEY


def daily_match_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 30-day mismatch rates and the cumulative revenue gap per channel."""

    def rolling_mismatch_rate(days: int) -> Column:
        window = calendar_window(CHANNEL_KEY, 1 - days, 0)
        return F.sum("num_mismatches").over(window) / F.sum("num_keys").over(window)

    running_diff = F.sum("revenue_diff").over(
        calendar_window(CHANNEL_KEY, Window.unboundedPreceding, 0)
    )
    return (
        reconcile_by_key(spark, data_dir)
        .groupBy(*CHANNEL_KEY, "date")
        .agg(*key_counts(), *sum_columns("revenue_diff"))
        .withColumns(
            {
                "rate_7d": rolling_mismatch_rate(7),
                "rate_30d": rolling_mismatch_rate(30),
                "running_revenue_diff": running_diff,
            }
        )
    )


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing loads: consecutive days on which only one side has lines for a channel."""
    missing_days_df = (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*CHANNEL_KEY, "date")
        .agg(*line_counts(), total("revenue").alias("revenue"))
        .withColumn("missing_side", missing_side())
        .filter("missing_side IS NOT NULL")
    )
    ranges_df = find_consecutive_day_ranges(
        missing_days_df,
        [*CHANNEL_KEY, "missing_side"],
        F.sum(F.col("feed_lines") + F.col("fact_lines")).alias("other_lines"),
        F.sum("revenue").alias("other_revenue"),
    )
    metric_columns = ["num_days", "other_lines", "other_revenue"]
    return ranges_df.select(
        *CHANNEL_KEY, "first_day", "last_day", "missing_side", *metric_columns
    )


def mismatch_streaks(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Find mismatches that persist for at least ``min_days`` days in a row per hotel and label."""
    last_seen = F.max("date").over(Window.partitionBy(*SERIES_KEY))
    reconciled_df = reconcile_by_key(spark, data_dir).withColumn(
        "is_last", F.col("date") == last_seen
    )
    is_ongoing = F.bool_or("is_last").alias("is_ongoing")
    streaks_df = find_consecutive_day_ranges(
        reconciled_df.filter(is_mismatch()),
        SERIES_KEY,
        *sum_columns("revenue_diff"),
        is_ongoing,
    )
    return streaks_df.filter(F.col("num_days") >= min_days)


def gap_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 28,
    min_history: int = 7,
    deviations: int = 5,
) -> DataFrame:
    """Flag days on which a channel's revenue gap is an outlier relative to its trailing median.

    An outlier is more than ``deviations`` median absolute deviations (MAD) away. Medians are kept
    as the sum of the two middle values, deferring division so the comparison uses exact decimals.
    """

    def median_x2(values: Column) -> Column:
        sorted_values = F.array_sort(values)
        size = F.size(values)
        return F.get(sorted_values, F.shiftright(size - 1, 1)) + F.get(
            sorted_values, F.shiftright(size, 1)
        )

    def abs_deviation_x2(gap: Column) -> Column:
        return F.abs(2 * gap - F.col("median_x2"))

    history = F.collect_list("revenue_diff").over(
        calendar_window(CHANNEL_KEY, -history_days, -1)
    )
    deviation_x2 = abs_deviation_x2(F.col("revenue_diff"))
    is_anomaly = (deviation_x2 >= 2 * rules.BY_KEY.tolerance) & (
        2 * deviation_x2 > deviations * F.col("mad_x4")
    )
    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*CHANNEL_KEY, "date")
        .agg(total(signed_metric("revenue")).alias("revenue_diff"))
        .withColumn("history", history)
        .filter(F.size("history") >= min_history)
        .withColumn("median_x2", median_x2(F.col("history")))
        .withColumn("mad_x4", median_x2(F.transform("history", abs_deviation_x2)))
        .select(
            *CHANNEL_KEY,
            "date",
            "revenue_diff",
            (F.col("median_x2").cast("double") / 2).alias("median_diff"),
            (F.col("mad_x4").cast("double") / 4).alias("mad"),
            is_anomaly.alias("is_anomaly"),
        )
    )


def gap_change_points(
    spark: SparkSession, data_dir: str, *, min_dates: int = 5, min_score: int = 2
) -> DataFrame:
    """Detect the change point at which each hotel started or stopped mismatching.

    Each split of the hotel's dates into two segments of at least ``min_dates`` is scored by the
    variance it explains in the daily mismatch flag. The highest-scoring split is returned, with
    ties broken by the earliest date.
    """
    hotel_window = Window.partitionBy(*HOTEL_KEY).orderBy("date")
    preceding_window = hotel_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = hotel_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n1, n2, k1, k2 = (F.col(name).cast("double") for name in ("n1", "n2", "k1", "k2"))
    splits_df = (
        reconcile_by_key(spark, data_dir)
        .groupBy(*HOTEL_KEY, "date")
        .agg(F.max(FLAG).alias("is_bad"))
        .withColumns(
            {
                "n1": F.count("*").over(preceding_window),
                "k1": F.sum("is_bad").over(preceding_window),
                "n2": F.count("*").over(full_window)
                - F.count("*").over(preceding_window),
                "k2": F.sum("is_bad").over(full_window)
                - F.sum("is_bad").over(preceding_window),
            }
        )
        .filter(F.least(n1, n2) >= min_dates)
        .select(
            *HOTEL_KEY,
            F.col("date").alias("change_day"),
            (k1 / n1).alias("rate_before"),
            (k2 / n2).alias("rate_after"),
            F.try_divide((n1 * k2 - n2 * k1) ** 2, n1 * n2 * (n1 + n2)).alias("score"),
        )
    )
    score_rank = F.row_number().over(
        Window.partitionBy(*HOTEL_KEY).orderBy(F.desc("score"), "change_day")
    )
    ranked_df = splits_df.filter(F.col("score") >= min_score).withColumn(
        "place", score_rank
    )
    return ranked_df.filter("place = 1").drop("place")
