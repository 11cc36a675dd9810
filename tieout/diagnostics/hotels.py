"""Hotel-level diagnostics: share of mismatched revenue, date lag and multiplicative bias."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.numbers import zero_if_null, sum_columns, total
from tieout.operators.compare import is_mismatch
from tieout.operators.day_runs import calendar_window
from tieout.operators.ranking import rank_with_totals
from tieout.plans.lines import read_cleaned_lines, is_feed, key_counts, reconcile_by_key
from tieout.plans.rules import HOTEL_KEY


def hotel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's hotels by gross revenue difference, with their cumulative share of it."""
    mismatched_revenue = F.when(is_mismatch(), F.col("revenue_diff"))
    hotels = (
        reconcile_by_key(spark, data_dir)
        .groupBy(*HOTEL_KEY)
        .agg(
            *key_counts(),
            total(mismatched_revenue).alias("net_revenue_diff"),
            total(F.abs(mismatched_revenue)).alias("gross_revenue_diff"),
            F.max(F.when(is_mismatch(), F.col("date"))).alias("last_mismatch_day"),
        )
    )
    sort_order = [F.desc("gross_revenue_diff"), F.asc("hotelCode")]
    share = F.try_divide(
        F.col("running_total").cast("double"), F.col("group_total").cast("double")
    )
    return rank_with_totals(
        hotels, ["site_id"], sort_order, "gross_revenue_diff"
    ).select(
        *hotels.columns,
        F.col("rank").alias("hotel_rank"),
        share.alias("cumulative_share"),
    )


def hotel_day_lag(spark: SparkSession, data_dir: str, *, max_lag: int = 3) -> DataFrame:
    """Find hotels whose revenue gap more than halves when their feed dates are shifted."""
    lags = range(-max_lag, max_lag + 1)
    daily_revenue = (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*HOTEL_KEY, "date")
        .agg(
            total(F.when(is_feed(), F.col("revenue"))).alias("feed"),
            total(F.when(~is_feed(), F.col("revenue"))).alias("facts"),
        )
    )
    shifted_revenues = [
        zero_if_null(F.first("feed").over(calendar_window(HOTEL_KEY, lag, lag)))
        for lag in lags
    ]

    def score_lag(index: int, lag: int) -> Column:
        # Feed revenue shifted to a date with no row is compared with 0, so it counts in full.
        shifted_feed = F.col("moved")[index]
        gap = F.sum(
            F.abs(shifted_feed - F.col("facts")) - F.abs(shifted_feed) + F.abs("feed")
        )
        tiebreaker = F.lit(2 * abs(lag) + (lag < 0))
        return F.struct(
            gap.alias("gap"), tiebreaker.alias("preference"), F.lit(lag).alias("lag")
        )

    best_shift = F.array_min(
        F.array([score_lag(index, lag) for index, lag in enumerate(lags)])
    )
    return (
        daily_revenue.withColumn("moved", F.array(shifted_revenues))
        .groupBy(*HOTEL_KEY)
        .agg(
            best_shift["lag"].alias("lag_days"),
            F.sum(F.abs(F.col("feed") - F.col("facts"))).alias("gap_unshifted"),
            best_shift["gap"].alias("gap_shifted"),
        )
        .filter("2 * gap_shifted < gap_unshifted")
    )


def hotel_bias_fit(
    spark: SparkSession, data_dir: str, *, min_keys: int = 10
) -> DataFrame:
    """Fit each hotel's feed revenue as a multiple of its warehouse revenue.

    A slope or median ratio away from 1 with a good fit suggests a currency or tax factor. The
    exact median is computed from the counts of distinct ratios, as most keys share the same ratio.
    """
    x = F.col("revenue_pm").cast("double")
    y = F.col("revenue_enterprise").cast("double")
    ratios = (
        reconcile_by_key(spark, data_dir)
        .filter("revenue_pm > 0 AND revenue_enterprise > 0")
        .groupBy(*HOTEL_KEY, (y / x).alias("ratio"))
        .agg(
            F.count("*").alias("num_keys"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            F.sum(y * y).alias("yy"),
        )
    )
    hotel_window = Window.partitionBy(*HOTEL_KEY)
    total_keys = F.sum("num_keys").over(hotel_window)
    cumulative_keys = F.sum("num_keys").over(hotel_window.orderBy("ratio"))
    is_median = total_keys.between(
        2 * (cumulative_keys - F.col("num_keys")), 2 * cumulative_keys
    )
    xx, xy, yy = F.sum("xx"), F.sum("xy"), F.sum("yy")
    return (
        ratios.withColumn("middle_ratio", F.when(is_median, F.col("ratio")))
        .groupBy(*HOTEL_KEY)
        .agg(
            *sum_columns("num_keys"),
            (xy / xx).alias("slope"),
            F.avg("middle_ratio").alias("median_ratio"),
            F.least(xy * xy / (xx * yy), F.lit(1.0)).alias("fit"),
        )
        .filter(F.col("num_keys") >= min_keys)
    )
