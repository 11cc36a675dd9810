"""Fast checks that use mergeable sketches or a subset of the data instead of a full comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.numbers import total
from tieout.plans import rules
from tieout.plans.lines import (
    read_cleaned_lines,
    is_feed,
    line_counts,
    missing_side,
    reconcile_by_key,
)
from tieout.plans.rules import CHANNEL_KEY, KEY
from tieout.storage import checkpoint_to_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
# 2**14 entries give both the HyperLogLog and Theta sketches a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each channel's absolute revenue mismatches, to help tune tolerances.

    The sketch uses doubles, so each estimate is mapped back to the corresponding exact difference.
    """
    gaps_df = checkpoint_to_table(
        reconcile_by_key(spark, data_dir)
        .select(*CHANNEL_KEY, F.abs("revenue_diff").alias("gap"))
        .filter(F.col("gap") >= rules.BY_KEY.tolerance)
    )
    gap_as_double = F.col("gap").cast("double")
    approx_quantiles = F.percentile_approx(
        gap_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Materialize the estimates so Spark knows they are small enough to broadcast, which avoids
    # shuffling the gaps by channel.
    estimates_df = checkpoint_to_table(
        gaps_df.groupBy(*CHANNEL_KEY).agg(approx_quantiles.alias("estimates"))
    )
    quantiles = [
        F.min(F.when(gap_as_double >= F.col("estimates")[index], F.col("gap"))).alias(
            name
        )
        for index, name in enumerate(QUANTILES)
    ]
    return (
        gaps_df.join(estimates_df, list(CHANNEL_KEY))
        .groupBy(*CHANNEL_KEY)
        .agg(F.count("*").alias("num_keys"), *quantiles, F.max("gap").alias("max_gap"))
    )


def approx_trailing_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each side's distinct hotel count over the trailing 30 days ending on each date.

    The lines are read once into a HyperLogLog sketch per day; only sketches are shuffled.
    """
    hotel_code = F.nullif("hotelCode", F.lit(""))
    sides = {
        "feed": F.when(is_feed(), hotel_code),
        "warehouse": F.when(~is_feed(), hotel_code),
    }
    window_ends = F.sequence("date", F.date_add("date", rules.WINDOW_DAYS - 1))
    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy("site_id", "date")
        .agg(
            *[
                F.hll_sketch_agg(codes, SKETCH_SIZE_LOG2).alias(s)
                for s, codes in sides.items()
            ]
        )
        .select(
            "site_id", *sides, F.posexplode(window_ends).alias("days_later", "date")
        )
        .groupBy("site_id", "date")
        .agg(
            F.min("days_later").alias("days_later"),
            *[F.hll_union_agg(s).alias(s) for s in sides],
        )
        .filter("days_later = 0")
        .select(
            "site_id",
            "date",
            *[F.hll_sketch_estimate(side).alias(f"{side}_hotels") for side in sides],
            F.hll_sketch_estimate(F.hll_union(*sides)).alias("all_hotels"),
        )
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap between the sides per channel, without the cost of a full run.

    Theta sketches support intersection, and only the sketches are shuffled.
    """

    def build_key_sketch(side_filter: Column) -> Column:
        return F.theta_sketch_agg(
            F.when(side_filter, F.xxhash64(*KEY)), SKETCH_SIZE_LOG2
        )

    sketches = [
        build_key_sketch(is_feed()).alias("feed"),
        build_key_sketch(~is_feed()).alias("facts"),
    ]
    feed_keys = F.least(F.theta_sketch_estimate("feed"), "feed_lines")
    fact_keys = F.least(F.theta_sketch_estimate("facts"), "fact_lines")
    shared_keys = F.theta_sketch_estimate(F.theta_intersection("feed", "facts"))
    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*CHANNEL_KEY)
        .agg(*line_counts(), *sketches)
        .select(
            *CHANNEL_KEY,
            "feed_lines",
            "fact_lines",
            feed_keys.alias("feed_keys"),
            fact_keys.alias("fact_keys"),
            F.least(shared_keys, feed_keys, fact_keys).alias("shared_keys"),
        )
    )


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are missing from one side, reading only revenue out of the three metrics.

    There are no false negatives. A Bloom filter would have to grow with the number of keys and be
    broadcast to every executor, while this is a single aggregation.
    """
    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*KEY)
        .agg(*line_counts(), total("revenue").alias("revenue"))
        .select(
            *KEY,
            missing_side().alias("missing_side"),
            (F.col("feed_lines") + F.col("fact_lines")).alias("num_lines"),
            "revenue",
        )
        .filter("missing_side IS NOT NULL")
    )
