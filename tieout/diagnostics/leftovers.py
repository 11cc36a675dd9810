"""Match feed-only keys to warehouse-only keys with a similar date and revenue."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.band_join import band_join
from tieout.operators.matching import greedy_matching
from tieout.plans.lines import is_feed_only, find_one_sided_keys
from tieout.plans.rules import HOTEL_KEY, KEY, LABEL_COLUMNS

_FEED_KEY = ["feed_date", "feed_channel", "feed_sub_channel"]
_WAREHOUSE_KEY = ["warehouse_date", "warehouse_channel", "warehouse_sub_channel"]


def leftover_pairing(
    spark: SparkSession, data_dir: str, *, max_days: int = 3, max_percent: int = 10
) -> DataFrame:
    """Match each hotel's one-sided keys one-to-one with likely counterparts on the other side.

    Candidates are at most ``max_days`` apart and differ in revenue by at most ``max_percent`` of
    the warehouse revenue. They are matched greedily by revenue difference, then by days apart.
    """
    if not 0 < max_percent < 100:
        raise ValueError("max_percent must lie between 0 and 100")
    revenue = F.when(is_feed_only(), F.col("revenue_diff")).otherwise(
        -F.col("revenue_diff")
    )
    one_sided_keys = find_one_sided_keys(spark, data_dir).filter(revenue > 0)
    items = one_sided_keys.select(
        *KEY, is_feed_only().alias("is_left"), revenue.alias("revenue")
    )
    find_candidates = partial(_candidates, max_days=max_days, max_percent=max_percent)
    pairs = greedy_matching(
        items, HOTEL_KEY, ["date", "revenue"], ["date", *LABEL_COLUMNS], find_candidates
    )
    return pairs.select(
        *[f"left.{name}" for name in KEY],
        *[f"right.{name}" for name in ("date", *LABEL_COLUMNS)],
        F.col("left.revenue") - F.col("right.revenue"),
    ).toDF(*HOTEL_KEY, *_FEED_KEY, *_WAREHOUSE_KEY, "revenue_diff")


def _candidates(
    feed: DataFrame, facts: DataFrame, max_days: int, max_percent: int
) -> DataFrame:
    """Band join on date and log revenue. Keys with equal date and revenue are joined only once."""

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        band_columns = {"day": F.unix_date("date"), "log_revenue": F.log("revenue")}
        renames = {name: f"{side}_{name}" for name in ("date", "revenue")}
        return df.withColumns(band_columns).withColumnsRenamed(renames)

    # Pad the log tolerance for floating-point error; the exact decimal filter follows the join.
    tolerances = {
        "day": max_days,
        "log_revenue": 0.001 - math.log(1 - max_percent / 100),
    }
    revenue_gap = F.abs(F.col("feed_revenue") - F.col("fact_revenue"))
    return (
        band_join(
            prepare_join_side(feed, "feed"),
            prepare_join_side(facts, "fact"),
            HOTEL_KEY,
            tolerances,
        )
        .filter(100 * revenue_gap <= max_percent * F.col("fact_revenue"))
        .withColumn(
            "cost", F.struct(revenue_gap, F.abs(F.datediff("feed_date", "fact_date")))
        )
    )
