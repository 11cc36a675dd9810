"""Rank mismatches and identify their likely root causes."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.logic import all_of, any_of, first_matching_label
from tieout.functions.numbers import zero_if_null, sum_columns
from tieout.operators.cleanup import or_blank
from tieout.operators.compare import is_mismatch
from tieout.operators.grouping import repartition_for_aggregation
from tieout.plans.lines import (
    read_cleaned_lines,
    compare_by_key,
    is_feed,
    is_feed_only,
    is_warehouse_only,
    key_counts,
    estimate_max_lines,
    reconcile_by_key,
)
from tieout.plans.rules import (
    BY_KEY,
    HOTEL_KEY,
    KEY,
    LABEL_COLUMNS,
    METRICS,
    SERIES_KEY,
    TEXT_KEYS,
)
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mismatched key by likely cause, using the first matching predefined rule."""
    diff_columns = [F.col(name) for name in BY_KEY.differences]
    hotel_day_window = Window.partitionBy(*HOTEL_KEY, "date")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")

    def nets_out_with_day(offset: int) -> Column:
        is_adjacent = (
            F.datediff(F.lead("date", offset).over(series_window), "date") == offset
        )
        net_diffs = (
            diff + F.lead(diff, offset).over(series_window) for diff in diff_columns
        )
        return is_adjacent & BY_KEY.agrees(net_diffs)

    def is_doubled(larger, smaller) -> Column:
        return all_of(
            F.col(larger(metric)) == 2 * F.col(smaller(metric)) for metric in METRICS
        )

    counts_match = BY_KEY.agrees(["bookings_diff", "roomNights_diff"])
    on_both_sides = ~is_feed_only() & ~is_warehouse_only()
    cause_rules = [
        ("rounding", on_both_sides & counts_match & (F.abs("revenue_diff") < 1)),
        (
            "channel_shift",
            BY_KEY.agrees(F.sum(diff).over(hotel_day_window) for diff in diff_columns),
        ),
        ("day_shift", nets_out_with_day(-1) | nets_out_with_day(1)),
        ("feed_only", is_feed_only()),
        ("warehouse_only", is_warehouse_only()),
        (
            "doubled",
            is_doubled(BY_KEY.left, BY_KEY.right)
            | is_doubled(BY_KEY.right, BY_KEY.left),
        ),
        ("revenue_only", counts_match),
    ]
    # Most keys have no difference and cannot offset another, so drop them before the windows.
    return (
        reconcile_by_key(spark, data_dir)
        .filter(any_of(diff != 0 for diff in diff_columns))
        .withColumn("cause", first_matching_label(cause_rules, "other"))
        .filter(is_mismatch())
        .select(*KEY, "revenue_diff", "cause")
    )


def top_discrepancies(
    spark: SparkSession, data_dir: str, *, per_day: int = 10
) -> DataFrame:
    """Return the largest mismatches per site and day, to attach to an alert.

    Spark applies the rank limit in each task before the shuffle, so a skewed site and day
    is never sorted in full by a single task.
    """
    site_day_key = ["site_id", "date"]
    mismatches_df = reconcile_by_key(spark, data_dir).filter(is_mismatch())
    rank_window = Window.partitionBy(site_day_key).orderBy(
        F.abs("revenue_diff").desc(), *TEXT_KEYS
    )
    ranked_df = mismatches_df.withColumn("diff_rank", F.row_number().over(rank_window))
    counts_df = mismatches_df.groupBy(site_day_key).agg(
        F.count("*").alias("num_mismatches")
    )
    return (
        ranked_df.filter(F.col("diff_rank") <= per_day)
        .join(counts_df, site_day_key)
        .select(
            *site_day_key,
            "diff_rank",
            *TEXT_KEYS,
            *BY_KEY.differences,
            "num_mismatches",
        )
    )


def mismatch_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    min_mismatches: int = 10,
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find combinations of brand, label and day with a mismatch rate well above their site's."""
    dimensions = ["brand", *LABEL_COLUMNS, "date"]
    brand = or_blank(F.min(F.nullif("brand", F.lit("")))).alias("brand")
    lines_df = repartition_for_aggregation(
        read_cleaned_lines(spark, data_dir),
        KEY,
        estimate_max_lines(Tables(spark, data_dir)),
    )
    comparison_df = compare_by_key(lines_df, brand)
    counts_df = checkpoint_to_table(
        comparison_df.groupBy("site_id", *dimensions).agg(*key_counts())
    )
    grouping_sets = [
        ("site_id", *subset)
        for size in (1, 2, 3)
        for subset in combinations(dimensions, size)
    ]
    segments_df = counts_df.groupingSets(grouping_sets, "site_id", *dimensions).agg(
        *sum_columns("num_keys", "num_mismatches")
    )
    site_totals_df = counts_df.groupBy("site_id").agg(
        F.sum("num_keys").cast("decimal(15,0)").alias("site_keys"),
        F.sum("num_mismatches").cast("decimal(15,0)").alias("site_mismatches"),
    )
    # Lift is a ratio of integers; cross-multiplying keeps the threshold comparison exact.
    numerator = F.col("num_mismatches") * F.col("site_keys")
    denominator = F.col("num_keys") * F.col("site_mismatches")
    return (
        segments_df.filter(F.col("num_mismatches") >= min_mismatches)
        .join(site_totals_df, "site_id")
        .filter(numerator * min_lift.denominator >= denominator * min_lift.numerator)
        .select(
            *segments_df.columns,
            (numerator.cast("double") / denominator.cast("double")).alias("lift"),
        )
    )


def unmirrored_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bookings with more cancellations (negative revenue) in the warehouse than in the feed.

    The amounts are those of the booking. ``days_to_cancel`` is measured from the first fact with
    exactly these amounts to the first cancellation, and is null if the warehouse has no such fact.
    """
    is_cancellation = F.col("revenue") < 0
    booking_amounts = [
        F.when(is_cancellation, -zero_if_null(m)).otherwise(zero_if_null(m)).alias(m)
        for m in METRICS
    ]

    def first_load_date(condition: Column) -> Column:
        return F.min(F.when(~is_feed() & condition, F.col("arrived_at"))).cast("date")

    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*KEY, *booking_amounts)
        .agg(
            F.count_if(is_cancellation & is_feed()).alias("feed_cancellations"),
            F.count_if(is_cancellation & ~is_feed()).alias("fact_cancellations"),
            F.datediff(
                first_load_date(is_cancellation), first_load_date(~is_cancellation)
            ).alias("days_to_cancel"),
        )
        .filter("fact_cancellations > feed_cancellations")
    )
