"""Reconciliation variants with different grains, tolerances, cleanup rules and source tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.logic import all_of, first_matching_label
from tieout.functions.numbers import TOTAL_TYPE, zero_if_null, sum_columns, total
from tieout.operators.cleanup import apply_cleanup_variants, or_blank
from tieout.operators.compare import ComparisonSpec, compare_lines, is_mismatch
from tieout.operators.grouping import repartition_for_aggregation
from tieout.plans import rules
from tieout.plans.daily_run import run_status
from tieout.plans.lines import (
    Sides,
    read_cleaned_lines,
    compare_by_key,
    is_feed,
    key_counts,
    line_counts,
    estimate_max_lines,
    reconcile_by_key,
    signed_metric,
)
from tieout.plans.rules import BY_KEY, KEY, strip_dashes
from tieout.sources.tables import Tables

TOLERANCE_PERCENTS = {
    "bookings": 0,
    "roomNights": 0,
    "revenue": 1,
    "consumedRevenue": 5,
}
CANDIDATE_TOLERANCES = tuple(map(Decimal, ("0.005", "0.01", "0.05", "1", "10", "100")))
MEASURED_RULES = ("upper_case", "strip_dashes", "aliases", "drop_seo")


def reconcile_metric_tolerances(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Mapping[str, int] = TOLERANCE_PERCENTS,
) -> DataFrame:
    """Return a row per key and metric whose difference meets or exceeds that metric's tolerance.

    Tolerances are percentages of the warehouse value. A difference below the comparison's
    absolute tolerance is never a breach.
    """
    spec = replace(BY_KEY, metrics=tuple(percents))
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(spec.left(metric)).alias("feed_value"),
            F.col(spec.right(metric)).alias("warehouse_value"),
            F.col(diff_column).alias("diff"),
            F.lit(percents[metric]).alias("percent"),
        )
        for metric, diff_column in zip(spec.metrics, spec.differences)
    ]
    # Multiplying by integers is exact, whereas dividing would round to six decimal places.
    meets_threshold = F.abs("diff") * 100 >= F.abs("warehouse_value") * F.col("percent")
    return (
        compare_by_key(read_cleaned_lines(spark, data_dir), spec=spec)
        .filter(is_mismatch())
        .select(*KEY, F.inline(F.array(metric_structs)))
        .filter(~spec.agrees(["diff"]) & meets_threshold)
        .drop("percent")
    )


def reconcile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up differences by channel, month, site and overall to show whether they net out."""
    levels = ["site_id", "month_start", "channelName"]
    channel_totals = (
        reconcile_by_key(spark, data_dir)
        .withColumn("month_start", F.trunc("date", "month"))
        .groupBy(levels)
        .agg(
            *key_counts(),
            *sum_columns(*BY_KEY.differences),
            F.sum(F.abs("revenue_diff")).alias("gross_revenue_diff"),
        )
    )
    metric_columns = channel_totals.drop(*levels).columns
    grain = F.get(
        F.lit(["channel", "month", "site", "all"]), F.bit_count(F.grouping_id())
    )
    totals = channel_totals.rollup(levels).agg(
        grain.alias("grain"), *sum_columns(*metric_columns)
    )
    return totals.filter("num_keys > 0").select(
        "grain", *levels, *metric_columns, BY_KEY.flag()
    )


def find_unmatched_lines(lines: DataFrame) -> DataFrame:
    """Group lines by key and exact amounts, and return groups whose counts differ between sides."""
    amounts = [
        zero_if_null(metric).cast(TOTAL_TYPE).alias(metric) for metric in rules.METRICS
    ]
    return (
        lines.groupBy(*KEY, *amounts)
        .agg(*line_counts())
        .filter("feed_lines != fact_lines")
        .withColumnsRenamed({"feed_lines": "feed_copies", "fact_lines": "fact_copies"})
    )


def reconcile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile at line level, returning lines that occur more often on one side than the other."""
    return find_unmatched_lines(read_cleaned_lines(spark, data_dir))


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each side per hotel and month, so that only differing groups need comparing.

    A fingerprint is the XOR of the 128-bit hashes of each key and its sums. Keys are distinct, so
    no two hashes cancel out, and the result is independent of row order.
    """

    def build_fingerprint(is_present: Column, amounts: list[str]) -> Column:
        hash_parts = [
            F.bit_xor(F.when(is_present, F.xxhash64(F.lit(seed), *KEY, *amounts)))
            for seed in ("high", "low")
        ]
        return F.concat(*[F.lpad(F.hex(part), 16, "0") for part in hash_parts])

    in_feed = F.col("feed_lines") > 0
    in_facts = F.col("fact_lines") > 0
    is_equal = (
        in_feed & in_facts & all_of(F.col(name) == 0 for name in BY_KEY.differences)
    )
    return (
        reconcile_by_key(spark, data_dir)
        .groupBy(*rules.HOTEL_KEY, F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count_if(in_feed).alias("feed_keys"),
            F.count_if(in_facts).alias("fact_keys"),
            build_fingerprint(in_feed, [*map(BY_KEY.left, rules.METRICS)]).alias(
                "feed_fingerprint"
            ),
            build_fingerprint(in_facts, [*map(BY_KEY.right, rules.METRICS)]).alias(
                "fact_fingerprint"
            ),
            F.every(is_equal).alias("is_identical"),
        )
    )


def reconcile_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compare a deterministic sample of keys, using the same keys on both sides.

    Sampling is based on a hash of the key, so unsampled lines are dropped before the shuffle.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 11) / float(
        2**53
    )
    sampled = read_cleaned_lines(spark, data_dir).filter(normalized_hash < share)
    return compare_by_key(sampled).drop(*BY_KEY.side_metrics)


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against the sum of its line items."""

    def parse_price(column: str) -> Column:
        return F.coalesce(
            F.col(column).try_cast("decimal(14,2)"), F.lit(Decimal("0.00"))
        )

    def parse_rate(column: str) -> Column:
        return F.coalesce(
            F.col(column).try_cast("decimal(4,2)"), F.lit(Decimal("0.00"))
        )

    tables = Tables(spark, data_dir)
    charge = (
        parse_price("l_extendedprice")
        * (1 - parse_rate("l_discount"))
        * (1 + parse_rate("l_tax"))
    )
    orders = tables.read("orders").select(
        "o_orderkey", F.lit(True), parse_price("o_totalprice")
    )
    items = tables.read("lineitem").select("l_orderkey", F.lit(False), charge)
    lines = orders.union(items).toDF("order_key", "is_order", "total")

    is_order = F.col("is_order")
    presence_cases = [
        ("orders_only", F.every(is_order)),
        ("lines_only", ~F.bool_or(is_order)),
    ]
    spec = ComparisonSpec(keys=("order_key",), metrics=("total",))
    comparison = compare_lines(
        lines,
        is_order,
        spec,
        first_matching_label(presence_cases, "both").alias("presence"),
    )
    return comparison.select(
        "order_key",
        "presence",
        F.col(spec.left("total")).alias("order_total"),
        F.col(spec.right("total")).alias("lines_total"),
        "total_diff",
        "hasDiff",
    )


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerances: Sequence[Decimal] = CANDIDATE_TOLERANCES,
) -> DataFrame:
    """Return the mismatch count and accepted revenue difference for each site and tolerance."""
    max_abs_diff = F.greatest(*map(F.abs, BY_KEY.differences))
    # Keys that breach the same tolerances have the same outcome, so pre-aggregate them into buckets.
    bucket_exprs = [
        F.when(max_abs_diff >= limit, F.lit(limit))
        for limit in sorted(tolerances)[::-1]
    ]
    buckets = (
        reconcile_by_key(spark, data_dir)
        .groupBy("site_id", F.coalesce(*bucket_exprs, F.lit(0)).alias("reached"))
        .agg(
            F.count("*").alias("keys"),
            F.sum(F.abs("revenue_diff")).alias("revenue_gap"),
        )
    )
    is_breach = F.col("reached") >= F.col("tolerance")
    return (
        Tables(spark, data_dir)
        .read("sites")
        .join(buckets, "site_id", "left")
        .withColumn(
            "tolerance", F.explode(F.lit(list(tolerances)).cast(f"array<{TOTAL_TYPE}>"))
        )
        .groupBy("site_id", "tolerance")
        .agg(
            zero_if_null(F.sum("keys")).alias("num_keys"),
            zero_if_null(F.sum(F.when(is_breach, F.col("keys")))).alias(
                "num_mismatches"
            ),
            total(F.when(~is_breach, F.col("revenue_gap"))).alias(
                "accepted_revenue_diff"
            ),
        )
        .withColumn("status", run_status())
    )


def cleanup_rule_impact(
    spark: SparkSession, data_dir: str, *, rule_names: Sequence[str] = MEASURED_RULES
) -> DataFrame:
    """Measure the impact of each key cleanup rule by rerunning the comparison without it.

    No rule moves a line to another day or hotel, so lines are read and shuffled once, by day and
    hotel. They are then netted per raw key, and all variants are regrouped without another shuffle.
    """
    tables = Tables(spark, data_dir)
    report_with_seo = replace(rules.FEED_REPORT, filters=rules.SCOPE_FILTERS)
    variants = {"none": rules.CLEANUP} | {
        name: rules.CLEANUP.without(name) for name in rule_names
    }
    amounts = [
        signed_metric(m).alias(name)
        for m, name in zip(rules.METRICS, BY_KEY.differences)
    ]
    lines = (
        Sides.read(tables, report=report_with_seo)
        .stacked()
        .filter(~is_feed() | F.col("channelName").isNotNull())
        .select(*KEY, *amounts)
        .withColumn(
            "hotel_day", F.hash("date", or_blank(strip_dashes(F.col("hotelCode"))))
        )
    )
    net_diffs = (
        repartition_for_aggregation(
            lines, ["site_id", "hotel_day"], estimate_max_lines(tables) * len(variants)
        )
        .groupBy("hotel_day", *KEY)
        .agg(*sum_columns(*BY_KEY.differences))
    )
    counts = (
        apply_cleanup_variants(net_diffs, variants, "rule_off")
        .groupBy("hotel_day", "rule_off", *KEY)
        .agg(*sum_columns(*BY_KEY.differences))
        .select("site_id", "rule_off", BY_KEY.flag())
        .groupBy("site_id", "rule_off")
        .agg(*key_counts())
    )
    site_variants = tables.read("sites").select(
        "site_id", F.explode(F.lit([*variants])).alias("rule_off")
    )
    baseline = F.max(F.when(F.col("rule_off") == "none", F.col("num_mismatches")))
    extra_mismatches = F.col("num_mismatches") - baseline.over(
        Window.partitionBy("site_id")
    )
    filled_counts = site_variants.join(counts, site_variants.columns, "left").fillna(
        0, ["num_keys", "num_mismatches"]
    )
    return filled_counts.withColumn("extra_mismatches", extra_mismatches)
