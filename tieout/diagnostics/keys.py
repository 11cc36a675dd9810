"""Join key diagnostics: spelling variants, brand conflicts, fan-out and missing label aliases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.dates import format_date_columns
from tieout.functions.logic import all_of
from tieout.functions.numbers import zero_if_null
from tieout.plans import rules
from tieout.plans.feed import feed_side
from tieout.plans.lines import (
    Sides,
    read_cleaned_lines,
    is_feed_only,
    is_warehouse_only,
    line_counts,
    find_one_sided_keys,
)
from tieout.plans.rules import BY_KEY, HOTEL_KEY, KEY, METRICS
from tieout.plans.warehouse import prepare_warehouse_side
from tieout.sources.tables import Tables


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings that normalize to the same key, with line counts for each side."""
    lines = Sides.read(Tables(spark, data_dir)).stacked()
    cleaned = rules.CLEANUP.apply(lines.withColumn("raw", F.struct(*rules.TEXT_KEYS)))
    spellings = [
        F.struct(
            F.lit(name).alias("key_column"),
            F.col("raw")[name].alias("raw_value"),
            F.col(name).alias("clean_value"),
        )
        for name in rules.TEXT_KEYS
    ]
    key_window = Window.partitionBy("site_id", "key_column", "clean_value")
    return (
        cleaned.select("site_id", "side", F.inline(F.array(spellings)))
        .groupBy("site_id", "key_column", "raw_value", "clean_value")
        .agg(*line_counts())
        .withColumn("num_spellings", F.count("*").over(key_window))
        .filter("num_spellings > 1")
        .drop("num_spellings")
    )


def fan_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where extra brands or spellings fan out the join, and identify false positives.

    A key's row pairs are counted without materializing them. Only rows with nearly equal revenue
    are joined, and every pair not matched by that join is counted as flagged.
    """
    fan_out_rows = _get_fan_out_rows(Sides.read(Tables(spark, data_dir)))
    band = F.floor(F.col("revenue") / F.lit(BY_KEY.tolerance))
    facts = fan_out_rows.filter("fact_lines > 0").select(
        *KEY,
        F.explode(F.array(band - 1, band, band + 1)).alias("band"),
        F.struct(*METRICS, "fact_lines").alias("partner"),
    )
    is_match = BY_KEY.agrees(
        F.col(metric) - F.col("partner")[metric] for metric in METRICS
    )
    matching_pairs = F.when(is_match, F.col("feed_lines") * F.col("partner.fact_lines"))
    num_pairs = F.col("feed_side_rows") * F.col("warehouse_side_rows")
    audited = (
        fan_out_rows.filter("feed_lines > 0")
        .withColumn("band", band)
        .join(facts, [*KEY, "band"], "left")
        .groupBy(*KEY, "feed_side_rows", "warehouse_side_rows", "totals_agree")
        .agg((num_pairs - zero_if_null(F.sum(matching_pairs))).alias("flagged_rows"))
    )
    return format_date_columns(audited).select(
        *KEY,
        "feed_side_rows",
        "warehouse_side_rows",
        num_pairs.alias("comparison_rows"),
        "flagged_rows",
        "totals_agree",
        (F.col("totals_agree") & (F.col("flagged_rows") > 0)).alias("is_false_alarm"),
    )


def _get_fan_out_rows(sides: Sides) -> DataFrame:
    """For keys that fan out, count prepared rows by key and metric values and add key totals."""
    grain = [*KEY, "brand"]
    feed = feed_side(sides.feed, grain=grain).withColumn("side", F.lit(rules.FEED))
    facts = prepare_warehouse_side(sides.warehouse, grain=grain).withColumn(
        "side", F.lit(rules.WAREHOUSE)
    )
    count_diff = F.col("feed_lines") - F.col("fact_lines")
    key_window = Window.partitionBy(*KEY)
    key_totals = {
        "feed_side_rows": F.sum("feed_lines").over(key_window),
        "warehouse_side_rows": F.sum("fact_lines").over(key_window),
        "totals_agree": BY_KEY.agrees(
            F.sum(F.col(name) * count_diff).over(key_window) for name in METRICS
        ),
    }
    return (
        feed.unionByName(facts.filter(all_of(F.isnotnull(name) for name in KEY)))
        .repartition(*KEY)
        .groupBy(*KEY, *[zero_if_null(metric).alias(metric) for metric in METRICS])
        .agg(*line_counts())
        .withColumns(key_totals)
        .filter("feed_side_rows * warehouse_side_rows > 1")
    )


def brand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels whose most common brand differs between sides, which the comparison ignores."""

    def most_common_brand(line_count: Column) -> Column:
        return F.min(
            F.when(line_count > 0, F.struct((-line_count).alias("order"), "brand"))
        )

    feed_mode = most_common_brand(F.col("feed_lines"))
    fact_mode = most_common_brand(F.col("fact_lines"))
    return (
        read_cleaned_lines(spark, data_dir)
        .filter("hotelCode != ''")
        .groupBy(*HOTEL_KEY, "brand")
        .agg(*line_counts())
        .filter("brand != ''")
        .groupBy(*HOTEL_KEY)
        .agg(
            feed_mode["brand"].alias("brand_enterprise"),
            fact_mode["brand"].alias("brand_pm"),
            F.max("feed_lines").alias("feed_lines"),
            F.max("fact_lines").alias("fact_lines"),
        )
        .filter("brand_enterprise != brand_pm")
    )


def label_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest cleanup aliases for feed labels whose amounts recur under another warehouse label.

    ``num_witnesses`` counts the supporting pairs: a feed-only and a warehouse-only key with the
    same hotel, date and amounts. Join fan-out per feed key is bounded by the number of labels in
    the warehouse dimensions.
    """
    one_sided_keys = find_one_sided_keys(spark, data_dir).filter("revenue_diff != 0")
    hotel_date_key = [*HOTEL_KEY, "date"]
    feed_label = ["feed_channel", "feed_sub_channel"]
    warehouse_label = ["warehouse_channel", "warehouse_sub_channel"]
    feed = one_sided_keys.filter(is_feed_only()).select(
        *hotel_date_key, *BY_KEY.differences, *rules.LABEL_COLUMNS
    )
    facts = one_sided_keys.filter(is_warehouse_only()).select(
        *hotel_date_key,
        *[-F.col(name) for name in BY_KEY.differences],
        *rules.LABEL_COLUMNS,
    )
    supporting_pairs = feed.toDF(*hotel_date_key, *METRICS, *feed_label).join(
        facts.toDF(*hotel_date_key, *METRICS, *warehouse_label),
        [*hotel_date_key, *METRICS],
    )
    best_alias = F.min(F.struct((-F.col("count")).alias("order"), *warehouse_label))
    return (
        supporting_pairs.groupBy(*feed_label, *warehouse_label)
        .count()
        .groupBy(feed_label)
        .agg(
            *[best_alias[name].alias(name) for name in warehouse_label],
            F.max("count").alias("num_witnesses"),
            (F.max("count") / F.sum("count")).alias("confidence"),
        )
    )
