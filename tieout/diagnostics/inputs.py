"""Input data quality issues the comparison hides: invalid values, orphans, out-of-scope rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.dates import is_day
from tieout.functions.json_text import json_scalar_state
from tieout.functions.logic import is_false_or_null, first_matching_label
from tieout.functions.numbers import parse_number, total
from tieout.plans import rules
from tieout.plans.lines import read_cleaned_lines
from tieout.plans.warehouse import GROUP, StarSchema, hotel_attribute
from tieout.sinks.versioned import VersionedTable
from tieout.sources.report_model import ADDITIVE_FIELDS
from tieout.sources.tables import Tables
from tieout.storage import resolve_output_folder

CHECKED_COLUMNS = ("report_date", "hotel_id", "sub_placement", *ADDITIVE_FIELDS)
POSITION_COLUMNS = ("rank_avg", "true_rank_avg", "pos_avg")


def feed_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split the raw feed into typed and quarantine tables, and return every invalid value.

    These are the values that the comparison silently coerces to zeros or blanks.
    """
    folder = resolve_output_folder(spark, output_dir, "feed-validation")
    feed = Tables(spark, data_dir).read("feed_rows")
    issues_by_column = {name: _classify_value_issue(name) for name in CHECKED_COLUMNS}
    is_invalid = F.coalesce(*issues_by_column.values()).isNotNull()

    numeric_columns = {
        name: parse_number(F.col(name))
        for name in (*ADDITIVE_FIELDS, *POSITION_COLUMNS)
    }
    typed_feed = feed.filter(~is_invalid).withColumns(
        {"report_date": F.col("report_date").try_cast("date"), **numeric_columns}
    )
    VersionedTable(spark, f"{folder}/typed_feed", typed_feed.schema).replace(typed_feed)

    check_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            issue.alias("problem"),
        )
        for name, issue in issues_by_column.items()
    ]
    failed_checks = F.filter(
        F.array(check_results), lambda result: result["problem"].isNotNull()
    )
    invalid_rows = feed.filter(is_invalid).withColumn("problems", failed_checks)
    quarantine = VersionedTable(spark, f"{folder}/feed_quarantine", invalid_rows.schema)
    quarantine.replace(invalid_rows)
    return quarantine.read().select(
        "site_id",
        "publisher",
        "report_date",
        "hotel_id",
        "received_at",
        F.inline("problems"),
    )


def _classify_value_issue(column: str) -> Column:
    value = F.col(column)
    checks = [("missing", is_false_or_null(value != ""))]
    if column == "report_date":
        checks.append(("bad_date", ~is_day(value)))
    if column in ADDITIVE_FIELDS:
        checks.append(("bad_number", parse_number(value).isNull()))
    return first_matching_label(checks, None)


def scope_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total all input rows and revenue by outcome: compared, or the rule that excluded them."""
    tables = Tables(spark, data_dir)
    sites = tables.read("sites")
    star = StarSchema.read(tables)

    def join_indicator(name: str) -> Column:
        return F.lit(True).alias(name)

    def aggregate_by_reason(
        side: str, df: DataFrame, revenue: Column, **filters: Column
    ) -> DataFrame:
        reason = first_matching_label(
            [
                (name, is_false_or_null(condition))
                for name, condition in filters.items()
            ],
            "compared",
        )
        return df.groupBy(F.lit(side).alias("side"), reason.alias("reason")).agg(
            F.count("*").alias("num_rows"), total(revenue).alias("revenue")
        )

    known_sites = sites.select("site_id", join_indicator("has_site"))
    feed_totals = aggregate_by_reason(
        rules.FEED,
        tables.read("feed_rows").join(known_sites, "site_id", "left"),
        parse_number(F.col("profit")),
        site=F.col("has_site"),
        publisher=F.col("publisher") == rules.PUBLISHER,
        date=is_day(F.col("report_date")),
        country=F.col("hotel_country").isin(*rules.FEED_COUNTRIES),
        programme=F.col("channel") == rules.PROGRAMME,
        no_placement=F.col("placement").isNotNull(),
        seo=F.upper("placement") != rules.UNPAID_CHANNEL,
    )

    facts = star.facts
    for dimension in (
        sites.select(GROUP, join_indicator("has_site")).distinct(),
        star.hotels.select("hotel_key", join_indicator("has_hotel"), "country_code"),
        star.channels.select(
            "enterprise_channel_id", join_indicator("has_channel"), "channel_name"
        ),
        star.sub_channels.select(
            "enterprise_sub_channel_id", join_indicator("has_sub_channel")
        ),
    ):
        facts = facts.join(dimension, dimension.columns[0], "left")
    warehouse_totals = aggregate_by_reason(
        rules.WAREHOUSE,
        facts,
        F.col("revenue"),
        site=F.col("has_site"),
        date=F.col("fact_date").isNotNull(),
        no_hotel=F.col("has_hotel"),
        no_channel=F.col("has_channel"),
        no_sub_channel=F.col("has_sub_channel"),
        country=F.col("country_code").isin(*rules.WAREHOUSE_COUNTRIES),
        seo=~F.upper("channel_name").eqNullSafe(rules.UNPAID_CHANNEL),
    )
    return feed_totals.unionByName(warehouse_totals)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no dimension row, whose facts the star join silently drops."""
    star = StarSchema.read(Tables(spark, data_dir))

    def tag_dimension_id(dimension: str, column: str) -> list[Column]:
        return [
            F.lit(dimension).alias("dimension_name"),
            F.col(column).alias("missing_id"),
        ]

    hotel = tag_dimension_id("hotel", "hotel_key")
    channel = tag_dimension_id("channel", "enterprise_channel_id")
    sub_channel = tag_dimension_id("sub_channel", "enterprise_sub_channel_id")
    dimension_ids = (
        star.hotels.select(hotel)
        .union(star.channels.select(channel))
        .union(star.sub_channels.select(sub_channel))
    )
    foreign_keys = F.inline(F.array(*map(F.struct, (hotel, channel, sub_channel))))
    return (
        star.facts.select(foreign_keys, "revenue", "fact_date")
        .groupBy(dimension_ids.columns)
        .agg(
            F.count("*").alias("num_facts"),
            total("revenue").alias("revenue"),
            F.min("fact_date").alias("first_day"),
            F.max("fact_date").alias("last_day"),
        )
        .join(dimension_ids, dimension_ids.columns, "left_anti")
    )


def hotel_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hotels' JSON attributes, and report duplicate codes and why a brand is blank."""
    hotels = Tables(spark, data_dir).read("hotels")
    hotels = hotels.withColumn("hotelCode", rules.strip_dashes(F.col("hotel_code")))
    code_counts = hotels.groupBy("hotelCode").agg(F.count("*").alias("keys_with_code"))
    attributes = F.col("hotel_attributes")
    brand_state = F.when(attributes.isNull(), "no_attributes").otherwise(
        json_scalar_state(attributes, "enterprise", "brand")
    )
    flattened = hotels.select(
        "hotel_key",
        "hotelCode",
        *[
            hotel_attribute(name).alias(name)
            for name in ("brand", "market", "strMarket")
        ],
        brand_state.alias("brand_state"),
    )
    return flattened.join(code_counts, "hotelCode", "left").select(
        "hotel_key", "hotelCode", "keys_with_code", *flattened.columns[2:]
    )


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each side's arrival lag, and flag lines that arrive too late for any run."""
    channel_key = ["site_id", "side", "channelName"]
    lag = F.datediff(F.col("arrived_at").cast("date"), "date").alias("lag_days")
    channel_window = Window.partitionBy(channel_key)
    share = F.sum("num_lines").over(channel_window.orderBy("lag_days")) / F.sum(
        "num_lines"
    ).over(channel_window)
    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*channel_key, lag)
        .agg(F.count("*").alias("num_lines"), total("revenue").alias("revenue"))
        .withColumn("share_arrived", share)
        .withColumn("beyond_window", F.col("lag_days") > rules.WINDOW_DAYS)
    )
