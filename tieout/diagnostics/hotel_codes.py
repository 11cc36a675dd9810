"""Diagnostics for unmatched hotel codes: missing from one side, misspelt, or changed over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import sum_columns
from tieout.operators.compare import FLAG, is_mismatch
from tieout.operators.components import connected_components
from tieout.operators.similar_text import find_similar_pairs
from tieout.plans import rules
from tieout.plans.lines import (
    read_cleaned_lines,
    is_feed_only,
    is_warehouse_only,
    line_counts,
    reconcile_by_key,
)
from tieout.plans.rules import BY_KEY, HOTEL_KEY, strip_dashes
from tieout.plans.warehouse import hotel_attribute
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table


def one_sided_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hotels compared on only one side, and whether the other lacks or filters them out."""
    tables = Tables(spark, data_dir)
    hotels = (
        reconcile_by_key(spark, data_dir)
        .groupBy(*HOTEL_KEY)
        .agg(
            F.count("*").alias("num_keys"),
            *sum_columns("feed_lines", "fact_lines", "revenue_diff"),
        )
        .filter((is_feed_only() | is_warehouse_only()) & (F.col("hotelCode") != ""))
    )
    warehouse_codes = (
        tables.read("hotels")
        .groupBy(strip_dashes(F.col("hotel_code")).alias("hotelCode"))
        .agg(
            F.bool_or(_null_safe_isin("country_code", rules.WAREHOUSE_COUNTRIES)).alias(
                "in_warehouse"
            )
        )
    )
    feed_codes = (
        tables.read("feed_rows")
        .groupBy("site_id", strip_dashes(F.col("hotel_id")).alias("hotelCode"))
        .agg(
            F.bool_or(_null_safe_isin("hotel_country", rules.FEED_COUNTRIES)).alias(
                "in_feed"
            )
        )
    )

    def choose_by_side(feed_value: Column, warehouse_value: Column) -> Column:
        return F.when(is_feed_only(), feed_value).otherwise(warehouse_value)

    in_compared_country = choose_by_side(F.col("in_warehouse"), F.col("in_feed"))
    reasons = [
        ("no_lines", in_compared_country),
        ("other_country", ~in_compared_country),
    ]
    return (
        hotels.join(warehouse_codes, "hotelCode", "left")
        .join(feed_codes, list(HOTEL_KEY), "left")
        .select(
            *HOTEL_KEY,
            choose_by_side(F.lit(rules.FEED), F.lit(rules.WAREHOUSE)).alias("side"),
            first_matching_label(reasons, "unknown_code").alias("reason"),
            "num_keys",
            choose_by_side(F.col("revenue_diff"), -F.col("revenue_diff")).alias(
                "revenue"
            ),
        )
    )


def _null_safe_isin(column: str, values: tuple[str, ...]) -> Column:
    return F.col(column).isin(*values).eqNullSafe(True)


def hotel_code_suggestions(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Suggest the nearest warehouse-only hotel code for each feed-only code of the same site.

    Codes are trimmed and uppercased before computing edit distance. Codes that normalize to the
    same value are grouped so that they are matched only once.
    """
    one_sided_codes = checkpoint_to_table(
        read_cleaned_lines(spark, data_dir)
        .groupBy(*HOTEL_KEY)
        .agg(*line_counts())
        .filter((is_feed_only() | is_warehouse_only()) & (F.col("hotelCode") != ""))
        .withColumn("text", F.upper(F.trim("hotelCode")))
    )
    feed = one_sided_codes.filter(is_feed_only())
    warehouse = (
        one_sided_codes.filter(is_warehouse_only())
        .groupBy("site_id", "text")
        .agg(
            F.min("hotelCode").alias("warehouse_code"),
            F.count("*").alias("num_candidates"),
        )
    )
    nearest = F.min(F.struct("distance", "warehouse_code"))
    suggestions = (
        find_similar_pairs(
            feed.select("site_id", "text").distinct(), warehouse, ["site_id"], max_edits
        )
        .join(
            warehouse.withColumnRenamed("text", "right_text"), ["site_id", "right_text"]
        )
        .groupBy("site_id", F.col("left_text").alias("text"))
        .agg(nearest.alias("nearest"), *sum_columns("num_candidates"))
    )
    return feed.join(suggestions, ["site_id", "text"]).select(
        "site_id",
        F.col("hotelCode").alias("feed_code"),
        "nearest.warehouse_code",
        "nearest.distance",
        "num_candidates",
    )


def hotel_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hotel's current and former codes into a family using connected components."""
    hotels = Tables(spark, data_dir).read("hotels")
    edges = checkpoint_to_table(
        hotels.select(
            F.nullif(strip_dashes(F.col("hotel_code")), F.lit("")).alias("code"),
            F.nullif(strip_dashes(hotel_attribute("formerCode")), F.lit("")).alias(
                "former_code"
            ),
        )
    )
    components = connected_components(edges.dropna()).toDF("hotelCode", "family_code")
    family_sizes = components.groupBy("family_code").agg(
        (F.count("*") + 1).alias("family_size")
    )
    return (
        edges.select(F.explode(F.array("code", "former_code")).alias("hotelCode"))
        .dropna()
        .distinct()
        .join(components, "hotelCode", "left")
        .withColumn("family_code", F.coalesce("family_code", "hotelCode"))
        .join(family_sizes, "family_code", "left")
        .fillna(1, ["family_size"])
        .select("hotelCode", "family_code", "family_size")
    )


def reconcile_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile by hotel code family, so that a code change is not flagged as a mismatch."""
    family_code = F.coalesce("family_code", "hotelCode").alias("family_code")
    code_mapping = hotel_code_families(spark, data_dir).filter(
        "hotelCode != family_code"
    )
    return (
        reconcile_by_key(spark, data_dir)
        .join(code_mapping, "hotelCode", "left")
        .groupBy("site_id", family_code, "date", *rules.LABEL_COLUMNS)
        .agg(
            F.count("*").alias("num_codes"),
            F.count_if(is_mismatch()).alias("mismatches_before"),
            *sum_columns(*BY_KEY.differences),
        )
        .withColumn(FLAG, BY_KEY.flag())
    )
