"""Diagnostics for duplicate rows, which the comparison does not deduplicate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import zero_if_null, total
from tieout.plans import rules
from tieout.plans.lines import read_cleaned_lines, line_counts
from tieout.plans.rules import BY_KEY, KEY, METRICS
from tieout.plans.warehouse import GROUP
from tieout.sources.tables import Tables


def doubled_loads(
    spark: SparkSession, data_dir: str, *, min_facts: int = 3, min_percent: int = 90
) -> DataFrame:
    """Find loads that ran twice. A load covers one company group, channel and day.

    Individual facts can be identical by chance, so a load is reported only if at least
    ``min_facts`` and ``min_percent`` of its distinct facts are duplicated. Load time is ignored.
    """
    facts = Tables(spark, data_dir).read("property_facts").drop("loaded_at")
    num_duplicates = F.col("count") - 1
    return (
        facts.filter("fact_date IS NOT NULL")
        .groupBy(facts.columns)
        .count()
        .groupBy(GROUP, "enterprise_channel_id", "fact_date")
        .agg(
            F.count("*").alias("distinct_facts"),
            F.count_if(num_duplicates > 0).alias("repeated_facts"),
            total(num_duplicates * F.col("revenue")).alias("extra_revenue"),
        )
        .filter(F.col("repeated_facts") >= min_facts)
        .filter(100 * F.col("repeated_facts") >= min_percent * F.col("distinct_facts"))
    )


def repeat_explained_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mismatches that deduplicating each key's lines would resolve.

    ``repeated_on`` is the side to deduplicate, tried in order: ``feed``, ``warehouse``, ``both``.
    """
    feed_count = F.col("feed_lines")
    fact_count = F.col("fact_lines")
    deduped_feed_count = F.least(feed_count, F.lit(1))
    deduped_fact_count = F.least(fact_count, F.lit(1))

    def totals_agree(count_diff: Column) -> Column:
        return BY_KEY.agrees(total(count_diff * F.col(metric)) for metric in METRICS)

    dedup_cases = [
        (None, totals_agree(feed_count - fact_count)),
        (rules.FEED, totals_agree(deduped_feed_count - fact_count)),
        (rules.WAREHOUSE, totals_agree(feed_count - deduped_fact_count)),
        ("both", totals_agree(deduped_feed_count - deduped_fact_count)),
    ]
    return (
        read_cleaned_lines(spark, data_dir)
        .groupBy(*KEY, *[zero_if_null(metric).alias(metric) for metric in METRICS])
        .agg(*line_counts())
        .groupBy(*KEY)
        .agg(
            total((feed_count - fact_count) * F.col("revenue")).alias("revenue_diff"),
            first_matching_label(dedup_cases, None).alias("repeated_on"),
        )
        .filter("repeated_on IS NOT NULL")
    )
