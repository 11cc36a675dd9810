"""Streaming jobs that incrementally update feed and warehouse totals and reconcile them."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import is_day, format_date_columns
from tieout.operators.salting import find_hot_keys
from tieout.plans import rules
from tieout.plans.feed import FEED_GRAIN, feed_lines, feed_side
from tieout.plans.lines import Sides, compare_by_key, comparison_updates
from tieout.plans.warehouse import (
    DAILY_GRAIN,
    GROUP,
    StarSchema,
    fact_lines,
    fact_totals,
)
from tieout.sinks.versioned import (
    sum_with_stored,
    greatest_with_stored,
    least_with_stored,
)
from tieout.sources.tables import Tables
from tieout.storage import resolve_output_folder
from tieout.streaming.runner import BatchSize, upsert_stream_totals


def read_fact_line_stream(tables: Tables, batch_size: BatchSize) -> DataFrame:
    """Read the fact stream and join it to the static dimension tables."""
    star = StarSchema.read(tables)
    streaming_star = replace(star, facts=batch_size.stream(tables, "property_facts"))
    return fact_lines(streaming_star, hot_hotels=find_hot_keys(star.facts, "hotel_key"))


def read_cleaned_line_stream(tables: Tables, batch_size: BatchSize) -> DataFrame:
    """Union the feed and fact streams and apply the same cleanup rules to both.

    Unlike a stream-stream join, a union is stateless.
    """
    feed = feed_lines(batch_size.stream(tables, "feed_rows"))
    sides = Sides.for_sites(
        feed, read_fact_line_stream(tables, batch_size), tables.read("sites")
    )
    return rules.CLEANUP.apply(sides.stacked().drop("brand", "consumedRevenue"))


def stream_feed_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the cleaned daily feed totals for all sites and return the table."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/feed_totals"
    grain = ["site_id", *FEED_GRAIN]
    lines = feed_lines(batch_size.stream(Tables(spark, data_dir), "feed_rows"))
    arrival_stats = [
        F.count("*").alias("num_lines"),
        F.max("arrived_at").alias("last_received_at"),
    ]
    aggregate = partial(feed_side, grain=grain, extra=arrival_stats)
    updates = sum_with_stored(*rules.ALL_METRICS, "num_lines")
    updates |= greatest_with_stored("last_received_at")
    return format_date_columns(
        upsert_stream_totals(lines, aggregate, grain, updates, folder).read()
    )


def stream_warehouse_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the daily warehouse totals for all groups and return the table."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/warehouse_totals"
    grain = [GROUP, *DAILY_GRAIN]
    lines = read_fact_line_stream(Tables(spark, data_dir), batch_size)
    lines = lines.select(*grain, *rules.ALL_METRICS)
    aggregate = partial(fact_totals, grain=grain)
    updates = sum_with_stored(*rules.ALL_METRICS)
    return format_date_columns(
        upsert_stream_totals(lines, aggregate, grain, updates, folder).read()
    )


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally reconcile the feed and fact streams by key and return the comparison table."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/live_comparison"
    lines = read_cleaned_line_stream(Tables(spark, data_dir), batch_size)

    def compare_batch(batch_df: DataFrame) -> DataFrame:
        return compare_by_key(batch_df, F.max("arrived_at").alias("last_arrival_at"))

    updates = comparison_updates() | greatest_with_stored("last_arrival_at")
    return upsert_stream_totals(lines, compare_batch, rules.KEY, updates, folder).read()


def stream_feed_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate feed lines, regardless of how far apart the duplicates arrive.

    Each line is keyed by a hash of its columns and looked up only in its own date partition.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/distinct_feed"
    feed = batch_size.stream(Tables(spark, data_dir), "feed_rows")
    dedup_columns = feed.drop("received_at").columns
    key_exprs = {
        "date": F.when(
            is_day(F.col("report_date")), F.col("report_date").try_cast("date")
        ),
        "digest": F.unhex(F.sha2(F.to_json(F.struct(dedup_columns)), 256)),
    }

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        agg_exprs = F.min("received_at").alias("first_received_at"), F.count("*").alias(
            "num_copies"
        )
        return batch_df.groupBy(dedup_columns).agg(*agg_exprs).withColumns(key_exprs)

    updates = least_with_stored("first_received_at") | sum_with_stored("num_copies")
    return (
        upsert_stream_totals(feed, deduplicate_batch, ["digest"], updates, folder)
        .read()
        .drop(*key_exprs)
    )
