"""Daily side-by-side comparison of prepared feed and warehouse data, with metric differences."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, to_naive_utc, format_date_columns
from tieout.operators.cleanup import Cleanup, replace_pattern
from tieout.operators.compare import ComparisonSpec, compare, is_mismatch
from tieout.plans import rules
from tieout.plans.feed import feed_side, fetch_site_feed_lines
from tieout.plans.lines import Sides
from tieout.plans.warehouse import read_group_fact_lines, prepare_warehouse_side
from tieout.sinks.snapshots import TIMESTAMP_FORMAT, SnapshotStore
from tieout.sinks.versioned import VersionedTable
from tieout.sources.report_source import ReportSource, TableSource
from tieout.sources.tables import Tables
from tieout.sources.warehouse import Warehouse
from tieout.storage import resolve_output_folder


def compare_sides(
    sides: Sides,
    by: Sequence[str] = (),
    spec: ComparisonSpec = rules.COMPARISON,
    feed_cleanup: Cleanup = rules.CLEANUP,
    warehouse_cleanup: Cleanup = rules.WAREHOUSE_CLEANUP,
) -> DataFrame:
    """Prepare each side with its own rules and compare them within each ``by`` group."""
    spec = spec.per(*by)
    grain = (*spec.keys, *spec.attributes)
    feed_df = feed_side(sides.feed, feed_cleanup, grain)
    warehouse_df = prepare_warehouse_side(sides.warehouse, warehouse_cleanup, grain)
    return format_date_columns(compare(feed_df, warehouse_df, spec))


def site_sides(
    source: ReportSource,
    warehouse: Warehouse,
    site_id: int,
    group_id: int,
    dates: DateRange,
) -> Sides:
    """Load a site's feed lines and its company group's fact lines for a date range."""
    return Sides(
        fetch_site_feed_lines(source, site_id, dates),
        read_group_fact_lines(warehouse, group_id, dates),
    )


def compare_all_sites(tables: Tables) -> DataFrame:
    """Compute the daily comparison for every configured site over its full history."""
    return compare_sides(Sides.read(tables), by=["site_id"])


def reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    site_id: int = rules.DEFAULT_SITE,
    group_id: int = rules.DEFAULT_GROUP,
    dates: DateRange = rules.DEFAULT_DATES,
    spec: ComparisonSpec = rules.COMPARISON,
    feed_cleanup: Cleanup = rules.CLEANUP,
    warehouse_cleanup: Cleanup = rules.WAREHOUSE_CLEANUP,
) -> DataFrame:
    """Compare a site's feed with the warehouse by hotel, date and channel, flagging mismatches.

    Matching rows are included. Brand is in the output but is not a join key, so a key with several
    brands or warehouse spellings produces one row per combination.
    """
    tables = Tables(spark, data_dir)
    sides = site_sides(
        TableSource(tables.read("feed_rows")), tables, site_id, group_id, dates
    )
    return compare_sides(sides, (), spec, feed_cleanup, warehouse_cleanup)


def reconcile_all_sites(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the comparison for all sites and dates into a table partitioned by site and date.

    Each backfill commits a new table version, so readers never see a partial write.
    """
    comparison = compare_all_sites(Tables(spark, data_dir))
    path = f"{resolve_output_folder(spark, output_dir, 'backfill')}/comparison"
    table = VersionedTable(
        spark, path, comparison.schema, partition_by=["site_id", "date"]
    )
    table.replace(comparison)
    return table.read()


def get_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison rows flagged as mismatches across all sites and dates."""
    return compare_all_sites(Tables(spark, data_dir)).filter(is_mismatch())


def reconcile_as_deployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy results by comparing doubles and treating the brand alias as a regex.

    With doubles, 10.01 matches 10.00 but 100.01 does not match 100.00. As a regex,
    ``BRAND + PROP`` matches two or more spaces between the words, not a literal plus sign.
    """
    cleanup = rules.build_key_cleanup(replace_pattern("BRAND + PROP", "BRAND+PROP"))
    return compare_sides(
        Sides.read(Tables(spark, data_dir)),
        by=["site_id"],
        spec=replace(rules.COMPARISON, metric_type="double"),
        feed_cleanup=cleanup,
        warehouse_cleanup=cleanup.without(*rules.FEED_ONLY_RULES),
    )


def csv_snapshot_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = rules.DEFAULT_RUN_TIME,
    header: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each site's full comparison as a CSV snapshot, then read back and return the rows."""
    tables = Tables(spark, data_dir)
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'export')}/snapshots", header
    )
    timestamp = to_naive_utc(run_time).strftime(TIMESTAMP_FORMAT)
    comparison = compare_all_sites(tables)
    snapshots = tables.read("sites").withColumn("dt", F.lit(timestamp))
    store.write_many(comparison.withColumn("dt", F.lit(timestamp)), snapshots)
    return store.read(comparison.drop("site_id").schema, snapshots).drop("dt")
