"""Process logged triggers end to end: compare, write snapshots, publish alerts and respond."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import format_path_timestamp
from tieout.functions.numbers import TOTAL_TYPE, zero_if_null, total
from tieout.plans.daily_run import run_counts
from tieout.plans.lines import Sides, estimate_max_lines
from tieout.plans.triggers import (
    RUN_KEY,
    SNAPSHOT_SCHEMA,
    get_covered_dates,
    build_trigger_summaries,
    write_snapshots,
)
from tieout.sinks.outbox import AlertRouting, publish_alerts
from tieout.sinks.parquet import append_once, filter_new_rows, read_table
from tieout.sinks.snapshots import SNAPSHOT_KEY, SnapshotStore
from tieout.sources.tables import Tables
from tieout.sources.warehouse import Warehouse
from tieout.storage import checkpoint_to_table, resolve_output_folder

OUTBOX = "trigger_outbox"

_TRIGGER_RESPONSES_SCHEMA = f"""
    trigger_id bigint, site_id bigint, executetime string, status string, http_status int,
    error_reason string, num_records bigint, num_mismatches bigint, s3_path string,
    snapshot_rows bigint, snapshot_revenue_diff {TOTAL_TYPE}, topic string, subject string,
    message string"""


def serve_triggers(
    spark: SparkSession,
    data_dir: str,
    *,
    routing: AlertRouting = AlertRouting(),
    output_dir: str | None = None,
) -> DataFrame:
    """Process every trigger in the log end to end and return all responses."""
    tables = Tables(spark, data_dir)
    return serve_pending_triggers(
        tables, tables, resolve_output_folder(spark, output_dir, "triggers"), routing
    )


def alert_route(
    spark: SparkSession,
    data_dir: str,
    *,
    routing: AlertRouting = AlertRouting(),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one alert per valid trigger, after writing the snapshot the alert references."""
    responses = serve_triggers(spark, data_dir, routing=routing, output_dir=output_dir)
    return responses.filter("topic IS NOT NULL").select(
        "trigger_id", "topic", "subject", "message"
    )


def serve_pending_triggers(
    tables: Tables,
    warehouse: Warehouse,
    folder: str,
    routing: AlertRouting = AlertRouting(),
) -> DataFrame:
    """Process triggers that have no response in ``folder`` yet, regardless of their timestamp.

    The steps run in order and skip completed work: write snapshots, read back their totals,
    publish alerts to the outbox, and store responses. This keeps every alert consistent with an
    existing snapshot. A trigger without a known site gets status 500 and an ``error_reason``.
    """
    spark, path = tables.spark, f"{folder}/answers"
    stored_responses = read_table(spark, path, _TRIGGER_RESPONSES_SCHEMA)
    pending = checkpoint_to_table(
        filter_new_rows(tables.read("run_triggers").distinct(), path, ["trigger_id"])
    )
    if pending.isEmpty():
        return stored_responses

    sites = tables.read("sites")
    store = SnapshotStore(spark, f"{folder}/call_snapshots")
    runs = pending.join(sites, "site_id", "semi").select(RUN_KEY).distinct()
    runs = checkpoint_to_table(
        runs.withColumn("dt", _format_precise_timestamp(F.col("triggered_at")))
    )
    incomplete_runs = checkpoint_to_table(store.unfinished(runs))
    if dates := get_covered_dates(incomplete_runs):
        totals = warehouse.daily_totals(
            dates, as_of=incomplete_runs.select("triggered_at")
        )
        sides = Sides.read(tables, dates, warehouse=totals)
        write_snapshots(
            store, sides, incomplete_runs, estimate_max_lines(tables, dates, totals)
        )

    grouped_snapshots = store.read(SNAPSHOT_SCHEMA, runs).groupBy(*SNAPSHOT_KEY)
    counts = grouped_snapshots.agg(
        *run_counts(), total("revenue_diff").alias("revenue_diff")
    )
    results = runs.join(counts, list(SNAPSHOT_KEY), "left").withColumns(
        {
            "s3_path": store.location(F.col("site_id"), F.col("dt")),
            "snapshot_rows": zero_if_null("num_records"),
            "snapshot_revenue_diff": zero_if_null("revenue_diff"),
        }
    )
    summaries = checkpoint_to_table(build_trigger_summaries(pending, sites, results))
    has_failed = F.col("status") == "Error"
    alerts = publish_alerts(
        summaries.filter(~has_failed), ["trigger_id"], f"{folder}/{OUTBOX}", routing
    )
    responses = summaries.join(alerts, "trigger_id", "left")
    responses = responses.withColumn(
        "http_status", F.when(has_failed, 500).otherwise(200)
    )
    return append_once(responses.select(stored_responses.columns), path, ["trigger_id"])


def _format_precise_timestamp(timestamp: Column) -> Column:
    """Format a run timestamp, keeping fractional seconds to distinguish same-second triggers."""
    return F.concat(
        format_path_timestamp(timestamp),
        F.regexp_extract(timestamp.cast("string"), r"\.\d+", 0),
    )
