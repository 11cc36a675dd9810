"""Streaming jobs that decode reporting API responses and monitor fetch failures.

These streams store their state in tables. A streaming ``dropDuplicates`` would shuffle every
duplicate of a response to one task, whereas a micro-batch deduplicates before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import interval_literal
from tieout.functions.logic import is_false_or_null
from tieout.functions.numbers import TOTAL_TYPE, zero_if_null, parse_number, sum_columns
from tieout.plans.responses import FETCH_WINDOW_KEY, quarantine_responses
from tieout.sinks.versioned import (
    VersionedTable,
    sum_with_stored,
    greatest_with_stored,
    least_with_stored,
)
from tieout.sources.envelopes import is_usable, last_header_index, decode_envelopes
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder
from tieout.streaming.runner import BatchSize, process_available_input

_WINDOWS_SCHEMA = """
    request_id bigint, window_start date, window_end date, num_attempts bigint, num_failures bigint,
    kept struct<
        fetched_at: timestamp_ntz, response_id: bigint, num_rows: bigint, profit: decimal(38,6)>"""
_LANDING_SCHEMA = """
    request_id bigint, window_start date, window_end date, response_id bigint,
    headers array<string>, data array<array<string>>"""
_DELIVERIES_SCHEMA = "window_start date, response_id bigint, batch bigint"
_SPAN_SCHEMA = """
    started_at timestamp_ntz, ended_at timestamp_ntz, num_failures bigint, num_http_errors bigint"""
_SLOTS_SCHEMA = f"target struct<site_id: bigint, publisher: string>, slot timestamp_ntz, {_SPAN_SCHEMA}"
_OUTAGES_SCHEMA = f"site_id bigint, publisher string, {_SPAN_SCHEMA}"


def landing_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of headers and decoded data from each window's latest usable response."""
    path = f"{output_dir}/response_stream/landing"
    return _open_window_partitioned_table(
        spark, path, _LANDING_SCHEMA, FETCH_WINDOW_KEY
    )


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each window's latest usable response, quarantine failures, and return window stats."""
    output_dir = resolve_output_folder(spark, output_dir, "stream")
    folder = f"{output_dir}/response_stream"
    windows = _open_window_partitioned_table(
        spark, f"{folder}/windows", _WINDOWS_SCHEMA, FETCH_WINDOW_KEY
    )
    landing = landing_table(spark, output_dir)
    updates = sum_with_stored("num_attempts", "num_failures") | greatest_with_stored(
        "kept"
    )

    def ingest_batch(responses: DataFrame, batch_id: int) -> None:
        deduplicated = responses.dropDuplicates(["response_id"])
        decoded = _filter_new_responses(
            decode_envelopes(deduplicated), batch_id, folder
        )
        quarantine_responses(decoded.filter(~is_usable()), F.col("status"), folder)
        windows.merge(_summarize_windows(decoded), batch_id, updates)
        latest_ids = windows.rows_matching(decoded.select(FETCH_WINDOW_KEY)).select(
            "kept.response_id"
        )
        landing.upsert(decoded.join(latest_ids, "response_id", "left_semi"), batch_id)

    process_available_input(
        batch_size.stream(Tables(spark, data_dir), "report_responses"),
        ingest_batch,
        folder,
    )
    return windows.read().select(
        *FETCH_WINDOW_KEY,
        "num_attempts",
        "num_failures",
        F.col("kept.response_id").alias("kept_response_id"),
        "kept.num_rows",
        "kept.profit",
    )


def stream_fetch_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap: timedelta = timedelta(minutes=10),
    batch_size: BatchSize = BatchSize(),
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize failed API calls at most ``max_gap`` apart into outages per site and publisher.

    Failures are pre-aggregated into tumbling windows (slots) of length ``max_gap``, so all failures
    in a slot belong to the same outage. Slots are then merged into outages. The number of slots is
    bounded by elapsed time, regardless of how many calls fail.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/outages"
    tables = Tables(spark, data_dir)
    slots = VersionedTable(
        spark, f"{folder}/slots", StructType.fromDDL(_SLOTS_SCHEMA), ["target", "slot"]
    )
    outages = VersionedTable(
        spark, f"{folder}/table", StructType.fromDDL(_OUTAGES_SCHEMA)
    )
    slot_start = F.window(
        "fetched_at", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )["start"]
    updates = sum_with_stored("num_failures", "num_http_errors")
    updates |= least_with_stored("started_at") | greatest_with_stored("ended_at")

    def update_outages(responses: DataFrame, batch_id: int) -> None:
        failures = (
            decode_envelopes(responses, with_data=False)
            .filter(~is_usable())
            .drop("body")
        )
        slot_totals = (
            _filter_new_responses(failures.distinct(), batch_id, folder)
            .join(tables.read("report_requests"), "request_id", "left")
            .groupBy(
                F.struct("site_id", "publisher").alias("target"),
                slot_start.alias("slot"),
            )
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                F.count("*").alias("num_failures"),
                F.count_if(F.col("status") == "http_error").alias("num_http_errors"),
            )
        )
        slots.merge(slot_totals, batch_id, updates)
        outages.replace(_merge_slots_into_outages(slots.read(), max_gap), batch_id)

    process_available_input(
        batch_size.stream(tables, "report_responses"), update_outages, folder
    )
    return outages.read()


def _open_window_partitioned_table(
    spark: SparkSession, path: str, ddl: str, keys: list[str]
) -> VersionedTable:
    return VersionedTable(
        spark, path, StructType.fromDDL(ddl), keys, partition_by=["window_start"]
    )


def _filter_new_responses(
    responses: DataFrame, batch_id: int, folder: str
) -> DataFrame:
    """Return the responses not seen in an earlier micro-batch, and record their IDs.

    ``responses`` must already be deduplicated. Replaying a batch returns the same rows.
    """
    responses = checkpoint_to_table(responses)
    path = f"{folder}/deliveries"
    deliveries = _open_window_partitioned_table(
        responses.sparkSession, path, _DELIVERIES_SCHEMA, ["response_id"]
    )
    seen = deliveries.rows_matching(responses.select("window_start", "response_id"))
    new_responses = responses.join(
        checkpoint_to_table(seen.filter(F.col("batch") < batch_id)),
        "response_id",
        "anti",
    )
    deliveries.upsert(
        new_responses.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
    )
    return new_responses


def _summarize_windows(responses: DataFrame) -> DataFrame:
    """Count attempts and failures per window, and select the latest usable response as ``kept``."""
    with_position = responses.withColumn(
        "position", last_header_index(F.col("headers"), F.lit("profit"))
    )
    profit = F.aggregate(
        F.transform("data", lambda cells: F.get(cells, "position")),
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, cell: acc + zero_if_null(parse_number(cell)),
    )
    response_summary = F.struct(
        "fetched_at", "response_id", "num_rows", profit.alias("profit")
    )
    attempts = with_position.withColumn("answer", F.when(is_usable(), response_summary))
    return attempts.groupBy(FETCH_WINDOW_KEY).agg(
        F.count("*").alias("num_attempts"),
        F.count_if(~is_usable()).alias("num_failures"),
        F.max("answer").alias("kept"),
    )


def _merge_slots_into_outages(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    target_window = Window.partitionBy("target").orderBy("started_at")
    gap = F.col("started_at") - F.lag("ended_at").over(target_window)
    outages = (
        slots.withColumn(
            "starts_outage", is_false_or_null(gap <= interval_literal(max_gap))
        )
        .withColumn("outage", F.count_if("starts_outage").over(target_window))
        .groupBy("target", "outage")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("num_failures", "num_http_errors"),
        )
    )
    return outages.select("target.*", *outages.columns[2:])
