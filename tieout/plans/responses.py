"""Classify and decode stored reporting API responses, and ingest them as feed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange
from tieout.plans import rules
from tieout.plans.comparison import compare_sides
from tieout.plans.feed import parse_report_lines
from tieout.plans.lines import Sides
from tieout.plans.warehouse import StarSchema, fact_lines
from tieout.sinks.parquet import append_once, filter_new_rows, read_table
from tieout.sources.envelopes import (
    explode_data_rows,
    is_usable,
    last_header_index,
    decode_envelopes,
)
from tieout.sources.report_model import FIELDS, TO_CALLER, translate
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, exists, resolve_output_folder

FETCH_WINDOW_KEY = ["request_id", "window_start", "window_end"]
LINE_FIELDS = (*rules.FEED_DIMENSIONS, *FIELDS)
_LINES_SCHEMA = f"""
    response_id bigint, row_no int, request_id bigint, site_id bigint, publisher string,
    {", ".join(f"{name} string" for name in LINE_FIELDS)}"""


def triage_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Record each new response's status, quarantine unusable responses, and return all statuses.

    Response bodies are read once, and only those of unusable responses are shuffled.
    """
    path = f"{folder}/response_statuses"
    new_responses = checkpoint_to_table(
        decode_envelopes(
            filter_new_rows(responses, path, ["response_id"]), with_data=False
        )
        .withColumn("body", F.when(~is_usable(), F.col("body")))
        .select(*responses.columns, "status", "num_rows")
        .distinct()
    )
    if new_responses.isEmpty():
        return read_table(
            new_responses.sparkSession, path, new_responses.drop("body").schema
        )
    quarantine_responses(new_responses.filter(~is_usable()), F.col("status"), folder)
    return append_once(new_responses.drop("body"), path, ["response_id"])


def quarantine_responses(responses: DataFrame, reason: Column, folder: str) -> None:
    """Idempotently quarantine raw responses with a reason. The input must be deduplicated."""
    columns = ["response_id", *FETCH_WINDOW_KEY, "fetched_at", "http_status", "body"]
    rejected = responses.select(*columns, reason.alias("reason"))
    append_once(rejected, f"{folder}/response_quarantine", ["response_id"])


def response_triage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign each response a status and quarantine those that are neither ``ok`` nor ``empty``."""
    responses = Tables(spark, data_dir).read("report_responses")
    statuses = triage_responses(
        responses, resolve_output_folder(spark, output_dir, "responses")
    )
    return statuses.select("response_id", "request_id", "status", "num_rows")


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode responses of any schema into one row per cell, using each response's headers."""
    decoded = decode_envelopes(
        deduplicate_responses(Tables(spark, data_dir).read("report_responses"))
    )
    names = F.array_distinct("headers")
    positions = F.transform(
        names, lambda name: last_header_index(F.col("headers"), name)
    )
    return (
        decoded.select(
            "response_id", F.map_from_arrays(names, positions).alias("layout"), "data"
        )
        .select("response_id", "layout", F.posexplode("data").alias("row_no", "cells"))
        .select(
            "response_id",
            "row_no",
            "cells",
            F.explode("layout").alias("header", "position"),
        )
        .select(
            "response_id", "row_no", "header", F.get("cells", "position").alias("cell")
        )
    )


def field_alias_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each response's headers back to the caller's field names, with their display labels."""
    tables = Tables(spark, data_dir)
    publishers = tables.read("report_requests").select("request_id", "publisher")
    headers = (
        decode_envelopes(tables.read("report_responses"), with_data=False)
        .select("response_id", "request_id", "headers", "labels")
        .distinct()
        .join(publishers, "request_id", "left")
        .select("*", F.posexplode("headers").alias("header_no", "api_name"))
    )
    return headers.select(
        "response_id",
        "header_no",
        "api_name",
        translate(F.col("api_name"), F.col("publisher"), TO_CALLER).alias(
            "caller_name"
        ),
        F.get("labels", "header_no").alias("display_label"),
    )


def response_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load each window's latest usable response into a landing table and return the feed lines.

    Unusable responses and responses to unknown requests are quarantined with a reason. Ingestion
    is idempotent. Lines from a response superseded by a later load remain in the landing table
    but are no longer returned.
    """
    return land_responses(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir, "responses")
    )[0]


def land_responses(tables: Tables, folder: str) -> tuple[DataFrame, DataFrame]:
    """Ingest responses and return the feed lines and the latest responses they come from.

    Only responses that are not yet fully ingested are decoded. See ``response_ingest`` and
    ``get_latest_responses``.
    """
    responses = tables.read("report_responses")
    requests = tables.read("report_requests").select(
        "request_id", "site_id", "publisher"
    )
    usable_responses = triage_responses(responses, folder).filter(is_usable())

    # Checkpoint the IDs so Spark knows they are small before deciding whether to shuffle bodies.
    orphan_ids = usable_responses.join(requests, "request_id", "left_anti").select(
        "response_id"
    )
    orphan_ids = checkpoint_to_table(
        filter_new_rows(orphan_ids, f"{folder}/response_quarantine", ["response_id"])
    )
    if not orphan_ids.isEmpty():
        orphan_responses = responses.join(
            orphan_ids, "response_id", "left_semi"
        ).distinct()
        quarantine_responses(orphan_responses, F.lit("unknown_request"), folder)

    latest = get_latest_responses(usable_responses).join(requests, "request_id")
    landing_path = f"{folder}/response_lines"
    completed_path = f"{folder}/landed_responses"
    is_first_load = not exists(tables.spark, landing_path)
    pending = filter_new_rows(
        latest.select("response_id", *requests.columns), completed_path, ["response_id"]
    )
    if not (pending := checkpoint_to_table(pending)).isEmpty():
        bodies = deduplicate_responses(
            responses.select("response_id", "http_status", "body")
        )
        names = F.transform(
            "headers", lambda name: translate(name, F.col("publisher"), TO_CALLER)
        )
        decoded = decode_envelopes(bodies.join(pending, "response_id")).withColumn(
            "headers", names
        )
        lines = explode_data_rows(decoded, LINE_FIELDS, *pending.columns)
        existing_lines = read_table(tables.spark, landing_path, _LINES_SCHEMA).join(
            pending, "response_id", "left_semi"
        )
        lines.join(
            existing_lines, ["response_id", "row_no"], "left_anti"
        ).write.parquet(landing_path, "append")
        append_once(pending.select("response_id"), completed_path, ["response_id"])
    landed_lines = read_table(tables.spark, landing_path, _LINES_SCHEMA)
    return (
        landed_lines
        if is_first_load
        else landed_lines.join(latest, "response_id", "left_semi")
    ), latest


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the ``fetched_at`` and ``response_id`` of the latest response for each window.

    The input must already be filtered to usable responses.
    """
    latest = F.max(F.struct("fetched_at", "response_id")).alias("latest")
    return (
        responses.groupBy(FETCH_WINDOW_KEY)
        .agg(latest)
        .select(*FETCH_WINDOW_KEY, "latest.*")
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, finding duplicate IDs first to shuffle only their bodies."""
    duplicate_ids = checkpoint_to_table(
        responses.groupBy("response_id").count().filter("count > 1")
    )
    unique, duplicates = (
        responses.join(duplicate_ids, "response_id", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.dropDuplicates(["response_id"]))


def reconcile_from_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = rules.DEFAULT_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the comparison for every site using raw API responses instead of the feed table.

    The API has already applied the report's filters. A window that was never fetched appears as
    warehouse-only rows.
    """
    tables = Tables(spark, data_dir)
    lines = response_ingest(spark, data_dir, output_dir=output_dir).filter(
        (F.col("publisher") == rules.PUBLISHER) & dates.holds_text(F.col("report_date"))
    )
    facts = fact_lines(StarSchema.read(tables)).filter(dates.holds(F.col("date")))
    sides = Sides.for_sites(parse_report_lines(lines), facts, tables.read("sites"))
    return compare_sides(sides, by=["site_id"])
