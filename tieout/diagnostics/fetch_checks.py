"""Checks on reporting API responses: coverage gaps, refetch drift and out-of-window rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import is_day
from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import parse_number, total
from tieout.plans.fetch_planning import find_gaps_and_overlaps
from tieout.plans.responses import (
    FETCH_WINDOW_KEY,
    deduplicate_responses,
    get_latest_responses,
)
from tieout.plans.stored_requests import verdict
from tieout.sources.envelopes import (
    explode_data_records,
    explode_data_rows,
    is_usable,
    decode_envelopes,
)
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days of each valid request with no usable response or with overlapping windows."""
    tables = Tables(spark, data_dir)
    requests = tables.read("report_requests").filter(verdict() == "ok")
    decoded = decode_envelopes(tables.read("report_responses"), with_data=False)
    return find_gaps_and_overlaps(
        requests, decoded.filter(is_usable()).select(FETCH_WINDOW_KEY).distinct()
    )


def refetch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added and removed between each refetched window's first and last response."""
    responses = (
        Tables(spark, data_dir).read("report_responses").filter("http_status < 400")
    )
    refetched = (
        responses.groupBy(FETCH_WINDOW_KEY)
        .agg((F.min("response_id") < F.max("response_id")).alias("is_refetched"))
        .filter("is_refetched")
    )
    attempts = responses.join(refetched, FETCH_WINDOW_KEY, "left_semi")
    decoded = decode_envelopes(attempts.dropDuplicates(["response_id"]))

    response = F.struct("response_id", "headers", "data")
    sort_key = F.struct("fetched_at", "response_id")
    pair_key = [*FETCH_WINDOW_KEY, "first_response_id", "last_response_id"]
    first_and_last_responses = (
        decoded.filter(is_usable())
        .groupBy(FETCH_WINDOW_KEY)
        .agg(
            F.min_by(response, sort_key).alias("first"),
            F.max_by(response, sort_key).alias("last"),
        )
        .filter("first.response_id != last.response_id")
        .select(
            *FETCH_WINDOW_KEY,
            F.col("first.response_id").alias("first_response_id"),
            F.col("last.response_id").alias("last_response_id"),
            F.inline(F.array("first", "last")),
        )
    )
    sign = F.when(F.col("response_id") == F.col("last_response_id"), 1).otherwise(-1)
    count_diff = F.col("surplus")
    return (
        explode_data_records(first_and_last_responses, *pair_key, "response_id")
        .groupBy(*pair_key, "headers", "cells")
        .agg(F.sum(F.when(F.isnull("row_no"), 0).otherwise(sign)).alias("surplus"))
        .groupBy(pair_key)
        .agg(
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("rows_removed"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("rows_added"),
            F.every(count_diff == 0).alias("is_stable"),
        )
    )


def response_stray_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses with rows dated outside their window, which an adjacent window duplicates.

    Only responses that ``response_ingest`` would load are checked. Returns one row per response
    and ``problem``: ``bad_date``, ``before_window`` or ``after_window``.
    """
    tables = Tables(spark, data_dir)
    responses = tables.read("report_responses")
    latest = get_latest_responses(
        decode_envelopes(responses, with_data=False).filter(is_usable())
    )
    response_ids = latest.join(
        tables.read("report_requests"), "request_id", "semi"
    ).select("response_id")
    loadable = deduplicate_responses(responses).join(
        checkpoint_to_table(response_ids), "response_id", "semi"
    )
    columns = ("report_date", "profit")
    decoded = decode_envelopes(loadable, only=columns)
    with_report_date = decoded.filter(F.array_contains("headers", "report_date"))
    raw_date = F.col("report_date")
    checks = [
        ("bad_date", ~is_day(raw_date)),
        ("before_window", raw_date.try_cast("date") < F.col("window_start")),
        ("after_window", raw_date.try_cast("date") > F.col("window_end")),
    ]
    return (
        explode_data_rows(with_report_date, columns, "response_id", *FETCH_WINDOW_KEY)
        .withColumn("problem", first_matching_label(checks, None))
        .filter("problem IS NOT NULL")
        .groupBy("response_id", *FETCH_WINDOW_KEY, "problem")
        .agg(
            F.count("*").alias("num_rows"),
            total(parse_number(F.col("profit"))).alias("profit"),
        )
    )
