"""Repair gaps and overlaps in batched fetches so each day of a request is loaded exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import is_day
from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import TOTAL_TYPE, parse_number, sum_columns
from tieout.plans.fetch_planning import find_gaps_and_overlaps
from tieout.plans.reports import DAILY_REPORT
from tieout.plans.responses import FETCH_WINDOW_KEY, land_responses
from tieout.plans.stored_requests import evaluate_requests, verdict
from tieout.sinks.landing import LandingStore
from tieout.sinks.versioned import VersionedTable
from tieout.sources.report_model import ADDITIVE_FIELDS, AVERAGED_FIELDS
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table, resolve_output_folder


def fetch_gap_repair(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate responses by request and day, refetch missing days and return daily totals.

    Repaired rows are written to ``repaired_lines``, and rejected rows to ``set_aside_lines`` with
    a reason. Valid requests without the ``report_date`` dimension cannot be repaired by day and
    are written to ``unrepairable_requests``. Reruns are idempotent.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "responses")
    valid_requests = tables.read("report_requests").filter(verdict() == "ok")
    is_daily = F.array_contains("dimensions", "report_date").eqNullSafe(True)
    daily_requests = valid_requests.filter(is_daily)
    lines, responses = land_responses(tables, folder)
    stored_lines = checkpoint_to_table(
        _with_rejection_reason(lines, responses, daily_requests)
    )

    parsed_metrics = {
        name: parse_number(F.col(name)).cast(TOTAL_TYPE) for name in ADDITIVE_FIELDS
    }
    parsed_metrics |= {
        name: parse_number(F.col(name)).cast("double") for name in AVERAGED_FIELDS
    }
    valid_lines = stored_lines.filter("reason IS NULL").drop(
        "reason", "site_id", "publisher"
    )
    valid_lines = valid_lines.withColumns({**parsed_metrics, "origin": F.lit("stored")})
    refetched_lines = _refetch_missing_days(
        tables, daily_requests, responses, folder
    ).withColumn("origin", F.lit("refetched"))
    outputs = {
        "set_aside_lines": stored_lines.filter("reason IS NOT NULL"),
        "unrepairable_requests": valid_requests.filter(~is_daily),
        "repaired_lines": valid_lines.unionByName(
            refetched_lines, allowMissingColumns=True
        ),
    }
    output_tables = {}
    for name, df in outputs.items():
        output_tables[name] = VersionedTable(spark, f"{folder}/{name}", df.schema)
        output_tables[name].replace_if_changed(df)
    report_date = F.col("report_date").cast("date").alias("date")
    daily_groups = (
        output_tables["repaired_lines"]
        .read()
        .groupBy("request_id", report_date, "origin", "response_id")
    )
    return daily_groups.agg(
        F.count("*").alias("num_rows"), *sum_columns(*DAILY_REPORT.fields)
    )


def _with_rejection_reason(
    lines: DataFrame, responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add a rejection ``reason``, null for valid lines from the latest response for their day."""
    date_str = F.col("report_date")
    report_date = F.col("report_date").try_cast("date")
    in_window = report_date.between(F.col("window_start"), F.col("window_end"))
    latest_responses = (
        lines.select("request_id", "report_date")
        .distinct()
        .join(responses, "request_id")
        .filter(in_window)
        .groupBy("request_id", "report_date")
        .agg(F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("owner"))
    )
    rejection_rules = [
        ("bad_date", ~is_day(date_str)),
        ("outside_request", ~date_str.between(F.col("start_date"), F.col("end_date"))),
        ("outside_window", ~in_window),
        ("covered_twice", F.col("response_id") != F.col("owner")),
    ]
    date_bounds = responses.join(requests, "request_id").select(
        "response_id", "window_start", "window_end", "start_date", "end_date"
    )
    return (
        lines.join(date_bounds, "response_id")
        .join(
            checkpoint_to_table(latest_responses), ["request_id", "report_date"], "left"
        )
        .select(
            *lines.columns, first_matching_label(rejection_rules, None).alias("reason")
        )
    )


def _refetch_missing_days(
    tables: Tables, requests: DataFrame, responses: DataFrame, folder: str
) -> DataFrame:
    """Refetch each request's missing date ranges, reusing any landed by an earlier repair."""
    coverage_gaps = find_gaps_and_overlaps(
        requests, responses.select(FETCH_WINDOW_KEY)
    ).filter("kind = 'gap'")
    gap_ranges = checkpoint_to_table(
        coverage_gaps.select("request_id", "first_day", "last_day")
    )

    def fetch_ranges(ranges: DataFrame) -> DataFrame:
        gap_requests = requests.join(ranges, "request_id").withColumns(
            {
                "request_id": F.struct(*gap_ranges.columns),
                "start_date": F.col("first_day").cast("string"),
                "end_date": F.col("last_day").cast("string"),
            }
        )
        result_df = evaluate_requests(
            gap_requests.select(requests.columns), tables.read("feed_rows")
        )
        return result_df.select("request_id.*", *result_df.columns[1:]).drop(
            "num_lines"
        )

    landing_store = LandingStore(tables.spark, f"{folder}/refetched_lines")
    if (missing_ranges := landing_store.missing(gap_ranges)) is not None:
        landing_store.land(missing_ranges, fetch_ranges(missing_ranges))
    return landing_store.read(gap_ranges).drop("first_day", "last_day")
