"""Fetch reports from the reporting source, either in full or batched by date window."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import storage
from tieout.functions.dates import DateRange
from tieout.plans import rules
from tieout.plans.fetch_planning import adaptive_date_windows
from tieout.sinks.landing import LandingStore
from tieout.sinks.parquet import save_or_validate_settings
from tieout.sinks.versioned import VersionedTable
from tieout.sources.report_model import Report
from tieout.sources.report_source import (
    ApiSettings,
    ReportSource,
    open_report_source,
    aggregate_report,
)
from tieout.sources.settings import require_non_blank

DAILY_REPORT = replace(
    rules.FEED_REPORT,
    fields=("transactions", "profit", "custom_decimal_4", "custom_integer_3"),
    dimensions=("sub_placement", "placement", "report_date", "hotel_id", "hotel_chain"),
    site_id=rules.DEFAULT_SITE,
    dates=rules.DEFAULT_DATES,
)
HISTORY_REPORT = Report(
    fields=("transactions", "profit"),
    dimensions=("hotel_id", "placement"),
    dates=rules.DEFAULT_HISTORY,
)
BACKFILL_REPORT = Report(
    fields=DAILY_REPORT.fields,
    dimensions=("report_date", "hotel_id", "hotel_chain", "placement", "sub_placement"),
)
_MAX_FAILURES_SHOWN = 20


class WindowFetchError(RuntimeError):
    """Raised when windows of a batched fetch fail. ``errors`` maps window names to causes."""

    def __init__(self, errors: Mapping[str, object]) -> None:
        causes = ", ".join(f"{window} ({cause})" for window, cause in errors.items())
        super().__init__(f"could not fetch {causes}")
        self.errors = errors


def report_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = DAILY_REPORT,
    settings: ApiSettings | None = None,
) -> DataFrame:
    """Fetch fields by dimension for one site and publisher, applying filters and a date range."""
    require_non_blank("report", site_id=report.site_id, publisher=report.publisher)
    source = open_report_source(spark, settings or ApiSettings.for_folder(data_dir))
    return source.read(report).drop("site_id", "publisher")


def report_scan_batched(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = HISTORY_REPORT,
    window_days: int = rules.MAX_FETCH_DAYS,
    settings: ApiSettings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Split a date range into consecutive windows, fetch a report for each, and union them."""
    require_non_blank("report", dates=report.dates)
    source = open_report_source(spark, settings or ApiSettings.for_folder(data_dir))
    folder = f"{storage.resolve_output_folder(spark, output_dir, 'batched-report')}/report_windows"
    return fetch_windows(spark, source, report, report.dates.split(window_days), folder)


def planned_report_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = BACKFILL_REPORT,
    plan: Callable[[SparkSession, str], DataFrame] = adaptive_date_windows,
    settings: ApiSettings | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily report for every site and publisher, in windows sized by data volume."""
    source = open_report_source(spark, settings or ApiSettings.for_folder(data_dir))
    folder = f"{storage.resolve_output_folder(spark, output_dir, 'planned-report')}/planned_report"
    return fetch_plan(source, report, plan(spark, data_dir).drop("num_rows"), folder)


def fetch_plan(
    source: ReportSource, report: Report, windows: DataFrame, folder: str
) -> DataFrame:
    """Ingest the report for each window missing from ``folder`` and return rows for all windows.

    ``windows`` must have ``site_id``, ``publisher``, ``window_start`` and ``window_end``. These
    and any extra columns are propagated to the output. A failed window does not stop the others:
    it is recorded in ``failed_windows`` with its cause, ``WindowFetchError`` is raised, and the
    next call retries it.
    """
    spark = windows.sparkSession
    windows = storage.checkpoint_to_table(windows)
    save_or_validate_settings(spark, f"{folder}/settings", report=report)
    landing = LandingStore(spark, f"{folder}/lines")
    if (missing_windows := landing.missing(windows)) is not None:
        lines, failures = source.planned_lines(report, missing_windows)
        failures_table = VersionedTable(
            spark, f"{folder}/failed_windows", failures.schema
        )
        failures_table.replace(failures)
        fetched_windows = missing_windows.join(
            failures_table.read(), windows.columns, "anti"
        )
        landing.land(fetched_windows, aggregate_report(lines, report, windows.columns))
        name_template = "site {site_id}, {publisher}, {window_start} to {window_end}"
        if failure_sample := failures_table.read().take(_MAX_FAILURES_SHOWN):
            raise WindowFetchError(
                {name_template.format_map(row): row.cause for row in failure_sample}
            )
    return landing.read(windows)


def fetch_windows(
    spark: SparkSession,
    source: ReportSource,
    report: Report,
    windows: list[DateRange],
    folder: str,
    parallel_windows: int = 4,
) -> DataFrame:
    """Store the report for each window missing from ``folder`` and return rows for all windows.

    A failed window does not stop the others. Failures are raised together at the end as a
    ``WindowFetchError``, and the next call fetches only the missing windows. A folder initialized
    for a different report is rejected.
    """
    save_or_validate_settings(
        spark, f"{folder}_settings", report=replace(report, dates=None)
    )

    def list_completed_paths(window: DateRange) -> list[str]:
        names = storage.list_completed_attempts(
            spark, folder, f"{window.start}_{window.end}"
        )
        return [f"{folder}/{name}" for name in names]

    def fetch_window(window: DateRange) -> None:
        bounds = [
            F.lit(window.start).alias("window_start"),
            F.lit(window.end).alias("window_end"),
        ]
        report_df = source.read(replace(report, dates=window))
        report_df = report_df.select("site_id", "publisher", *bounds, *report.columns)
        storage.write_attempt(report_df.write, folder, f"{window.start}_{window.end}")

    with ThreadPoolExecutor(parallel_windows) as pool:
        futures = {
            window: pool.submit(inheritable_thread_target(spark)(fetch_window), window)
            for window in windows
            if not list_completed_paths(window)
        }
    exceptions = {
        f"{window.start} to {window.end}": future.exception()
        for window, future in futures.items()
    }
    if errors := {window: error for window, error in exceptions.items() if error}:
        raise WindowFetchError(errors) from next(iter(errors.values()))
    return spark.read.parquet(*[list_completed_paths(window)[0] for window in windows])
