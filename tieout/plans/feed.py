"""Feed preparation: map report lines to warehouse column names, clean and aggregate by day."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange, format_date_columns
from tieout.functions.numbers import parse_number, total
from tieout.operators.cleanup import Cleanup
from tieout.plans import rules
from tieout.sources.report_model import Report
from tieout.sources.report_source import ReportSource, TableSource
from tieout.sources.tables import Tables

FEED_GRAIN = tuple(rules.FEED_DIMENSIONS.values())


def parse_report_lines(report_lines: DataFrame) -> DataFrame:
    """Rename and cast the columns of report lines with valid dates. Invalid numbers become null."""
    renamed_df = report_lines.withColumnsRenamed(
        {**rules.FEED_DIMENSIONS, **rules.FEED_METRICS, "received_at": "arrived_at"}
    )
    parsed_metrics = {
        metric: parse_number(F.col(metric)) for metric in rules.ALL_METRICS
    }
    return renamed_df.withColumns(
        {"date": F.col("date").try_cast("date"), **parsed_metrics}
    )


def feed_lines(feed_rows: DataFrame, report: Report = rules.FEED_REPORT) -> DataFrame:
    """Return parsed, in-scope feed lines for all sites and dates, without normalizing keys."""
    return parse_report_lines(TableSource(feed_rows).lines(report))


def feed_side(
    lines: DataFrame,
    cleanup: Cleanup = rules.CLEANUP,
    grain: Sequence[str] = FEED_GRAIN,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Normalize keys before summing metrics, so spelling variants of a key are grouped together."""
    totals = [total(metric).alias(metric) for metric in rules.ALL_METRICS]
    return cleanup.apply(lines).groupBy(*grain).agg(*totals, *extra)


def fetch_site_feed_lines(
    source: ReportSource, site_id: int, dates: DateRange
) -> DataFrame:
    """Fetch one site's report from ``source`` and parse its lines."""
    return parse_report_lines(
        source.lines(replace(rules.FEED_REPORT, site_id=site_id, dates=dates))
    )


def feed_prepared(
    spark: SparkSession,
    data_dir: str,
    *,
    site_id: int = rules.DEFAULT_SITE,
    dates: DateRange = rules.DEFAULT_DATES,
) -> DataFrame:
    """Return a site's feed prepared for comparison: cleaned totals by date, hotel and label."""
    source = TableSource(Tables(spark, data_dir).read("feed_rows"))
    return format_date_columns(feed_side(fetch_site_feed_lines(source, site_id, dates)))
