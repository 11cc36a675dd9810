"""Read reports from the reporting API or from a copy of its underlying table."""

from __future__ import annotations

import base64
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import DateRange, is_day
from tieout.functions.logic import all_of
from tieout.functions.numbers import parse_number
from tieout.sources.envelopes import explode_data_rows, is_usable, decode_envelopes
from tieout.sources.report_model import (
    AVERAGED_FIELDS,
    CONJUNCTION,
    TO_CALLER,
    Report,
    feed_cell,
    translate,
)
from tieout.sources.settings import require_non_blank
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table

# Sends (url, headers, body) and returns (HTTP status, text); both are None if there is no response.
Transport = Callable[[str, dict[str, str], bytes], tuple[int | None, str | None]]

_TIMEOUT_SECONDS = 600
_WINDOW_SCHEMA = "site_id bigint, publisher string, window_start date, window_end date"


@dataclass(frozen=True)
class ApiSettings:
    """Connection settings for the reporting source, hidden from ``repr`` to protect credentials.

    ``host`` is the API's ``http(s)://`` URL, or a directory containing the ``feed_rows`` table.
    """

    host: str = field(repr=False)
    user: str = field(repr=False)
    token: str = field(repr=False)

    def __post_init__(self) -> None:
        require_non_blank(
            "reporting source", host=self.host, user=self.user, token=self.token
        )

    @classmethod
    def for_folder(cls, folder: str) -> ApiSettings:
        """Create settings for a directory source, where the file system controls access."""
        return cls(host=str(folder), user="file-system", token="none")


class ReportSource(ABC):
    """A source of report data. Results always have the declared columns, even when empty."""

    @abstractmethod
    def lines(self, report: Report) -> DataFrame:
        """Return unaggregated rows: ``site_id``, ``publisher`` and report columns as strings."""

    @abstractmethod
    def planned_lines(
        self, report: Report, windows_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the report rows tagged with their window's columns, and the failed windows.

        Each window specifies its ``site_id``, ``publisher``, ``window_start`` and ``window_end``.
        A failed window has a ``cause`` and produces no report rows.
        """

    def read(self, report: Report) -> DataFrame:
        """Aggregate the report by site, publisher and raw dimension values.

        A field is null if its group has no numeric values.
        """
        return aggregate_report(self.lines(report), report, ["site_id", "publisher"])


def aggregate_report(
    lines_df: DataFrame, report: Report, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the report's fields by ``group_cols`` and the report's dimensions."""
    aggregates = []
    for name in report.fields:
        numeric_col = parse_number(F.col(name))
        agg_expr = F.sum(numeric_col)
        if name in AVERAGED_FIELDS:
            agg_expr = F.try_divide(agg_expr.cast("double"), F.count(numeric_col))
        aggregates.append(agg_expr.alias(name))
    return lines_df.groupBy(*group_cols, *report.dimensions).agg(*aggregates)


def open_report_source(spark: SparkSession, settings: ApiSettings) -> ReportSource:
    """Create an API or table source, depending on ``settings.host``."""
    if settings.host.startswith(("http://", "https://")):
        return ApiSource(spark, settings)
    return TableSource(Tables(spark, settings.host).read("feed_rows"))


@dataclass(frozen=True)
class TableSource(ReportSource):
    """Evaluates reports over a batch or a stream of feed rows."""

    feed_rows: DataFrame

    def lines(self, report: Report) -> DataFrame:
        report_date = F.col("report_date")
        conditions = [
            rule.holds(self._cell(report, rule.field)) for rule in report.filters
        ]
        if report.site_id is not None:
            conditions.append(F.col("site_id") == report.site_id)
        if report.publisher is not None:
            conditions.append(F.col("publisher") == report.publisher)
        conditions.append(
            is_day(report_date)
            if report.dates is None
            else report.dates.holds_text(report_date)
        )
        columns = [self._cell(report, name).alias(name) for name in report.columns]
        filtered_df = self.feed_rows.filter(all_of(conditions))
        return filtered_df.select("site_id", "publisher", *columns, "received_at")

    def planned_lines(
        self, report: Report, windows_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Read all windows in one scan of their date range, so no window can fail independently."""
        window_dates_df = windows_df.withColumn(
            "date", F.explode(F.sequence("window_start", "window_end"))
        )
        dimensions = tuple(dict.fromkeys([*report.dimensions, "report_date"]))
        lines_df = self.lines(
            replace(
                report, dimensions=dimensions, dates=DateRange.spanning(window_dates_df)
            )
        )
        dated_df = lines_df.withColumn("date", F.col("report_date").try_cast("date"))
        failures_df = windows_df.withColumn("cause", F.lit("")).limit(0)
        return (
            dated_df.join(window_dates_df, ["site_id", "publisher", "date"]),
            failures_df,
        )

    @staticmethod
    def _cell(report: Report, name: str) -> Column:
        """Resolve a field, using a plain column for a known publisher to allow filter pushdown."""
        return (
            feed_cell(name)
            if report.publisher is None
            else F.col(report.publisher_name(name))
        )


def http_post(
    url: str, headers: dict[str, str], body: bytes
) -> tuple[int | None, str | None]:
    """Send a POST request (the default transport). Credentials are not forwarded on redirects."""
    request = urllib.request.Request(url, data=body, method="POST")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class ApiSource(ReportSource):
    """Fetches a report's date windows in parallel on the executors.

    Attributes:
        window_days: Number of days per request, which bounds the response size.
        max_connections: Maximum number of concurrent requests.
        retry_seconds: Backoff delay before each retry after a timeout, connection error, server
            error or HTTP 429.
    """

    spark: SparkSession
    settings: ApiSettings
    window_days: int = 1
    max_connections: int = 8
    retry_seconds: tuple[float, ...] = (2, 10)
    transport: Transport = http_post

    def lines(self, report: Report) -> DataFrame:
        """Return all response rows. Evaluating them fails if any window has no usable response."""
        require_non_blank(
            "report",
            site_id=report.site_id,
            publisher=report.publisher,
            dates=report.dates,
        )
        window_rows = [
            (report.site_id, report.publisher, w.start, w.end)
            for w in self._windows(report)
        ]
        responses_df = self._replies(
            report, self.spark.createDataFrame(window_rows, _WINDOW_SCHEMA)
        )
        window_bounds = [
            F.col(name).cast("string") for name in ("window_start", "window_end")
        ]
        error_message = F.format_string(
            "%s to %s could not be fetched: %s", *window_bounds, "cause"
        )
        data = F.when(is_usable(), F.col("data")).otherwise(
            F.raise_error(error_message)
        )
        return explode_data_rows(
            responses_df.withColumn("data", data),
            report.columns,
            "site_id",
            "publisher",
        )

    def planned_lines(
        self, report: Report, windows_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        responses_df = self._replies(report, windows_df)
        failures_df = responses_df.filter(~is_usable()).select(
            *windows_df.columns, "cause"
        )
        return (
            explode_data_rows(responses_df, report.columns, *windows_df.columns),
            failures_df,
        )

    def _replies(self, report: Report, windows_df: DataFrame) -> DataFrame:
        """Fetch each window eagerly and checkpoint the raw responses to avoid repeat API calls."""
        schema = StructType(
            [*windows_df.schema, *StructType.fromDDL("http_status int, body string")]
        )
        requests_df = windows_df.repartition(self.max_connections)
        responses_df = checkpoint_to_table(
            requests_df.mapInArrow(self._fetcher(report), schema)
        )
        caller_headers = F.transform(
            "headers", lambda name: translate(name, F.col("publisher"), TO_CALLER)
        )
        cause = F.format_string("%s, HTTP status %s", "status", "http_status")
        return decode_envelopes(responses_df).withColumns(
            {"headers": caller_headers, "cause": cause}
        )

    def _windows(self, report: Report) -> list[DateRange]:
        has_averages = not set(report.fields).isdisjoint(AVERAGED_FIELDS)
        if has_averages and "report_date" not in report.dimensions:
            # Averages from separate windows cannot be combined.
            return [report.dates]
        return report.dates.split(self.window_days)

    def _fetcher(self, report: Report) -> Callable:
        base_url = f"{self.settings.host.rstrip('/')}/api/reporting"
        credentials = base64.b64encode(
            f"{self.settings.user}:{self.settings.token}".encode()
        ).decode()
        headers = {
            "Authorization": f"Basic {credentials}",
            "Content-Type": "application/json",
        }
        transport = self.transport
        delays = (0, *self.retry_seconds)

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for window_row in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                (window,) = window_row.to_pylist()
                site_id = window["site_id"]
                publisher = window["publisher"]
                url = f"{base_url}/{site_id}/{urllib.parse.quote(publisher, safe='')}"
                dates = DateRange(window["window_start"], window["window_end"])
                request_body = build_request_body(
                    replace(report, publisher=publisher), dates
                ).encode()
                for delay in delays:
                    time.sleep(delay)
                    status, body = transport(url, headers, request_body)
                    if status is not None and status < 500 and status != 429:
                        break
                response_row = window_row.append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield response_row.append_column("body", pa.array([body], pa.string()))

        return fetch


def build_request_body(report: Report, window: DateRange) -> str:
    """Build the JSON request body for one report window, using the publisher's field names."""
    filters = [
        {
            "field": report.publisher_name(rule.field),
            "operation": rule.operation,
            "value": rule.value,
            "or_group": CONJUNCTION,
        }
        for rule in report.filters
    ]
    return json.dumps(
        {
            "fields": [report.publisher_name(name) for name in report.fields],
            "dimensions": [report.publisher_name(name) for name in report.dimensions],
            "filters": filters,
            "start_date": window.start.isoformat(),
            "end_date": window.end.isoformat(),
        }
    )
