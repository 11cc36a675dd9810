import base64
import json
import re
import uuid
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import MagicMock, Mock
from urllib.error import HTTPError

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import (
    assert_same_rows,
    to_row_multiset,
    run_duckdb_query,
    expected,
    fact,
    collect_records,
    write_tables,
)
from tieout.functions.dates import DateRange
from tieout.plans.fetch_planning import volume_date_windows
from tieout.plans.reports import (
    HISTORY_REPORT,
    WindowFetchError,
    fetch_plan,
    fetch_windows,
    planned_report_fetch,
    report_scan,
)
from tieout.plans.serving import serve_pending_triggers
from tieout.plans.warehouse import warehouse_sql_scan
from tieout.sources.envelopes import decode_envelopes
from tieout.sources.exact_json import parse, format_plain_number
from tieout.sources.report_model import Filter, Report
from tieout.sources.report_source import (
    ApiSettings,
    ApiSource,
    TableSource,
    http_post,
    open_report_source,
)
from tieout.sources.tables import Tables
from tieout.sources.warehouse import DatabaseSettings, DatabaseWarehouse

# Dummy credentials for the tests.
API = ApiSettings("https://reports.example", "made-up-user", "made-up-token")
DATABASE = DatabaseSettings(
    "jdbc:example://made-up-host", "made-up-user", "made-up-password"
)

REPORT = Report(
    fields=("profit", "rank_avg"),
    dimensions=("report_date", "placement"),
    filters=(Filter("placement", "!=", "SEO"),),
    site_id=7,
    publisher="hpa",
    dates=DateRange.of("2024-02-01", "2024-02-03"),
)


def fake_api(log_dir, statuses=(200,)):
    """Build a transport that logs each call to a file and steps through ``statuses`` per window."""

    def transport(url, headers, body):
        request = json.loads(body)
        day = request["start_date"]
        attempt = len(list(log_dir.glob(f"{day}*")))
        (log_dir / f"{day}-{uuid.uuid4()}").write_text(
            json.dumps([url, headers, request])
        )
        columns = request["fields"] + request["dimensions"]
        response = {
            "headers": columns,
            "data": [] if day.endswith("03") else [[1.5, 2, day, "map"]],
        }
        return statuses[min(attempt, len(statuses) - 1)], json.dumps(response)

    return transport


def decode(spark, *bodies):
    responses_df = spark.createDataFrame(
        [(200, b) for b in bodies], "http_status int, body string"
    )
    return {row["body"]: row for row in collect_records(decode_envelopes(responses_df))}


def test_api_source_sends_one_request_per_window_with_api_field_names(spark, tmp_path):
    result_df = ApiSource(spark, API, transport=fake_api(tmp_path)).read(REPORT)
    expected_rows = {
        (7, "hpa", f"2024-02-0{day}", "map", Decimal("1.5"), 2.0): 1 for day in (1, 2)
    }
    assert to_row_multiset(result_df) == to_row_multiset(result_df) == expected_rows

    calls = [json.loads(file.read_text()) for file in sorted(tmp_path.iterdir())]
    assert len(calls) == 3
    url, headers, request = calls[0]
    assert url == "https://reports.example/api/reporting/7/hpa"
    assert (
        base64.b64decode(headers["Authorization"].split()[1])
        == b"made-up-user:made-up-token"
    )
    assert request == {
        "fields": ["profit", "true_rank_avg"],
        "dimensions": ["report_date", "search_type"],
        "filters": [
            {
                "field": "search_type",
                "operation": "!=",
                "value": "SEO",
                "or_group": "AND",
            }
        ],
        "start_date": "2024-02-01",
        "end_date": "2024-02-01",
    }


def test_timeouts_and_server_errors_are_retried(spark, tmp_path):
    transport = fake_api(tmp_path, statuses=(None, 503, 200))
    source = ApiSource(spark, API, retry_seconds=(0, 0), transport=transport)
    assert source.read(REPORT).count() == 2


def test_unauthorized_fetch_fails_without_leaking_credentials(spark, tmp_path):
    source = ApiSource(spark, API, transport=fake_api(tmp_path, statuses=(401, 200)))
    with pytest.raises(
        Exception, match="not be fetched: http_error, HTTP status 401"
    ) as exc_info:
        source.read(REPORT).count()
    assert "made-up" not in str(exc_info.value) + repr(source) + repr(DATABASE)


def test_http_post_reports_http_errors_and_timeouts(monkeypatch):
    response = MagicMock()
    response.__enter__.return_value = Mock(status=200, read=lambda: "é".encode())
    urlopen = Mock(
        side_effect=[response, HTTPError(API.host, 503, "", {}, None), TimeoutError()]
    )
    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    results = [
        http_post(API.host, {"Authorization": "made-up"}, b"{}") for _ in range(3)
    ]
    assert results == [(200, "é"), (503, None), (None, None)]
    (request,) = urlopen.call_args.args
    assert (request.method, request.unredirected_hdrs) == (
        "POST",
        {"Authorization": "made-up"},
    )


@pytest.mark.parametrize("name", ["host", "user", "token"])
def test_api_settings_reject_blank_values(name):
    with pytest.raises(ValueError, match=f"missing reporting source settings: {name}$"):
        replace(API, **{name: " "})


def test_host_selects_api_or_table_source(spark, empty_dir, tmp_path):
    assert isinstance(open_report_source(spark, API), ApiSource)
    assert_same_rows(report_scan(spark, empty_dir), expected(empty_dir, "report_scan"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        report_scan(spark, str(tmp_path))


@pytest.mark.parametrize(
    "build",
    [
        lambda: Report(fields=()),
        lambda: Report(fields=("clicks",)),
        lambda: Report(fields=("profit",), dimensions=("Placement",)),
        lambda: Filter("placement", "like", "S%"),
    ],
)
def test_unsupported_reports_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_restarted_batch_refetches_only_failed_window(spark, awkward_dir, output_dir):
    table_source = TableSource(Tables(spark, awkward_dir).read("feed_rows"))
    windows = HISTORY_REPORT.dates.split(31)

    def fail_on_second_window(report):
        if report.dates == windows[1]:
            raise ConnectionError("made up for the test")
        return table_source.read(report)

    flaky_source = Mock(read=fail_on_second_window)
    with pytest.raises(WindowFetchError, match="2024-02-01 to 2024-03-02"):
        fetch_windows(spark, flaky_source, HISTORY_REPORT, windows, output_dir)
    source = Mock(wraps=table_source)
    result_df = fetch_windows(spark, source, HISTORY_REPORT, windows, output_dir)
    source.read.assert_called_once_with(replace(HISTORY_REPORT, dates=windows[1]))
    assert_same_rows(result_df, expected(awkward_dir, "report_scan_batched"))
    with pytest.raises(ValueError, match="another report"):
        fetch_windows(
            spark, source, replace(HISTORY_REPORT, site_id=141), windows, output_dir
        )


def test_fetch_plan_refetches_only_failed_api_windows(spark, tmp_path, output_dir):
    base_transport = fake_api(tmp_path)
    recovery_marker = tmp_path / "mended"

    def transport(url, headers, body):
        response = base_transport(url, headers, body)
        return (
            (403, None)
            if url.endswith("/8/trivago") and not recovery_marker.exists()
            else response
        )

    targets = [(7, "hpa", 1), (7, "hpa", 3), (8, "trivago", 2)]
    plan_df = spark.createDataFrame(
        [
            (site, publisher, date(2024, 2, day), date(2024, 2, day))
            for site, publisher, day in targets
        ],
        "site_id bigint, publisher string, window_start date, window_end date",
    )
    source = ApiSource(spark, API, transport=transport)
    with pytest.raises(
        WindowFetchError, match="site 8, trivago, 2024-02-02 .*HTTP status 403"
    ):
        fetch_plan(source, REPORT, plan_df, output_dir)
    recovery_marker.touch()
    for _ in range(2):
        result_df = fetch_plan(source, REPORT, plan_df, output_dir)
    assert sorted(result_df.select("site_id", "placement").collect()) == [
        (7, "map"),
        (8, "map"),
    ]
    assert sorted(call.name[8:10] for call in tmp_path.glob("2024*")) == [
        "01",
        "02",
        "02",
        "03",
    ]


def test_custom_fetch_plan_matches_unbatched_report(spark, awkward_dir):
    window_columns = ["window_no", "window_start", "window_end"]
    result_df = planned_report_fetch(spark, awkward_dir, plan=volume_date_windows).drop(
        *window_columns
    )
    assert_same_rows(
        result_df, expected(awkward_dir, "planned_report_fetch").drop(window_columns)
    )


def test_decoding_preserves_cell_precision(spark):
    cells = {
        "1.50": "1.5",
        "100.0": "100",
        "-0.0": "0",
        "1E3": "1000",
        "2.5e-9": "0.0000000025",
        "1.2345678901234567890123e5": "123456.78901234567890123",
        "1" * 50 + ".25": "1" * 50 + ".25",
        '"1.50"': "1.50",
        '" caf\\u00e9\\n"': " café\n",
        "true": "true",
        "null": None,
        '[1.5, {"z": "é", "a": null}]': '[1.5,{"z":"é","a":null}]',
    }
    body = f'{{"headers": {json.dumps(list(cells))}, "data": [[{", ".join(cells)}]]}}'
    assert decode(spark, body)[body]["data"] == [list(cells.values())]


def test_decoding_handles_huge_exponents_and_deep_nesting(spark):
    nested_json = "[" * 50_000 + '{"a":1.5,"b":["]"]}' + "]" * 50_000
    cells = {
        "0e100001": "0",
        "1e100001": "1" + "0" * 100_001,
        "1e999999999": "1e999999999",
        f"7, 1e{'9' * 5000}, {nested_json}": "7",
        "[" * 1200 + "]" * 1200: "[" * 1200 + "]" * 1200,
        nested_json: nested_json,
    }
    bodies = [
        f'{{"unread": 1e99999999, "headers": ["a"], "data": [[{c}]]}}' for c in cells
    ]
    decoded = decode(spark, *bodies)
    assert [decoded[body]["status"] for body in bodies] == ["ok"] * len(bodies)
    assert [decoded[body]["data"] for body in bodies] == [
        [[cell]] for cell in cells.values()
    ]


@given(
    st.from_regex(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?", fullmatch=True)
)
def test_format_plain_number_preserves_value_without_redundant_digits(literal):
    formatted = format_plain_number(literal)
    assert Decimal(formatted) == Decimal(literal)
    assert re.fullmatch(r"(?!-0$)-?(0|[1-9]\d*)(\.\d*[1-9])?", formatted)


# The malformed fragments are synthetic test data.
@pytest.mark.parametrize(
    "core", ["NaN", "[],NaN", "1,", "[1}", "[", "]", '"', "[][]", "-[]"]
)
def test_parse_rejects_deeply_nested_malformed_json(core):
    with pytest.raises(ValueError):
        parse("[" * 50_000 + core + "]" * 50_000)


def test_only_strict_json_is_accepted(spark):
    # The malformed bodies are synthetic test data.
    expected_statuses = {
        '{"headers": ["a"], "pretty_headers": {"a": "A", "a": "A"}, "data": [[1]]}': "ok",
        '{"headers": ["a"], "data": [["\\ud800"]]}': "ok",
        '{"headers": ["a"], "data": [[NaN]]}': "malformed",
        '{"headers": ["a"], "data": [[1],]}': "malformed",
        "{'headers': ['a'], 'data': []}": "malformed",
        "[" * 100_000: "malformed",
    }
    assert {
        body: row["status"] for body, row in decode(spark, *expected_statuses).items()
    } == expected_statuses


def fake_database(spark, data_dir, query_log):
    """Mock a session whose JDBC reader queries DuckDB and records options and row counts."""

    def options(**jdbc_options):
        arrow_table = run_duckdb_query(
            data_dir, f"FROM {jdbc_options['dbtable'].replace('star.', '')}"
        )
        query_log[jdbc_options["dbtable"].split()[-1]] = {
            **jdbc_options,
            "rows": len(arrow_table),
        }
        schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
        return Mock(load=lambda: spark.createDataFrame(arrow_table, schema))

    session = Mock()
    session.read.format("jdbc").options = options
    return session


def test_database_preaggregates_facts_visible_to_same_triggers(
    spark, tmp_path, output_dir
):
    facts = [
        fact(1, (1, 1, 10), loaded_at=datetime(2024, 2, day)) for day in range(6, 16)
    ]
    triggers = [(1, 136, datetime(2024, 2, 8)), (2, 136, datetime(2024, 2, 12))]
    data_dir = write_tables(
        tmp_path / "tables", property_facts=facts, run_triggers=triggers
    )
    query_log = {}
    warehouse = DatabaseWarehouse(fake_database(spark, data_dir, query_log), DATABASE)
    results_df = serve_pending_triggers(Tables(spark, data_dir), warehouse, output_dir)
    assert dict(results_df.select("trigger_id", "snapshot_revenue_diff").collect()) == {
        1: -30,
        2: -70,
    }
    assert (query_log["daily_totals"]["rows"], query_log["used_hotels"]["rows"]) == (
        3,
        1,
    )


def test_warehouse_extract_filters_by_group_and_start_date(spark, awkward_dir):
    extract_df = warehouse_sql_scan(
        spark, awkward_dir, group_id=99, start_date="2024-02-20"
    )
    assert {row["site_company_group_id"] for row in collect_records(extract_df)} == {99}
    assert min(row["date"] for row in collect_records(extract_df)) >= "2024-02-20"


@pytest.mark.parametrize(
    "parameters",
    [{"group_id": "28 OR 1=1"}, {"group_id": True}, {"end_date": "2024-02-29'; --"}],
)
def test_template_parameters_must_be_dates_and_integers(spark, empty_dir, parameters):
    with pytest.raises(ValueError):
        warehouse_sql_scan(spark, empty_dir, **parameters)
