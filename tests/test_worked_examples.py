"""Hand-calculated job results, including ties and boundary cases. Day numbers refer to February 2024."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    to_row_multiset,
    fact,
    feed_row,
    hotel,
    run_together,
    write_tables,
)
from tieout.catalog import jobs
from tieout.functions.dates import DateRange

SEARCH = ("Search", "Generic")
HEADERS = ("report_date", "profit")
EXAMPLES = {}


def example(name, columns, rows, settings=None, **tables):
    EXAMPLES[name] = {
        "columns": columns,
        "rows": rows,
        "settings": settings,
        "tables": tables,
    }


def make_revenue_rows(code_or_key, revenue_by_day):
    """Build revenue-only feed rows for a hotel code, or fact rows for a hotel key."""
    make_row = feed_row if isinstance(code_or_key, str) else fact
    return [
        make_row(code_or_key, (0, 0, revenue), day)
        for day, revenue in revenue_by_day.items()
    ]


def make_request(
    request_id,
    start="2024-02-01",
    end="2024-02-10",
    site=136,
    fields=("profit",),
    rule=None,
):
    return (
        request_id,
        site,
        "hpa",
        list(fields),
        None,
        [rule] if rule else None,
        start,
        end,
    )


def make_response(
    response_id, request_id, start_day, end_day, rows=(), status=200, headers=HEADERS
):
    window = date(2024, 2, start_day), date(2024, 2, end_day)
    body = json.dumps({"headers": headers, "data": rows})
    return response_id, request_id, *window, datetime(2024, 3, 1), status, body


example(
    "mismatch_causes",
    ["hotelCode", "day(date)", "cause"],
    [
        *[
            ("H01", 5, "rounding"),
            ("H02", 5, "revenue_only"),
            *[("H03", 5, "channel_shift")] * 2,
        ],
        *[("H04", 5, "day_shift"), ("H04", 6, "day_shift")],
        *[("H05", 5, "feed_only"), ("H05", 7, "warehouse_only")],
        *[("H06", 5, "doubled"), ("H07", 5, "other")],
    ],
    feed_rows=[feed_row(f"H0{key}", (1, 1, 10)) for key in range(1, 9)],
    property_facts=[
        *[
            fact(1, (1, 1, "10.99")),
            fact(2, (1, 1, 11)),
            fact(3, (1, 1, 10), label=SEARCH),
        ],
        *[fact(4, (1, 1, 10), 6), fact(5, (1, 1, 10), 7), fact(6, (2, 2, 20))],
        *[fact(7, (2, 2, 21)), fact(8, (1, 1, "10.009"))],
    ],
)
example(
    # Day 8 is exactly five MADs from the median of days 1-7; day 10 has an even number of prior values.
    "gap_anomalies",
    ["day(date)", "median_diff", "mad", "is_anomaly"],
    [(8, 4.0, 2.0, False), (10, 4.5, 2.0, True)],
    feed_rows=make_revenue_rows(
        "H01", {**{day: day for day in range(1, 8)}, 8: 14, 10: "14.51"}
    ),
)
example(
    # H02 ties between lags 1 and -1, shifting H03 exactly halves its gap, and H04 is offset by four days.
    "hotel_day_lag",
    ["hotelCode", "lag_days", "gap_unshifted", "gap_shifted"],
    [("H01", -3, 20, 0), ("H02", 1, 30, 10)],
    feed_rows=[
        *make_revenue_rows("H01", {5: 10}) + make_revenue_rows("H02", {4: 10, 6: 10}),
        *make_revenue_rows("H03", {6: 10, 20: 20}) + make_revenue_rows("H04", {9: 10}),
    ],
    property_facts=make_revenue_rows(1, {8: 10})
    + [fact(key, (0, 0, 10)) for key in (2, 3, 4)],
)
example(
    "fetch_coverage_gaps",
    ["request_id", "day(first_day)", "day(last_day)", "kind", "num_days"],
    [(1, 2, 4, "overlap", 3), (1, 6, 8, "gap", 3), (2, 1, 10, "gap", 10)],
    report_requests=[
        make_request(1),
        make_request(2),
        make_request(3),
        make_request(4, site=None),
    ],
    report_responses=[
        *[
            make_response(1, 1, 1, 4),
            make_response(2, 1, 2, 3),
            make_response(3, 1, 3, 5),
        ],
        *[
            make_response(4, 1, 6, 7, status=500),
            make_response(5, 1, 8, 6),
            make_response(6, 1, 9, 20),
        ],
        *[make_response(7, 3, 1, 10), make_response(8, 3, 1, 10)],
    ],
)
PLANNING_ARGS = {"dates": DateRange.of("2024-02-01", "2024-02-20"), "targets": [6]}
PLANNING_FEED_ROWS = [
    feed_row("H01", (1, 1, 1), day) for day in [1] * 3 + [5] * 25 + [9]
]
example(
    # Window sizes in days: 1 * 6 / 3 + 1 = 3, 4 after the empty window, 4 * 6 / 25 + 1 = 1, then 1 * 6 / 1 + 1 = 7.
    "adaptive_date_windows",
    ["window_no", "day(window_start)", "day(window_end)", "num_rows"],
    [
        (1, 1, 1, 3),
        (2, 2, 4, 0),
        (3, 5, 8, 25),
        (4, 9, 9, 1),
        (5, 10, 16, 0),
        (6, 17, 20, 0),
    ],
    PLANNING_ARGS,
    feed_rows=PLANNING_FEED_ROWS,
)
example(
    "volume_date_windows",
    ["window_no", "day(window_start)", "day(window_end)", "num_rows"],
    [(1, 1, 5, 28), (2, 6, 20, 1)],
    PLANNING_ARGS,
    feed_rows=PLANNING_FEED_ROWS,
)
example(
    "mismatch_streaks",
    ["day(first_day)", "day(last_day)", "revenue_diff", "is_ongoing"],
    [(1, 3, 1, False), (8, 10, 3, True)],
    feed_rows=make_revenue_rows(
        "H01", {1: 1, 2: -1, 3: 1, 4: 0, 5: 1, 6: 1, 8: 1, 9: 1, 10: 1}
    ),
)
example(
    "missing_day_ranges",
    ["day(first_day)", "day(last_day)", "missing_side", "other_lines", "other_revenue"],
    [(1, 2, "warehouse", 2, 5), (4, 4, "feed", 1, 7), (6, 6, "feed", 1, 8)],
    feed_rows=make_revenue_rows("H01", {1: 5, 2: 0, 3: 1}),
    property_facts=make_revenue_rows(2, {3: 0, 4: 7, 6: 8}),
)
example(
    "top_discrepancies",
    ["diff_rank", "hotelCode", "num_mismatches"],
    [(1, "c", 3), (2, "B", 3)],
    {"per_day": 2},
    feed_rows=make_revenue_rows("a", {5: 4})
    + make_revenue_rows("B", {5: -4})
    + make_revenue_rows("c", {5: -9}),
)
example(
    "hotel_scorecard",
    [
        "hotel_rank",
        "hotelCode",
        "net_revenue_diff",
        "gross_revenue_diff",
        "cumulative_share",
    ],
    [(1, "A", 0, 6, 0.5), (2, "B", 6, 6, 1.0), (3, "C", 0, 0, 1.0)],
    feed_rows=make_revenue_rows("B", {5: 6})
    + make_revenue_rows("A", {5: 3, 6: -3})
    + make_revenue_rows("C", {5: "0.009"}),
)
example(
    # A scores (5 * 5 - 5 * 0) ** 2 / (5 * 5 * 10) = 2.5; B, with mismatches on four of five days, scores 1.6.
    "gap_change_points",
    ["hotelCode", "day(change_day)", "rate_before", "rate_after", "score"],
    [("A", 6, 0.0, 1.0, 2.5)],
    feed_rows=[
        *make_revenue_rows("A", {day: int(day > 5) for day in range(1, 11)}),
        *make_revenue_rows("B", {day: int(day > 6) for day in range(1, 11)}),
    ],
)
example(
    "tolerance_sweep",
    ["double(tolerance)", "num_mismatches", "double(accepted_revenue_diff)"],
    [
        (0.005, 2, 0),
        (0.01, 2, 0),
        (0.05, 1, 0.01),
        (1, 1, 0.01),
        (10, 1, 0.01),
        (100, 0, 10.01),
    ],
    feed_rows=make_revenue_rows("H01", {1: "-0.01", 2: 10}),
)
example(
    "hotel_code_families",
    ["hotelCode", "family_code", "family_size"],
    [("A1", "A1", 3), ("B", "A1", 3), ("C", "A1", 3), ("D", "D", 1)],
    hotels=[
        *[hotel(1, "C", formerCode="B"), hotel(2, "A-1", formerCode="B")],
        *[hotel(3, "D", formerCode="D"), hotel(4, None, formerCode=["C"])],
    ],
)
example(
    "request_validation",
    ["request_id", "verdict"],
    list(
        enumerate(
            ["ok", "no_target", "bad_dates", "bad_dates", "bad_fields", "bad_filter"]
        )
    ),
    report_requests=[
        *[make_request(0, end="2024-02-01"), make_request(1, site=None, fields=())],
        *[make_request(2, end="2024-02-30"), make_request(3, end="2024-01-31")],
        *[
            make_request(4, fields=["Profit"]),
            make_request(5, rule=("channel", "=", "x", "OR")),
        ],
    ],
)
example(
    "refetch_drift",
    [
        "first_response_id",
        "last_response_id",
        "rows_removed",
        "rows_added",
        "is_stable",
    ],
    [(1, 2, 0, 0, True), (3, 4, 2, 1, False)],
    report_responses=[
        make_response(1, 1, 1, 1, [["a", 1]]),
        make_response(2, 1, 1, 1, [[1, "a"]], headers=("profit", "report_date")),
        *[
            make_response(3, 1, 2, 2, [["a", 1]] * 3),
            make_response(4, 1, 2, 2, [["a", 1], ["a", None]]),
        ],
        *[make_response(5, 1, 2, 2, status=500), *[make_response(6, 1, 3, 3)] * 2],
    ],
)
ROWS_WITH_BAD_DATES = [
    ["2024-02-01", 1],
    ["2024-02-02", 2],
    ["2024-02-04", 4],
    ["2024-02-05", 8],
    ["2-3", 9],
]
example(
    # The first response is superseded, and the third references an unknown request.
    "response_stray_rows",
    ["response_id", "problem", "num_rows", "profit"],
    [(2, "before_window", 1, 1), (2, "after_window", 2, 12), (2, "bad_date", 1, 9)],
    report_requests=[make_request(1)],
    report_responses=[
        make_response(response_id, request_id, 2, 3, ROWS_WITH_BAD_DATES)
        for response_id, request_id in ((1, 1), (2, 1), (3, 9))
    ],
)
example(
    "doubled_loads",
    ["day(fact_date)", "distinct_facts", "repeated_facts", "extra_revenue"],
    [(5, 10, 9, 18)],
    property_facts=[
        fact(key, (1, 1, 2), day)
        for day, num_distinct, num_duplicates in ((5, 10, 9), (6, 10, 8), (7, 2, 2))
        for key in [*range(num_distinct), *range(num_duplicates)]
    ],
)
example(
    "repeat_explained_keys",
    ["hotelCode", "revenue_diff", "repeated_on"],
    [("H01", 5, "feed"), ("H02", -5, "warehouse"), ("H03", 5, "both")],
    feed_rows=[feed_row(f"H0{key}", (1, 1, 5)) for key in (1, 1, 2, 3, 3, 3, 4, 4)],
    property_facts=[fact(key, (1, 1, 5)) for key in (1, 2, 2, 3, 3, 4, 4)],
)
example(
    "unmirrored_cancellations",
    ["hotelCode", "revenue", "fact_cancellations", "days_to_cancel"],
    [("H01", 5, 1, 4), ("H03", 5, 1, None)],
    feed_rows=[feed_row("H02", (-1, -1, -5))],
    property_facts=[
        fact(1, (1, 1, 5)),
        *[fact(key, (-1, -1, -5), loaded_at=datetime(2024, 2, 9)) for key in (1, 2, 3)],
    ],
)
FACTS = [fact(1, (1, None, "2.5")), fact(1, (2, None, 1)), fact(99, (1, 1, 1))]
example(
    "star_join",
    ["hotelCode", "channelName", "bookings"],
    [("H-01", "Meta", 1), ("H-01", "Meta", 2)],
    property_facts=FACTS,
)
example(
    "warehouse_daily_agg",
    ["hotelCode", "date", "bookings", "roomNights", "revenue"],
    [("H-01", "2024-02-05", 3, None, Decimal("3.5"))],
    property_facts=FACTS,
)
example(
    "run_verdict",
    ["site_id", "num_records", "num_mismatches", "status"],
    [(136, 2, 1, "Failure"), (141, 0, 0, "Success")],
    sites=[(136, 28), (141, 31)],
    feed_rows=make_revenue_rows("H01", {5: "0.009", 6: "0.01"}),
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    job_registry = jobs()

    def run_example(session, name):
        case = EXAMPLES[name]
        tables = write_tables(base_dir / name, **case["tables"])
        result_df = job_registry[name](session, tables, **case["settings"] or {})
        return to_row_multiset(result_df.selectExpr(case["columns"]))

    with run_together(
        spark, request, test_a_job_gives_the_rows_worked_out, run_example
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_a_job_gives_the_rows_worked_out(results, request, name):
    assert results[request.node].result() == Counter(EXAMPLES[name]["rows"])
