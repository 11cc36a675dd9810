"""Adjustment facts resolve the discrepancies they record; repaired fetches cover each date once."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import list_data_files, feed_row, collect_records, write_tables
from tieout.plans.corrections import correction_journal
from tieout.plans.gap_repair import fetch_gap_repair


def test_each_date_uses_latest_response_or_is_refetched(spark, tmp_path, output_dir):
    def make_request(request_id, dimensions):
        return (
            request_id,
            136,
            "other_publishers",
            ["profit"],
            dimensions,
            [],
            *date_range,
        )

    def make_response(response_id, start_day, end_day, days, status=200):
        rows = [[f"2024-02-{day:02d}", response_id] for day in days]
        body = json.dumps({"headers": ["report_date", "profit"], "data": rows})
        window = date(2024, 2, start_day), date(2024, 2, end_day)
        return response_id, 1, *window, datetime(2024, 3, response_id), status, body

    date_range = "2024-02-01", "2024-02-06"
    sources = {
        "report_requests": [
            make_request(1, ["report_date", "hotel_id"]),
            make_request(2, ["hotel_id"]),
        ],
        "report_responses": [
            make_response(1, 1, 3, [1, 1, 2, 3, 5, 31]),
            *[make_response(2, 2, 3, [2])] * 2,
            make_response(3, 4, 5, [4], status=500),
            make_response(4, 6, 7, [7]),
        ],
        "feed_rows": [
            feed_row(code, (1, 1, 50), day) for code in "AB" for day in (3, 4, 6)
        ],
    }
    input_dir = write_tables(tmp_path / "tables", **sources)
    columns = (
        F.day("date"),
        "origin",
        "response_id",
        "num_rows",
        "profit",
        "transactions",
    )
    expected_rows = [(1, "stored", 1, 2, 2, None), (2, "stored", 2, 1, 2, None)]
    expected_rows.append((4, "refetched", None, 2, 100, None))
    repaired_df = fetch_gap_repair(spark, input_dir, output_dir=output_dir)
    assert sorted(repaired_df.select(*columns).collect()) == expected_rows

    excluded_rows = collect_records(
        spark.read.parquet(f"{output_dir}/set_aside_lines/*")
    )
    assert {row["report_date"][-2:]: row["reason"] for row in excluded_rows} == {
        **{"02": "covered_twice", "03": "covered_twice", "05": "outside_window"},
        **{"07": "outside_request", "31": "bad_date"},
    }
    assert (
        spark.read.parquet(f"{output_dir}/unrepairable_requests/*").first().request_id
        == 2
    )

    files = list_data_files(output_dir)
    write_tables(input_dir, **sources | {"feed_rows": []})
    repaired_df = fetch_gap_repair(spark, input_dir, output_dir=output_dir)
    assert (
        sorted(repaired_df.select(*columns).collect()) == expected_rows
        and list_data_files(output_dir) == files
    )
