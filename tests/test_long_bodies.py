"""Long replies decode like short ones, in little memory. All bodies are made up for the tests."""

import json
import tracemalloc
from datetime import date, datetime

import pyarrow as pa
import pytest

from tests.helpers import write_tables
from tieout.diagnostics.fetch_checks import response_stray_rows
from tieout.sources import exact_json
from tieout.sources.envelopes import decode_bodies

HEADERS = ["report_date", "hotel_id", "transactions", "profit"]
ROWS = [["2024-02-05", f"H-{number}😀", number, 10.25] for number in range(100_000)]
LONG_BODY = json.dumps({"data": ROWS, "headers": HEADERS}, ensure_ascii=False)


@pytest.mark.parametrize("with_data", [True, False])
def test_large_body_is_not_materialized_as_python_objects(with_data):
    bodies = pa.array([LONG_BODY])
    tracemalloc.start()
    try:
        decoded = decode_bodies(bodies, with_data)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * bodies.nbytes
    (envelope,) = decoded.to_pylist()
    assert (envelope["status"], envelope["num_rows"]) == ("ok", len(ROWS))
    assert envelope["data"] == (
        [[*map(str, row)] for row in ROWS] if with_data else None
    )


@pytest.mark.parametrize("run_bytes", [0, 12])
def test_chunked_decoding_matches_unchunked_decoding(monkeypatch, run_bytes):
    base_body = ' {"data":[[0]], "headers":["a","é"],"d\\u0061ta" : [ [1.50,"],é"] ,[{"b":[]},1e2,3]]} '
    bodies = [
        None,
        base_body,
        base_body.replace("1.50", "NaN"),
        base_body.replace("1.50", "1" * 5000),
    ]
    bodies += [
        base_body.replace("1.50", "[" * 50_000 + "]" * 50_000),
        '{"data":[[1],[NaN]]}',
    ]
    bodies += [
        f'{base_body[:-2]},"data":{data}}}'
        for data in ("null", "[ ]", "[1]", "[[1]]", "{}")
    ]
    for i in range(len(base_body)):
        bodies += [
            base_body[:i] + char + base_body[i + 1 :] for char in ["", *'[]{},:"\\ ']
        ]
    unchunked = decode_bodies(pa.array(bodies), True).to_pylist()
    assert len({envelope["status"] for envelope in unchunked}) == 5
    monkeypatch.setattr(exact_json, "RUN_BYTES", run_bytes)
    assert decode_bodies(pa.array(bodies), True).to_pylist() == unchunked


def test_pruned_columns_are_not_decoded_but_affect_status():
    bodies = [
        json.dumps({"headers": ["a", "b", "a", "c"], "data": [[*range(n)]]})
        for n in (4, 3)
    ]
    full, short = decode_bodies(pa.array(bodies), True, only=["a"]).to_pylist()
    assert (full["status"], full["headers"], full["data"]) == (
        "ok",
        ["a", "a"],
        [["0", "2"]],
    )
    assert (short["status"], short["data"]) == ("short_row", None)


def test_finds_all_out_of_window_rows_in_large_body(spark, tmp_path):
    day = date(2024, 2, 6)
    responses = [(1, 7, day, day, datetime(2024, 2, 7), 200, LONG_BODY)]
    input_dir = write_tables(
        tmp_path, report_requests=[{"request_id": 7}], report_responses=responses
    )
    out_of_window_rows = response_stray_rows(spark, input_dir).collect()
    assert out_of_window_rows == [(1, 7, day, day, "before_window", 100_000, 1_025_000)]
