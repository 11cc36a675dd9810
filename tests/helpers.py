"""Helpers for building small input tables and comparing results as row multisets."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tieout.crosscheck import build_crosscheck_sql

TEXT = pa.string()
ID = pa.int64()
DAY = pa.date32()
TIME = pa.timestamp("us")
MONEY, FLOAT = pa.decimal128(28, 6), pa.float64()
FILTER_TYPE = pa.struct(
    dict.fromkeys(["field", "operation", "value", "or_group"], TEXT)
)
FEED_STRING_COLUMNS = (
    """publisher report_date hotel_id hotel_chain hotel_country channel placement
    sub_placement search_type transactions custom_integer_3 profit custom_decimal_4 rank_avg
    true_rank_avg pos_avg""".split()
)

TABLE_SCHEMAS = {
    "feed_rows": {
        "site_id": ID,
        **dict.fromkeys(FEED_STRING_COLUMNS, TEXT),
        "received_at": TIME,
    },
    "property_facts": {
        "fact_date": DAY,
        "hotel_key": ID,
        "enterprise_channel_id": ID,
        "enterprise_sub_channel_id": ID,
        "site_company_group_id": ID,
        "funding_source": TEXT,
        "transactions": ID,
        "room_nights": ID,
        "revenue": MONEY,
        "consumed_revenue": MONEY,
        "loaded_at": TIME,
    },
    "hotels": {
        "hotel_key": ID,
        **dict.fromkeys(
            ["hotel_code", "hotel_name", "country_code", "hotel_attributes"], TEXT
        ),
    },
    "channels": {
        "enterprise_channel_id": ID,
        "site_company_group_id": ID,
        "channel_name": TEXT,
    },
    "sub_channels": {
        "enterprise_sub_channel_id": ID,
        "enterprise_channel_id": ID,
        "sub_channel_name": TEXT,
    },
    "sites": {"site_id": ID, "site_company_group_id": ID},
    "run_triggers": {"trigger_id": ID, "site_id": ID, "triggered_at": TIME},
    "report_requests": {
        "request_id": ID,
        "site_id": ID,
        "publisher": TEXT,
        "fields": pa.list_(TEXT),
        "dimensions": pa.list_(TEXT),
        "filters": pa.list_(FILTER_TYPE),
        "start_date": TEXT,
        "end_date": TEXT,
    },
    "report_responses": {
        "response_id": ID,
        "request_id": ID,
        "window_start": DAY,
        "window_end": DAY,
        "fetched_at": TIME,
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "mismatch_reviews": {
        "review_id": ID,
        "site_id": ID,
        "hotel_code": TEXT,
        "report_date": DAY,
        **dict.fromkeys(["channel_name", "sub_channel_name", "cause"], TEXT),
        "reviewed_at": TIME,
    },
    "orders": {"o_orderkey": ID, "o_totalprice": FLOAT},
    "lineitem": {
        "l_orderkey": ID,
        "l_extendedprice": FLOAT,
        "l_discount": FLOAT,
        "l_tax": FLOAT,
    },
}

STREAMING_TABLES = ("feed_rows", "property_facts", "report_responses")
KEY_COLUMNS = "site_id, hotelCode, date, channelName, subChannelName"
CHANNELS = ["Meta", "Search", "SEO", None]
SUB_CHANNELS = ["Generic", "Core Brand", "CoreBrand", "Brand+Prop"]


def hotel(key, code, brand="X", country="USA", **attributes):
    attributes_json = json.dumps({"enterprise": {"brand": brand, **attributes}})
    return (key, code, f"Hotel {key}", country, attributes_json)


DEFAULT_TABLES = {
    "hotels": [hotel(key, f"H-{key:02d}") for key in range(1, 21)],
    "channels": [(channel_id, 28, name) for channel_id, name in enumerate(CHANNELS)],
    "sub_channels": [
        (sub_channel_id, 0, name) for sub_channel_id, name in enumerate(SUB_CHANNELS)
    ],
    "sites": [(136, 28)],
}


def feed_row(code, amounts, day=5, label=("Meta", "Generic"), **cells):
    """Build an in-scope February 2024 feed row; ``amounts`` is (bookings, nights, revenue)."""
    amount_strings = [None if amount is None else str(amount) for amount in amounts]
    return {
        "site_id": 136,
        "publisher": "other_publishers",
        "report_date": f"2024-02-{day:02d}",
        "hotel_id": code,
        "hotel_chain": "X",
        "hotel_country": "US",
        "channel": "Advance",
        "placement": label[0],
        "sub_placement": label[1],
        **dict(zip(["transactions", "custom_integer_3", "profit"], amount_strings)),
        "received_at": datetime(2024, 2, day, 23),
        **cells,
    }


def fact(key, amounts, day=5, label=("Meta", "Generic"), **cells):
    """Build an in-scope February 2024 fact row; ``amounts`` is (bookings, nights, revenue)."""
    return {
        "fact_date": date(2024, 2, day),
        "hotel_key": key,
        "enterprise_channel_id": CHANNELS.index(label[0]),
        "enterprise_sub_channel_id": SUB_CHANNELS.index(label[1]),
        "site_company_group_id": 28,
        "transactions": amounts[0],
        "room_nights": amounts[1],
        "revenue": None if amounts[2] is None else Decimal(amounts[2]),
        "loaded_at": datetime(2024, 2, day, 23),
        **cells,
    }


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    columns = TABLE_SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_tables(data_dir, **tables):
    """Write one Parquet file per input table. Omitted tables use their defaults or are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, DEFAULT_TABLES.get(name, []))
        pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_input_batch(data_dir, batch_id, **tables):
    """Append a part file to each streaming or specified table. Batch 0 writes all tables."""
    for name in {*STREAMING_TABLES, *tables} if batch_id else TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet", f"part-{batch_id}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, DEFAULT_TABLES.get(name, []))), path
        )
    return str(data_dir)


def read_tables(data_dir):
    """Read the rows of every input table in the format accepted by ``write_tables``."""
    return {
        name: pq.read_table(
            Path(data_dir) / f"{name}.parquet", columns=list(columns)
        ).to_pylist()
        for name, columns in TABLE_SCHEMAS.items()
    }


def run_duckdb_query(data_dir, query, *crosscheck_names):
    """Run a DuckDB query against the input tables and the named cross-check results."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        for name in crosscheck_names:
            connection.sql(f"CREATE TABLE {name} AS {build_crosscheck_sql(name)}")
        return connection.sql(query).to_arrow_table()


def expected(data_dir, job_name):
    """Compute a job's expected output by running its cross-check SQL."""
    return run_duckdb_query(data_dir, build_crosscheck_sql(job_name))


def collect_records(result):
    """Collect a Spark DataFrame or Arrow table as a list of dicts."""
    return _to_arrow(result).to_pylist()


def to_row_multiset(result):
    """Return a multiset of row tuples, with floats rounded to nine significant digits."""
    return Counter(
        tuple(map(_to_hashable, row.values())) for row in collect_records(result)
    )


def assert_same_rows(actual_table, expected_table):
    actual_table = _to_arrow(actual_table)
    expected_table = _to_arrow(expected_table)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    actual_rows = to_row_multiset(actual_table)
    expected_rows = to_row_multiset(expected_table)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"


@contextmanager
def run_together(spark, request, test, scenario):
    """Submit ``scenario(session, **parameters)`` for each selected case of a parametrized test.

    Yields a dict of futures by case. Cases run concurrently because jobs on tiny tables leave most
    cores idle.
    """
    cases = [case for case in request.session.items if case.function is test]
    with ThreadPoolExecutor(4) as pool:
        yield {
            c: pool.submit(scenario, spark.newSession(), **c.callspec.params)
            for c in cases
        }


def list_data_files(data_dir):
    """List part files recursively, to detect whether a job wrote or replaced any."""
    return set(Path(data_dir).rglob("part-*"))


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with zeros so that any attempt to load them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def _to_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return repr(value) if isinstance(value, list | dict) else value
