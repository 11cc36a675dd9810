from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tieout.functions.dates import (
    DateRange,
    is_day,
    moment,
    next_at_hour,
    format_path_timestamp,
)
from tieout.functions.json_text import json_scalar, json_scalar_state
from tieout.functions.numbers import parse_number


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_number_returns_decimal_or_null(spark):
    valid_cases = {
        " 12.50\t\n": "12.5",
        "+.5": "0.5",
        "5.": "5",
        "12.50e1": "125",
        "1E-2": "0.01",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "9999999999999999999999.9999994": "9999999999999999999999.999999",
        "1e-999999999": "0",
        "0e100": "0",
        "-0.0e99999999999": "0",
    }
    invalid = [
        "",
        " ",
        None,
        "NaN",
        "inf",
        "1,204.50",
        "1e",
        "1d",
        "١٢",
        "\x001",
        "1\xa0",
        "1 2",
    ]
    invalid += ["9999999999999999999999.9999995", "1e22", "1e999999999"]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid)
    assert evaluate(spark, parse_number, expected) == expected


def test_is_day_requires_strict_format_and_valid_date(spark):
    invalid = [
        "2023-02-29",
        "2024-2-05",
        "2024-02-05 ",
        "2024-02-05\n",
        "0000-01-01",
        "",
        None,
    ]
    expected = {"2024-02-29": True, "0001-01-01": True} | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_day, expected) == expected


def test_extracts_json_scalar_and_parse_state(spark):
    # The malformed JSON documents are synthetic test data.
    expected = {
        '{"a": {"b": "caf\\u00e9 \\"x\\""}}': ['café "x"', "ok"],
        ' {"a": {"b": 21}}\n': ["21", "ok"],
        '{"a": {"b": 12345678.5}}': ["12345678.5", "ok"],
        '{"a": {"b": -12345678901234567890.12}}': ["-12345678901234567890.12", "ok"],
        '{"a": {"b": "=1"}, "c": "' + "\\n1" * 20_000 + '"}': ["=1", "ok"],
        '{"a": {"b": 1}},"end of the text"': [None, "invalid_json"],
        '{"a": {"b": false}}': ["false", "ok"],
        '{"a": {"b": "null"}}': ["null", "ok"],
        '{"a": {"b": "[1]"}}': ["[1]", "ok"],
        '{"a": {"b": ""}, "c": 1, "c": 2}': ["", "ok"],
        '{"a": {"b": [1]}}': [None, "not_scalar"],
        '{"a": {"b": {"c": 1, "c": 2}}}': [None, "not_scalar"],
        '{"a": {"b": null}}': [None, "absent"],
        '{"a": {"B": 1}, "b": 1}': [None, "absent"],
        '{"a": [{"b": 1}]}': [None, "absent"],
        "null": [None, "absent"],
        '{"a": {"b": 1}': [None, "invalid_json"],
        '{"a": {"b": 1}}]': [None, "invalid_json"],
        '{"a": {"b": 1}}, {}': [None, "invalid_json"],
        '{"a": {"b": 1},}': [None, "invalid_json"],
        '{"a": {"b": 1}, "c": NaN}': [None, "invalid_json"],
        "{'a': {'b': 1}}": [None, "invalid_json"],
        "": [None, "invalid_json"],
    }

    def extract_value_and_state(text):
        return F.array(json_scalar(text, "a", "b"), json_scalar_state(text, "a", "b"))

    assert evaluate(spark, extract_value_and_state, expected) == expected


def test_timestamps_ignore_session_timezone_dst(spark):
    expected = {
        "2024-03-10 02:30:00.9": ["2024-03-10_02-30-00", "2024-03-10_06-00-00"],
        "2024-03-09 06:00:00": ["2024-03-09_06-00-00", "2024-03-09_06-00-00"],
        "2024-03-09 06:00:00.000001": ["2024-03-09_06-00-00", "2024-03-10_06-00-00"],
    }

    def format_timestamps(text):
        timestamp = text.cast("timestamp_ntz")
        return F.array(
            format_path_timestamp(timestamp),
            format_path_timestamp(next_at_hour(timestamp, 6)),
        )

    assert evaluate(spark, format_timestamps, expected) == expected


def test_converts_timezone_aware_datetime_to_utc(spark):
    aware_dt = datetime(2024, 3, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert (
        spark.range(1).select(format_path_timestamp(moment(aware_dt))).first()[0]
        == "2024-02-29_23-00-00"
    )


def test_trailing_range_ends_on_previous_day():
    assert DateRange.before(date(2024, 3, 1), 30) == DateRange.of(
        "2024-01-31", "2024-02-29"
    )


@pytest.mark.parametrize(
    "start", ["20240101", "2024-02-30", "2025-01-01", "2024-01-01' --", 7]
)
def test_rejects_invalid_date_ranges(start):
    with pytest.raises(ValueError):
        DateRange.of(start, "2024-03-01")


@given(st.integers(1, 200), st.integers(1, 40))
def test_split_covers_range_without_gaps_or_overlaps(num_days, window_days):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(num_days)]
    windows = DateRange(days[0], days[-1]).split(window_days)
    assert [day for w in windows for day in days if w.start <= day <= w.end] == days
    assert all((w.end - w.start).days + 1 == window_days for w in windows[:-1])
