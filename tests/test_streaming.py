"""Test that streaming results are independent of file splits, batch boundaries and restarts."""

from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    STREAMING_TABLES,
    list_data_files,
    write_input_batch,
    fact,
    feed_row,
    collect_records,
)
from tieout.catalog import jobs
from tieout.session import session_settings
from tieout.streaming.alerts import stream_mismatch_transitions, stream_overdue_keys
from tieout.streaming.fetches import landing_table, stream_response_ingest

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}


@pytest.fixture(autouse=True)
def two_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_one_third_of_input(data_dir, batch_index):
    tables = generate_edge_case_tables()
    batch_tables = {name: tables[name][batch_index::3] for name in STREAMING_TABLES}
    return write_input_batch(
        data_dir,
        batch_index,
        **(batch_tables if batch_index else tables | batch_tables),
    )


def test_landing_table_matches_retained_responses(spark, tmp_path, output_dir):
    for batch_index in range(2):
        data_dir = write_one_third_of_input(tmp_path, batch_index)
        windows = collect_records(
            stream_response_ingest(spark, data_dir, output_dir=output_dir)
        )
    landed_rows = collect_records(landing_table(spark, output_dir).read())
    expected = [
        (w["kept_response_id"], w["num_rows"])
        for w in windows
        if w["num_rows"] is not None
    ]
    assert sorted(
        (row["response_id"], len(row["data"])) for row in landed_rows
    ) == sorted(expected)
    quarantine_df = spark.read.parquet(
        f"{output_dir}/response_stream/response_quarantine"
    )
    assert quarantine_df.dropna(subset="reason").count() == sum(
        w["num_failures"] for w in windows
    )


def test_key_is_overdue_only_after_deadline(spark, tmp_path, output_dir):
    def get_overdue_hotel_codes(as_of):
        overdue_df = stream_overdue_keys(
            spark, str(tmp_path), as_of=as_of, output_dir=output_dir
        )
        return sorted(row["hotelCode"] for row in collect_records(overdue_df))

    deadline = datetime(2024, 2, 7, 23)
    write_input_batch(
        tmp_path, 0, feed_rows=[feed_row("H01", (1, 1, 1)), feed_row("H02", (1, 1, 1))]
    )
    assert get_overdue_hotel_codes(deadline) == []
    assert get_overdue_hotel_codes(deadline + timedelta(seconds=1)) == ["H01", "H02"]
    write_input_batch(
        tmp_path, 1, property_facts=[fact(1, (0, 0, 0), loaded_at=deadline)]
    )
    assert get_overdue_hotel_codes(None) == ["H02"]


def test_each_transition_is_written_to_the_outbox_once(spark, tmp_path, output_dir):
    write_input_batch(tmp_path, 0, feed_rows=[feed_row("H01", (1, 1, 1))])
    run_stream = partial(
        stream_mismatch_transitions, spark, str(tmp_path), output_dir=output_dir
    )
    assert run_stream(as_of=datetime(2024, 2, 6, 6)).count() == 1
    write_input_batch(
        tmp_path, 1, property_facts=[fact(1, (1, 1, 1), loaded_at=datetime(2024, 2, 9))]
    )
    assert run_stream(as_of=datetime(2024, 2, 9, 5)).count() == 1
    for _ in range(2):
        assert run_stream(as_of=datetime(2024, 2, 9, 7)).count() == 2
    assert sorted(
        (row["checked_at"], row["transition"]) for row in read_outbox_rows(output_dir)
    ) == [
        (datetime(2024, 2, 6, 6), "opened"),
        (datetime(2024, 2, 9, 6), "closed"),
    ]


def test_mismatch_resolved_before_check_emits_no_alert(spark, tmp_path, output_dir):
    write_input_batch(tmp_path, 0, feed_rows=[feed_row("H01", (1, 1, 1))])
    run_stream = partial(
        stream_mismatch_transitions, spark, str(tmp_path), output_dir=output_dir
    )
    assert run_stream().count() == 1
    write_input_batch(
        tmp_path,
        1,
        property_facts=[fact(1, (1, 1, 1), loaded_at=datetime(2024, 2, 6, 2))],
    )
    assert run_stream().count() == 0
    assert read_outbox_rows(output_dir) == []


def read_outbox_rows(output_dir):
    """Return every row ever written to the outbox, including retractions."""
    files = list_data_files(f"{output_dir}/transitions/outbox")
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
