"""Stateful jobs produce the same result when run incrementally, restarted or rerun."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    write_input_batch,
    run_duckdb_query,
    expected,
    fact,
    feed_row,
    collect_records,
    write_tables,
)
from tieout.diagnostics.inputs import feed_validation
from tieout.plans import loads
from tieout.plans.history import comparison_versions
from tieout.plans.loads import comparison_upsert
from tieout.plans.responses import response_ingest, response_triage
from tieout.plans.triggers import (
    comparison_window_refresh,
    snapshot_backfill,
    triggered_runs,
)
from tieout.streaming.totals import stream_feed_dedup

TABLES = generate_edge_case_tables()
TRIGGERS = sorted(
    {trigger for trigger in TABLES["run_triggers"] if trigger[1] in (136, None)},
    key=lambda t: (t[2], t[0]),
)


def write_tables_with_overrides(input_dir, **overrides):
    return write_tables(input_dir, **{**TABLES, **overrides})


@pytest.mark.parametrize(
    "job", [triggered_runs, snapshot_backfill, comparison_versions]
)
def test_appends_new_runs_without_rewriting_existing_files(
    spark, tmp_path, output_dir, job
):
    job(
        spark,
        write_tables_with_overrides(tmp_path / "early", run_triggers=TRIGGERS[:3]),
        output_dir=output_dir,
    )
    initial_files = list_data_files(output_dir)
    all_runs_dir = write_tables_with_overrides(tmp_path / "all", run_triggers=TRIGGERS)
    for _ in range(2):
        result_df = job(spark, all_runs_dir, output_dir=output_dir)
        assert_same_rows(result_df, expected(all_runs_dir, job.__name__))
    assert initial_files <= list_data_files(output_dir)


def test_incomplete_snapshot_is_ignored_and_rewritten(spark, tmp_path, output_dir):
    input_dir = write_tables_with_overrides(
        tmp_path / "tables", run_triggers=TRIGGERS[-1:]
    )
    for timestamp in (f"{TRIGGERS[-1][2]:%Y-%m-%d_%H-%M-%S}", "2020-01-01_06-00-00"):
        snapshot_dir = Path(output_dir, "snapshots", "site_id=136", f"dt={timestamp}")
        snapshot_dir.mkdir(parents=True)
        # Simulate a file truncated by an interrupted write.
        (snapshot_dir / "part-0.csv").write_text('header\n"cut off')
    result_df = snapshot_backfill(spark, input_dir, output_dir=output_dir)
    assert_same_rows(result_df, expected(input_dir, "snapshot_backfill"))


def test_incremental_refresh_matches_full_refresh(spark, tmp_path, output_dir):
    other_site_trigger = next(
        trigger for trigger in TABLES["run_triggers"] if trigger[1] == 141
    )
    triggers = [TRIGGERS[2], other_site_trigger, TRIGGERS[-1], TRIGGERS[-1]]
    for batch_id, trigger in enumerate(triggers):
        input_dir = write_tables_with_overrides(
            tmp_path / str(batch_id), run_triggers=[trigger]
        )
        result_df = comparison_window_refresh(spark, input_dir, output_dir=output_dir)
    all_runs_dir = write_tables_with_overrides(tmp_path / "all", run_triggers=triggers)
    assert_same_rows(result_df, expected(all_runs_dir, "comparison_window_refresh"))


def test_upsert_merges_late_lines_regardless_of_timestamp(spark, tmp_path, output_dir):
    line = feed_row("H01", (1, 1, 5), received_at=datetime(2024, 3, 2, 6))
    input_dir = write_input_batch(tmp_path / "tables", 0, feed_rows=[line])
    comparison_upsert(spark, input_dir, output_dir=output_dir)
    load_times = [datetime(2024, 3, 2, 5, 59), datetime(2024, 2, 6)]
    write_input_batch(
        input_dir, 1, property_facts=[fact(1, (1, 1, 5), loaded_at=load_times[0])]
    )
    write_input_batch(
        input_dir, 2, property_facts=[fact(1, (0, 0, 0), loaded_at=load_times[1])]
    )
    result_df = comparison_upsert(spark, input_dir, output_dir=output_dir)
    counts_df = result_df.select(
        "feed_lines", "fact_lines", "hasDiff", "first_load", "last_load"
    )
    assert counts_df.collect() == [(1, 2, 0, 2, 4)]
    with pytest.raises(ValueError, match="load_bounds"):
        comparison_upsert(spark, input_dir, load_bounds=(), output_dir=output_dir)


@pytest.mark.parametrize("second_name", [0, 1])
def test_rewritten_source_table_is_not_double_counted(
    spark, tmp_path, output_dir, second_name
):
    feed = [feed_row("H01", (1, 1, 5))]
    late_facts = [fact(1, (1, 1, 5), loaded_at=datetime(2024, 6, 1))]
    for batch_id, facts in ((0, []), (second_name, late_facts)):
        Path(tmp_path, "tables", "feed_rows.parquet", "part-0.parquet").unlink(
            missing_ok=True
        )
        input_dir = write_input_batch(
            tmp_path / "tables", batch_id, feed_rows=feed, property_facts=facts
        )
        result_df = comparison_upsert(spark, input_dir, output_dir=output_dir)
    counts_df = result_df.select(
        "feed_lines", "fact_lines", "hasDiff", "first_load", "last_load"
    )
    assert counts_df.collect() == [(1, 1, 0, 2, 4)]


def test_history_handles_out_of_order_runs_and_lines(spark, tmp_path, output_dir):
    def make_line(day, revenue):
        return feed_row("H01", (0, 0, revenue), received_at=datetime(2024, 2, day))

    def make_trigger(day):
        return day, 136, datetime(2024, 2, day, 6)

    def process_batch(batch_id, **new_rows):
        input_dir = write_input_batch(tmp_path / "tables", batch_id, **new_rows)
        rows = collect_records(
            comparison_versions(spark, input_dir, output_dir=output_dir)
        )
        end_days = {
            row["version_no"]: row["valid_to"] and row["valid_to"].day for row in rows
        }
        return sorted(
            (r["valid_from"].day, end_days[r["version_no"]], r["revenue_diff"])
            for r in rows
        )

    feed = [make_line(day, 1) for day in (20, 21, 22)]
    assert process_batch(
        0, feed_rows=feed, run_triggers=[make_trigger(20), make_trigger(22)]
    ) == [
        (20, 22, 1),
        (22, None, 3),
    ]
    assert process_batch(1, run_triggers=[make_trigger(21)]) == [
        (20, 21, 1),
        (21, 22, 2),
        (22, None, 3),
    ]
    assert process_batch(2, feed_rows=[make_line(21, -1)]) == [
        (20, 22, 1),
        (22, None, 2),
    ]


def test_new_trigger_preserves_dates_outside_refresh_window(
    spark, tmp_path, output_dir
):
    triggers = [(1, 136, datetime(2024, 2, 10)), (2, 136, datetime(2024, 4, 10))]
    february_rows = [feed_row("H01", (1, 1, 5))]
    input_dir = write_tables(
        tmp_path / "tables", feed_rows=february_rows, run_triggers=triggers[:1]
    )
    comparison_window_refresh(spark, input_dir, output_dir=output_dir)
    initial_files = list_data_files(f"{output_dir}/standing_comparison")

    # Append two triggers, one superseded by an already applied trigger, and expire February's rows.
    april_rows = [feed_row("H02", (1, 1, 7), report_date="2024-04-01")]
    write_tables(
        input_dir,
        feed_rows=april_rows,
        run_triggers=[*triggers, (3, 136, datetime(2024, 2, 8))],
    )
    result_df = comparison_window_refresh(spark, input_dir, output_dir=output_dir)
    assert sorted(result_df.select("trigger_id", "hotelCode").collect()) == [
        (1, "H01"),
        (2, "H02"),
    ]
    assert initial_files <= list_data_files(output_dir)


@pytest.mark.parametrize(
    "job", [triggered_runs, snapshot_backfill, comparison_window_refresh]
)
def test_poll_without_new_triggers_reads_no_source_and_writes_nothing(
    spark, tmp_path, output_dir, job
):
    feed = [feed_row("H01", (1, 1, 5))]
    triggers = [(1, 136, datetime(2024, 2, 10))]
    input_dir = write_tables(tmp_path / "tables", feed_rows=feed, run_triggers=triggers)
    first_result = job(spark, input_dir, output_dir=output_dir).toArrow()
    files = list_data_files(output_dir)
    Path(input_dir, "feed_rows.parquet").unlink()
    assert_same_rows(job(spark, input_dir, output_dir=output_dir), first_result)
    assert list_data_files(output_dir) == files


def test_ingested_response_is_not_decoded_again(spark, tmp_path, output_dir):
    def make_response(response_id, rows):
        day = date(2024, 2, response_id)
        body = json.dumps({"headers": ["profit"], "data": rows})
        return response_id, 1, day, day, datetime(2024, 3, 1), 200, body

    # If the first body were decoded again, the extra row added to it would be ingested too.
    for responses in (
        [make_response(1, [[1]])],
        [make_response(1, [[1], [9]]), make_response(2, [[2]])],
    ):
        input_dir = write_tables(
            tmp_path / "tables",
            report_requests=[(1, 136, "hpa")],
            report_responses=responses,
        )
        lines_df = response_ingest(spark, input_dir, output_dir=output_dir)
    assert sorted(row["profit"] for row in collect_records(lines_df)) == ["1", "2"]


def test_response_ingest_is_incremental_and_idempotent(
    spark, awkward_dir, tmp_path, output_dir
):
    responses = TABLES["report_responses"]
    row_counts = []
    for batch_id, batch in enumerate([responses[:150], responses[150:], responses]):
        input_dir = write_tables_with_overrides(
            tmp_path / str(batch_id), report_responses=batch
        )
        lines_df = response_ingest(spark, input_dir, output_dir=output_dir)
        row_counts.append(spark.read.parquet(f"{output_dir}/response_lines").count())
    assert_same_rows(lines_df, expected(awkward_dir, "response_ingest"))
    assert row_counts[0] < row_counts[1] == row_counts[2]

    quarantine_df = spark.read.parquet(f"{output_dir}/response_quarantine")
    rejected_query = """
        SELECT response_id, body, if(status IN ('ok', 'empty'), 'unknown_request', status) AS reason
        FROM parsed_responses
        WHERE status NOT IN ('ok', 'empty') OR request_id < 0"""
    expected_table = run_duckdb_query(awkward_dir, rejected_query, "parsed_responses")
    assert_same_rows(quarantine_df.select(expected_table.column_names), expected_table)


def test_triage_quarantines_invalid_responses_with_their_bodies(
    spark, awkward_dir, output_dir
):
    response_triage(spark, awkward_dir, output_dir=output_dir)
    quarantine_df = spark.read.parquet(f"{output_dir}/response_quarantine")
    rejected_query = """
        SELECT response_id, body, status AS reason
        FROM parsed_responses
        WHERE status NOT IN ('ok', 'empty')"""
    expected_table = run_duckdb_query(awkward_dir, rejected_query, "parsed_responses")
    assert_same_rows(quarantine_df.select(expected_table.column_names), expected_table)


def test_every_feed_row_is_either_typed_or_quarantined(spark, awkward_dir, output_dir):
    feed_validation(spark, awkward_dir, output_dir=output_dir)
    typed_df = spark.read.parquet(f"{output_dir}/typed_feed/*")
    quarantined_rows = collect_records(
        spark.read.parquet(f"{output_dir}/feed_quarantine/*")
    )
    assert typed_df.count() + len(quarantined_rows) == len(TABLES["feed_rows"])
    assert {("report_date", "date"), ("profit", "decimal(28,6)")} <= set(
        typed_df.dtypes
    )
    assert (
        typed_df.dropna(subset=["report_date", "hotel_id", "profit"]).count()
        == typed_df.count()
    )
    for row in quarantined_rows:
        assert row["problems"]
        assert any(
            source_row.items() <= row.items() for source_row in TABLES["feed_rows"]
        )
