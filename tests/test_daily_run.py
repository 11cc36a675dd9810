import csv
import json
import sys
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import list_data_files, fact, collect_records, write_tables
from tieout import cli
from tieout.plans import daily_run, rules
from tieout.plans.daily_run import reconcile_run
from tieout.streaming.relay import relay_alerts


def read_snapshot_rows(path):
    """Read a snapshot's data rows with Python's CSV reader, checking each file's header."""
    all_rows = []
    for file in list_data_files(path):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == rules.COMPARISON.columns
        all_rows += rows
    return all_rows


def read_alerts(spark, output_dir):
    return collect_records(spark.read.parquet(f"{output_dir}/outbox"))


def test_relay_sends_each_alert_once_and_retries_after_failure(
    spark, empty_dir, tmp_path, output_dir
):
    inbox = tmp_path / "inbox"

    def send(topic, subject, message):
        with (inbox / topic).open("a") as topic_file:
            print(subject, json.loads(message)["executetime"], file=topic_file)

    reconcile_run(spark, empty_dir, output_dir=output_dir)
    with pytest.raises(StreamingQueryException, match="No such file"):
        relay_alerts(spark, f"{output_dir}/outbox", send)
    inbox.mkdir()
    for _ in range(2):
        relay_alerts(spark, f"{output_dir}/outbox", send)
    assert (
        inbox / "success"
    ).read_text() == "Comparison: Success 2024-03-01 06:00:00\n"


def test_run_succeeds_when_both_sources_are_empty(spark, empty_dir, output_dir):
    (summary,) = collect_records(reconcile_run(spark, empty_dir, output_dir=output_dir))
    assert (summary["num_records"], summary["status"]) == (0, "Success")
    assert list_data_files(summary["s3_path"]) and not read_snapshot_rows(
        summary["s3_path"]
    )
    assert [alert["topic"] for alert in read_alerts(spark, output_dir)] == ["success"]


@pytest.mark.parametrize("failing_step", ["append_once", "publish_alerts"])
def test_restarted_run_writes_snapshot_and_alert_exactly_once(
    spark, awkward_dir, output_dir, monkeypatch, failing_step
):
    def simulate_failure(*_):
        raise InterruptedError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_run, failing_step, simulate_failure)
        reconcile_run(spark, awkward_dir, output_dir=output_dir)
    for _ in range(2):
        (summary,) = collect_records(
            reconcile_run(spark, awkward_dir, output_dir=output_dir)
        )
    assert len(read_snapshot_rows(f"{output_dir}/snapshots")) == summary["num_records"]
    assert len(read_alerts(spark, output_dir)) == 1


def test_rejects_resume_with_different_settings(spark, empty_dir, output_dir):
    reconcile_run(spark, empty_dir, output_dir=output_dir)
    for overrides in ({"group_id": 31}, {"metrics": ["revenue"]}):
        with pytest.raises(ValueError, match="made for group 28"):
            reconcile_run(spark, empty_dir, output_dir=output_dir, **overrides)


def test_missing_source_fails_run_without_alert(spark, tmp_path, output_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reconcile_run(spark, str(tmp_path), output_dir=output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    "settings",
    [
        {"site_id": None},
        {"group_id": "28"},
        {"run_time": None},
        {"metrics": ["clicks"]},
    ],
)
def test_rejects_invalid_settings_before_using_spark(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        reconcile_run(None, "tables", **settings)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command_line):
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_cli


def test_daily_command_prints_summary(command, awkward_dir, output_dir):
    stdout = command(
        f"daily --site-id 141 --group-id 31 --data-dir {awkward_dir} --output-dir {output_dir}"
        " --run-time 2024-02-10T01:00+02:00 --metrics consumedRevenue"
    )
    summary = json.loads(stdout)
    assert summary["run_parameters"]["end_date_compare"] == "2024-02-08"
    header = (
        min(list_data_files(summary["results"]["s3_path"])).read_text().splitlines()[0]
    )
    assert header.endswith("consumedRevenue_pm,consumedRevenue_diff,hasDiff")


def test_daily_command_requires_credentials_or_data_dir(
    command, monkeypatch, output_dir
):
    monkeypatch.delenv("TIEOUT_API_TOKEN", raising=False)
    with pytest.raises(ValueError, match="token"):
        command(f"daily --site-id 1 --group-id 1 --output-dir {output_dir}")


def test_serve_command_accepts_table_and_topic_overrides(
    command, tmp_path, output_dir, monkeypatch
):
    triggers = [(1, 136, datetime(2024, 2, 1)), (2, 136, datetime(2024, 2, 9))]
    data_dir = write_tables(
        tmp_path, run_triggers=triggers, property_facts=[fact(1, (1, 1, 5))]
    )
    for old_name, new_name in (("run_triggers", "calls"), ("property_facts", "ledger")):
        Path(data_dir, f"{old_name}.parquet").rename(
            Path(data_dir, f"{new_name}.parquet")
        )

    def send(topic, subject, message):
        Path(data_dir, topic).write_text(subject)

    monkeypatch.setitem(sys.modules, "broker", SimpleNamespace(send=send))
    command(
        f"serve --data-dir {data_dir} --output-dir {output_dir} --triggers {data_dir}/calls.parquet"
        " --table property_facts ledger --success-topic ok --failure-topic look --send broker:send"
    )
    assert Path(data_dir, "ok").read_text() == "Comparison: Success"
    assert Path(data_dir, "look").read_text() == "Comparison: Failure"


def test_job_command_runs_listed_job_by_name(spark, command, awkward_dir, output_dir):
    assert "\nrequest_validation: Check each request" in command("list")
    command(f"job request_validation --data-dir {awkward_dir} --result {output_dir}")
    assert spark.read.parquet(output_dir).count() == 120


def test_job_command_accepts_setting_overrides(spark, command, awkward_dir, output_dir):
    base_command = f"job feed_prepared --data-dir {awkward_dir} --result {output_dir}"
    command(f"{base_command} --set site_id 141 --set dates 2024-01-20..2024-01-21")
    assert {row.date for row in spark.read.parquet(output_dir).collect()} == {
        "2024-01-20",
        "2024-01-21",
    }
    with pytest.raises(SystemExit, match="typo"):
        command(f"{base_command} --set typo 1")
