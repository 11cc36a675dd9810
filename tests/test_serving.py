import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import list_data_files, fact, feed_row, collect_records, write_tables
from tieout.plans import serving
from tieout.plans.serving import alert_route, serve_triggers

NOON = datetime(2024, 2, 10, 12)
FEED_ROWS = [
    feed_row("H01", (1, 1, "7.5"), received_at=NOON.replace(microsecond=1))
] * 2


def test_each_trigger_returns_snapshot_or_error_reason(spark, tmp_path, output_dir):
    triggers = [
        (1, 136, NOON),
        (2, 136, NOON.replace(microsecond=500_000)),
        (3, None, NOON),
    ]
    triggers += [(4, 999, NOON), (5, 136, NOON), (1, 136, NOON)]
    input_dir = write_tables(
        tmp_path / "tables", feed_rows=FEED_ROWS, run_triggers=triggers
    )
    responses_df = serve_triggers(spark, input_dir, output_dir=output_dir)
    columns = "status http_status error_reason snapshot_rows snapshot_revenue_diff topic".split()
    assert sorted(responses_df.select("trigger_id", *columns).collect()) == [
        (1, "Success", 200, None, 0, 0, "success"),
        (2, "Failure", 200, None, 1, Decimal(15), "failure"),
        (3, "Error", 500, "no_site", None, None, None),
        (4, "Error", 500, "unknown_site", None, None, None),
        (5, "Success", 200, None, 0, 0, "success"),
    ]
    for response in collect_records(responses_df.filter("http_status = 200")):
        assert "dt=2024-02-10_12-00-00" in response["s3_path"]
        assert (
            json.loads(response["message"])["results"]["s3_path"] == response["s3_path"]
        )
        (file,) = list_data_files(response["s3_path"])
        header, *rows = file.read_text().splitlines()
        assert (len(header.split(",")), len(rows)) == (16, response["num_records"])


@pytest.mark.parametrize("failing_step", ["write_snapshots", "append_once"])
def test_alert_is_emitted_exactly_once_and_only_after_snapshot_write(
    spark, tmp_path, output_dir, monkeypatch, failing_step
):
    def inject_failure(*_):
        raise InterruptedError("made up for the test")

    triggers = [(2, 136, datetime(2024, 2, 20))]
    input_dir = write_tables(
        tmp_path / "tables", feed_rows=FEED_ROWS, run_triggers=triggers
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(serving, failing_step, inject_failure)
        serve_triggers(spark, input_dir, output_dir=output_dir)
    outbox_dir = Path(output_dir, serving.OUTBOX)
    assert outbox_dir.exists() == (failing_step == "append_once")

    write_tables(
        input_dir,
        feed_rows=FEED_ROWS,
        run_triggers=[*triggers, (1, 136, datetime(2024, 2, 15))],
    )
    assert serve_triggers(spark, input_dir, output_dir=output_dir).count() == 2
    files = list_data_files(output_dir)
    serve_triggers(spark, input_dir, output_dir=output_dir)
    assert list_data_files(output_dir) == files
    assert sorted(
        row.trigger_id for row in spark.read.parquet(str(outbox_dir)).collect()
    ) == [1, 2]


def test_snapshot_amounts_keep_full_precision_without_trailing_zeros(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path / "tables",
        feed_rows=[feed_row("H01", (100, 0, "1234567890123456789010.5"))],
        property_facts=[fact(1, (100, 20, "1234567890123456789010.500001"))],
        run_triggers=[(1, 136, NOON)],
    )
    (alert,) = collect_records(alert_route(spark, input_dir, output_dir=output_dir))
    (file,) = list_data_files(json.loads(alert["message"])["results"]["s3_path"])
    assert file.read_text().splitlines()[1:] == [
        "H01,2024-02-05,META,GENERIC,X,100,0,1234567890123456789010.5,"
        "X,100,20,1234567890123456789010.500001,0,-20,-0.000001,1"
    ]
