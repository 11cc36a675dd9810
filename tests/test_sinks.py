import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    to_row_multiset,
    list_data_files,
    expected,
    collect_records,
    unreadable,
)
from tieout.plans.serving import alert_route
from tieout.sinks.parquet import append_once, replace_partitions
from tieout.sinks.snapshots import SnapshotStore
from tieout.sinks.versioned import VersionedTable, sum_with_stored
from tieout.storage import get_shared_folder

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "integer")
SNAPSHOT_SCHEMA = (
    StructType()
    .add("name", "string")
    .add("amount", "decimal(38,6)")
    .add("note", "string")
)


def make_key_value_df(spark, values_by_key):
    return spark.createDataFrame(list(values_by_key.items()), KEY_VALUE_SCHEMA)


def snapshot_rows(spark, *rows):
    return spark.createDataFrame(
        rows, f"site_id bigint, dt string, {SNAPSHOT_SCHEMA.toDDL()}"
    )


@pytest.mark.parametrize("max_versions", [2, 32])
def test_upsert_inserts_updates_and_deletes(spark, output_dir, max_versions):
    table = VersionedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"], max_versions)
    assert table.read().collect() == []
    batches = [
        {"a": 1, "b": 1, None: 1, "x": -1},
        {"b": 2, None: 2},
        {"a": -1, "c": 3},
        {"b": 4},
    ]
    for version, batch in enumerate(batches):
        table.upsert(
            make_key_value_df(spark, batch), version, removed=F.col("value") < 0
        )
    assert to_row_multiset(table.read()) == {("b", 4): 1, ("c", 3): 1, (None, 2): 1}


def test_uncommitted_version_is_invisible_and_merge_is_idempotent(spark, output_dir):
    table = VersionedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"])
    merge_exprs = {"value": F.col("value") + F.coalesce("stored.value", F.lit(0))}
    table.merge(make_key_value_df(spark, {"a": 1}), 1, merge_exprs)
    table.merge(make_key_value_df(spark, {"a": 100}), 2, merge_exprs)
    # Simulate a job failure just before the version was committed.
    next(Path(output_dir).glob("*2-changes-*/_SUCCESS")).unlink()
    assert table.read().collect() == [("a", 1)]

    for _ in range(2):
        table.merge(make_key_value_df(spark, {"a": 10}), 2, merge_exprs)
    assert table.read().collect() == [("a", 11)]


def test_compacts_only_partitions_with_too_many_versions(spark, output_dir):
    table = VersionedTable(
        spark,
        output_dir,
        KEY_VALUE_SCHEMA,
        ["key"],
        max_versions=3,
        partition_by=["key"],
    )
    for version, batch in enumerate(
        [{"a": 1, "b": 1, None: 1}, {None: 1}, {None: 1, "b": None}]
    ):
        table.merge(make_key_value_df(spark, batch), version, sum_with_stored("value"))
    (compacted_dir,) = Path(output_dir).glob("*-merged-*/by_key=*")
    with unreadable(
        Path(output_dir).glob(f"{'?' * 12}-[fc]*/{compacted_dir.name}/part-*")
    ):
        assert to_row_multiset(table.read()) == {("a", 1): 1, ("b", 1): 1, (None, 3): 1}
    assert to_row_multiset(table.rows_changed_after(1)) == {("b", 1): 1, (None, 3): 1}


def test_append_once_skips_existing_keys(spark, output_dir):
    append_once(
        make_key_value_df(spark, {"a": 1}), output_dir, ["key"], partition_by=["value"]
    )
    result_df = append_once(
        make_key_value_df(spark, {"a": 2, "b": 2}),
        output_dir,
        ["key"],
        partition_by=["value"],
    )
    assert sorted(result_df.collect()) == [("a", 1), ("b", 2)]


def test_partitions_in_scope_are_overwritten_even_without_new_rows(spark, output_dir):
    initial_df = make_key_value_df(spark, {"a": 1, "b": 1, "c": 1})
    replace_partitions(initial_df, output_dir, ["key"], scope=initial_df)
    scope_df = make_key_value_df(spark, {"a": 0, "b": 0})
    result_df = replace_partitions(
        make_key_value_df(spark, {"a": 2}), output_dir, ["key"], scope_df
    )
    assert sorted(result_df.collect()) == [("a", 2), ("c", 1)]
    assert replace_partitions(
        make_key_value_df(spark, {}), output_dir, ["key"], scope_df
    ).collect() == [("c", 1)]


@pytest.mark.parametrize("header", [True, False])
def test_snapshot_round_trip_is_lossless(spark, output_dir, header):
    # Synthetic edge cases for CSV writers and readers.
    texts = [
        "name",
        "a,b",
        '"',
        '""',
        'say "x"',
        "\\",
        'x\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "end\r",
    ]
    texts += [" pad ", "\t", "#hash", "nul\0l", "é😀", "x" * 100_000, "null", "", None]
    amounts = [
        Decimal("0.000001"),
        Decimal(0),
        Decimal("-12345678901234567890123456789012.123456"),
    ]
    rows = [(i, "s", text, amounts[i % 3], text) for i, text in enumerate(texts)] * 2
    store = SnapshotStore(spark, output_dir, header)
    input_df = snapshot_rows(spark, *rows)
    store.write_many(input_df, input_df.select("site_id", "dt").distinct())
    assert to_row_multiset(store.read(SNAPSHOT_SCHEMA)) == to_row_multiset(
        input_df.fillna("")
    )


@pytest.mark.parametrize("header", [True, False])
def test_snapshot_preserves_bom_character_in_first_field(spark, output_dir, header):
    store = SnapshotStore(spark, output_dir, header)
    input_df = snapshot_rows(spark, (1, "s", "\ufeffmark", None, "\ufeffmark"))
    store.write_many(input_df, input_df)
    assert to_row_multiset(store.read(SNAPSHOT_SCHEMA)) == to_row_multiset(input_df)


def test_snapshot_is_plain_csv_with_doubled_quotes(spark, output_dir):
    input_df = snapshot_rows(spark, (1, "s", 'é "x"', Decimal(2), None)).drop(
        "site_id", "dt"
    )
    path = SnapshotStore(spark, output_dir).write_one(input_df.coalesce(1), 7, "stamp")
    assert path == f"{output_dir}/site_id=7/dt=stamp"
    (file,) = list_data_files(path)
    assert file.read_text(encoding="utf-8") == 'name,amount,note\n"é ""x""",2.000000,\n'


def test_rewriting_timestamp_overwrites_only_that_snapshot(spark, output_dir):
    store = SnapshotStore(spark, output_dir)
    initial_df = snapshot_rows(
        spark, *[(site, dt, "old", None, "") for site in (1, 2) for dt in "ab"]
    )
    store.write_many(initial_df, initial_df)
    store.write_many(
        snapshot_rows(spark, (1, "a", "new", None, "")), initial_df.filter("dt = 'a'")
    )
    actual_rows = store.read(SNAPSHOT_SCHEMA).select("site_id", "dt", "name").collect()
    assert sorted(actual_rows) == [(1, "a", "new"), (1, "b", "old"), (2, "b", "old")]
    assert store.manifest().count() == 4


def test_every_snapshot_in_manifest_exists_even_when_empty(spark, output_dir):
    store = SnapshotStore(spark, output_dir)
    all_sites_df = snapshot_rows(
        spark, (1, "s", "x", None, ""), (2, "s", "x", None, "")
    )
    store.write_many(all_sites_df.filter("site_id = 1"), all_sites_df)
    paths = [row.path for row in store.manifest().collect()]
    file_contents = [
        file.read_text() for path in paths for file in list_data_files(path)
    ]
    assert sorted(file_contents) == ["name,amount,note\n", "name,amount,note\nx,,\n"]


def test_each_trigger_emits_one_alert_with_run_summary(spark, awkward_dir, output_dir):
    alert_route(spark, awkward_dir, output_dir=output_dir)
    alerts = collect_records(alert_route(spark, awkward_dir, output_dir=output_dir))
    runs = collect_records(expected(awkward_dir, "triggered_runs"))
    runs = {run["trigger_id"]: run for run in runs if run["status"] != "Error"}
    assert sorted(alert["trigger_id"] for alert in alerts) == sorted(runs)
    topics = {
        topic_dir.name
        for topic_dir in Path(output_dir, "trigger_outbox").glob("topic=*")
    }
    assert topics == {"topic=success", "topic=failure"}

    for alert in alerts:
        run, message = runs[alert["trigger_id"]], json.loads(alert["message"])
        timestamp = run["executetime"].replace(" ", "_").replace(":", "-")
        snapshot_path = message["results"].pop("s3_path")
        assert (
            f"site_id={run['site_id']}/dt={timestamp}" in snapshot_path
            and list_data_files(snapshot_path)
        )
        assert alert["topic"] == run["status"].lower()
        assert alert["subject"] == f"Comparison: {run['status']}"
        assert message == {
            "executetime": run["executetime"],
            "run_parameters": {
                "site_id": run["site_id"],
                "site_company_group_id": {141: 31, 245: 77}.get(run["site_id"], 28),
                "start_date_compare": run["start_date_compare"],
                "end_date_compare": run["end_date_compare"],
            },
            "results": {
                n: run[n] for n in ("num_records", "num_mismatches", "is_full_match")
            },
            "status": run["status"],
        }


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
