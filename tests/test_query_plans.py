"""Check that physical query plans are suitable for large and skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_row_multiset
from tieout.catalog import jobs
from tieout.operators.salting import find_hot_keys, salted_join
from tieout.plans.lines import Sides
from tieout.plans.triggers import (
    build_comparison_periods,
    get_covered_dates,
    write_snapshots,
)
from tieout.plans.warehouse import DAILY_GRAIN, StarSchema, fact_lines, fact_totals
from tieout.session import tune_shuffle_partitions, session_settings
from tieout.sources.tables import Tables
from tieout.storage import checkpoint_to_table

JOBS = jobs()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def find_table_scans(plan, table_name):
    return [line for line in plan.splitlines() if f"/{table_name}.parquet" in line]


def test_daily_comparison_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, final_plan
):
    plan = final_plan(JOBS["reconcile"](spark, sample_dir))
    (feed_scan,), (fact_scan,) = find_table_scans(plan, "feed_rows"), find_table_scans(
        plan, "property_facts"
    )
    assert (
        "EqualTo(site_id,136)" in feed_scan
        and "LessThanOrEqual(report_date,2024-02-29)" in feed_scan
    )
    assert (
        "EqualTo(site_company_group_id,28)" in fact_scan
        and "LessThanOrEqual(fact_date" in fact_scan
    )
    assert "custom_decimal_4" not in feed_scan and "consumed_revenue" not in fact_scan
    assert plan.count("BroadcastHashJoin") == 3


def test_new_run_scans_only_its_date_range(spark, sample_dir, final_plan):
    run_df = spark.sql(
        "SELECT 136L AS site_id, TIMESTAMP_NTZ '2024-03-01 06:00' AS triggered_at"
    )
    sides = Sides.read(Tables(spark, sample_dir), get_covered_dates(run_df))
    plan = final_plan(build_comparison_periods(sides, run_df))
    (feed_scan,), (fact_scan,) = find_table_scans(plan, "feed_rows"), find_table_scans(
        plan, "property_facts"
    )
    assert "GreaterThanOrEqual(report_date,2024-01-31)" in feed_scan
    assert "GreaterThanOrEqual(fact_date,2024-01-31)" in fact_scan


def test_runs_shuffle_each_side_once(spark, sample_dir, final_plan):
    run_df = spark.sql(
        "SELECT 136L AS site_id, TIMESTAMP_NTZ '2024-03-01 06:00' AS triggered_at"
    )
    plan = final_plan(
        build_comparison_periods(Sides.read(Tables(spark, sample_dir)), run_df)
    )
    assert len(re.findall("Exchange hashpartitioning.*hotel", plan)) == 2


def test_snapshot_write_does_not_shuffle_comparison_rows(spark, sample_dir, final_plan):
    run_df = spark.sql(
        "SELECT 136L site_id, TIMESTAMP_NTZ '2024-03-01 06:00' triggered_at, 'a' dt"
    )
    written_dfs = []
    store = SimpleNamespace(write_many=lambda df, _: written_dfs.append(df))
    write_snapshots(store, Sides.read(Tables(spark, sample_dir)), run_df, 50_000)
    assert not written_dfs[0].isEmpty()
    assert not re.search(
        "Exchange (hash|range)partitioning", final_plan(written_dfs[0])
    )


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8192"


def test_comparison_by_key_shuffles_once(spark, sample_dir, final_plan):
    plan = final_plan(JOBS["reconcile_by_key"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hotel_attributes" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "report_query",
        "cleanup_rule_impact",
        "fan_out_audit",
        "top_discrepancies",
        "mismatch_lifetimes",
    ],
)
def test_feed_is_scanned_once_and_stays_distributed(
    spark, sample_dir, final_plan, name
):
    plan = final_plan(JOBS[name](spark, sample_dir))
    assert len(find_table_scans(plan, "feed_rows")) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_gap_quantiles_use_broadcast_join(spark, sample_dir, final_plan):
    plan = final_plan(JOBS["approx_gap_quantiles"](spark, sample_dir))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert not find_table_scans(plan, "feed_rows")


def test_diagnostics_reuse_persisted_comparison(spark, awkward_dir, final_plan):
    comparison_df = JOBS["reconcile_by_key"](spark, awkward_dir).persist()
    try:
        assert "InMemoryTableScan" in final_plan(
            JOBS["daily_match_trend"](spark, awkward_dir)
        )
    finally:
        comparison_df.unpersist()


def test_hot_hotel_key_uses_skew_join_when_broadcast_is_disabled(
    spark, sample_dir, final_plan
):
    star = StarSchema.read(Tables(spark, sample_dir))
    skewed_key = F.when(F.rand(1) < 0.6, star.hotels.first().hotel_key).otherwise(
        F.col("hotel_key")
    )
    facts_df = checkpoint_to_table(
        star.facts.withColumn("hotel_key", skewed_key).repartition(8)
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        lines_df = fact_lines(
            StarSchema(facts_df, star.hotels, star.channels, star.sub_channels)
        )
        plan = final_plan(fact_totals(lines_df, DAILY_GRAIN))
    assert "SortMergeJoin(skew=true) [hotel_key" in plan


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = checkpoint_to_table(
        spark.range(0, 3000, numPartitions=8).withColumn("key", key)
    )
    dimension_df = spark.range(2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    hot_keys = find_hot_keys(skewed_df, "key")
    assert 7 in hot_keys and len(hot_keys) <= 100
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, dimension_df, "key", hot_keys)
        assert to_row_multiset(joined_df) == to_row_multiset(
            skewed_df.join(dimension_df, "key")
        )
        key_partitions = to_row_multiset(
            joined_df.select("key", F.spark_partition_id())
        )
    assert len([partition_id for key, partition_id in key_partitions if key == 7]) > 1
