"""Test the comparison rules with hand-written cases and general invariants."""

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_row_multiset, fact, feed_row, collect_records, write_tables
from tieout import Cleanup, ComparisonSpec, DropRows, Rewrite, compare, compare_lines
from tieout.operators.temporal import compare_over_time, valid_at
from tieout.plans import rules
from tieout.plans.comparison import reconcile, reconcile_as_deployed

SPEC = ComparisonSpec(keys=("key",), metrics=("amount",))

# Hotel code -> (comparison row count, mismatch count).
EXPECTED_COUNTS = {
    "H01": (1, 0),  # Spelling variants in the feed are normalized and aggregated.
    "H02": (1, 0),  # Half a cent is within the tolerance.
    "H03": (1, 1),  # Exactly one cent is outside the tolerance.
    "H04": (1, 1),  # A missing warehouse row is treated as 0.
    "H05": (1, 0),  # An all-zero row present on only one side is not a mismatch.
    "H06": (1, 1),  # Unparseable numbers are treated as 0.
    "H07": (1, 1),  # SEO is dropped from the feed only.
    "H08": (2, 2),  # A null warehouse join key matches nothing, not even ''.
    "H09": (2, 2),  # Two brands fan out the join although the totals agree.
    "H10": (2, 2),  # Warehouse rows are not re-aggregated after cleanup.
    "H11": (1, 0),  # The alias is matched literally, not as a regex.
    "H12": (1, 0),  # Brand is included in the output but not compared.
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    feed = [
        feed_row("H-01", (1, 2, "100.00"), label=("search", "CoreBrand")),
        feed_row("H01", (1, 1, "50.00"), label=("SEARCH", "core brand")),
        feed_row("H02", (1, 1, "100.005")),
        feed_row("H03", (1, 1, "10.01")),
        feed_row("H04", (1, 1, "20.00")),
        feed_row("H06", ("n/a", "", None)),
        feed_row("H07", (1, 1, "9.00"), label=("seo", "Generic")),
        feed_row("H08", (1, 1, "7.00"), label=("", "Generic")),
        feed_row("H09", (1, 1, "10.00")),
        feed_row("H09", (1, 1, "10.00"), hotel_chain="Y"),
        feed_row("H10", (2, 2, "20.00"), label=("Meta", "Core Brand")),
        feed_row("H11", (1, 1, "3.00"), label=("Meta", "Brand + Prop")),
        feed_row("H12", (1, 1, "4.00"), hotel_chain="Y"),
    ]
    facts = [
        fact(1, (2, 3, "150.00"), label=("Search", "Core Brand")),
        fact(2, (1, 1, "100.00")),
        fact(3, (1, 1, "10.00")),
        fact(5, (0, 0, None)),
        fact(6, (1, 1, "5.00")),
        fact(7, (1, 1, "9.00"), label=("SEO", "Generic")),
        fact(8, (1, 1, "7.00"), label=(None, "Generic")),
        fact(9, (2, 2, "20.00")),
        fact(10, (1, 1, "10.00"), label=("Meta", "Core Brand")),
        fact(10, (1, 1, "10.00"), label=("Meta", "CoreBrand")),
        fact(11, (1, 1, "3.00"), label=("Meta", "Brand+Prop")),
        fact(12, (1, 1, "4.00")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("cases"), feed_rows=feed, property_facts=facts
    )


def collect_comparison_counts(comparison_df):
    totals_df = comparison_df.groupBy("hotelCode").agg(F.count("*"), F.sum("hasDiff"))
    return {
        code: (row_count, mismatch_count)
        for code, row_count, mismatch_count in totals_df.collect()
    }


def make_random_amounts(spark, seed):
    rng = random.Random(seed)
    rows = [(key, Decimal(rng.randrange(4)) / 200) for key in rng.sample(range(60), 40)]
    return spark.createDataFrame(rows, "key int, amount decimal(28,6)")


def test_reconcile_applies_daily_comparison_rules(spark, cases_dir):
    assert collect_comparison_counts(reconcile(spark, cases_dir)) == EXPECTED_COUNTS


def test_deployed_variant_differs_on_float_precision_and_regex_alias(spark, cases_dir):
    overrides = {"H03": (1, 0), "H11": (2, 2)}
    assert (
        collect_comparison_counts(reconcile_as_deployed(spark, cases_dir))
        == EXPECTED_COUNTS | overrides
    )


def test_keys_metrics_tolerance_and_cleanup_are_configurable(spark, cases_dir):
    spec = ComparisonSpec(
        keys=("hotelCode",), metrics=("revenue",), tolerance=Decimal(6)
    )
    result_df = reconcile(
        spark, cases_dir, spec=spec, feed_cleanup=rules.CLEANUP.without("drop_seo")
    )
    assert result_df.columns[1:] == [
        "revenue_left",
        "revenue_right",
        "revenue_diff",
        "hasDiff",
    ]
    assert [
        row["hotelCode"] for row in collect_records(result_df) if row["hasDiff"]
    ] == ["H04"]


def test_self_comparison_has_no_mismatches(spark):
    df = make_random_amounts(spark, 1)
    assert Counter(
        row["hasDiff"] for row in collect_records(compare(df, df, SPEC))
    ) == {0: 40}


def test_swapping_inputs_negates_differences(spark):
    left_df = make_random_amounts(spark, 1)
    right_df = make_random_amounts(spark, 2)
    original_df = compare(left_df, right_df, SPEC).select(
        "key", "amount_diff", "hasDiff"
    )
    swapped_df = compare(right_df, left_df.repartition(3), SPEC)
    assert to_row_multiset(original_df) == to_row_multiset(
        swapped_df.select("key", -F.col("amount_diff"), "hasDiff")
    )


def test_union_comparison_matches_join_comparison(spark):
    left_df = make_random_amounts(spark, 1)
    right_df = make_random_amounts(spark, 2)
    union_df = left_df.withColumn("is_left", F.lit(True)).union(
        right_df.withColumn("is_left", F.lit(False))
    )
    assert to_row_multiset(
        compare_lines(union_df, F.col("is_left"), SPEC)
    ) == to_row_multiset(compare(left_df, right_df, SPEC))


def test_validity_periods_match_point_in_time_comparisons(spark):
    spec = replace(SPEC, attributes=("tag",))

    def make_random_changes(seed):
        rng = random.Random(seed)
        change_keys = [
            (k, tag, valid_from)
            for k in [None, *range(25)]
            for tag in "ab"
            for valid_from in range(5)
        ]
        rows = [
            (*change_key, rng.choice([None, -1, 0, 1]))
            for change_key in rng.sample(change_keys, 70)
        ]
        return spark.createDataFrame(
            rows, "key int, tag string, valid_from int, amount int"
        )

    def build_snapshots(changes_df):
        exploded_df = changes_df.withColumn(
            "moment", F.explode(F.sequence("valid_from", F.lit(4)))
        )
        return exploded_df.groupBy("moment", "key", "tag").agg(
            F.sum("amount").alias("amount")
        )

    left_df = make_random_changes(1)
    right_df = make_random_changes(2)
    expected_df = compare(
        build_snapshots(left_df), build_snapshots(right_df), spec.per("moment")
    )
    periods_df = compare_over_time(left_df, right_df, spec)
    exploded_periods_df = periods_df.withColumn(
        "moment", F.explode(F.lit([0, 1, 2, 3, 4]))
    )
    assert to_row_multiset(
        exploded_periods_df.filter(valid_at(F.col("moment"))).select(
            expected_df.columns
        )
    ) == to_row_multiset(expected_df)


def test_cleanup_rules_apply_in_order_and_keep_nulls(spark):
    df = spark.createDataFrame([("x",), ("X",), ("y",), (None,)], "name string")
    upper_rule = Rewrite("upper", ("name", "absent"), F.upper)
    drop_rule = DropRows("drop", ("name",), "X")
    assert set(to_row_multiset(Cleanup((upper_rule, drop_rule)).apply(df))) == {
        ("Y",),
        (None,),
    }
    assert set(to_row_multiset(Cleanup((drop_rule, upper_rule)).apply(df))) == {
        ("X",),
        ("Y",),
        (None,),
    }
    with pytest.raises(ValueError, match="typo"):
        Cleanup((upper_rule,)).without("typo")


@pytest.mark.parametrize(
    "change",
    [
        {"keys": ()},
        {"metrics": ()},
        {"attributes": ("key",)},
        {"tolerance": Decimal(0)},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        replace(SPEC, **change)
