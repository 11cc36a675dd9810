import random
from itertools import accumulate, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, match_greedily, find_component_roots
from tests.helpers import to_row_multiset
from tieout.operators import matching
from tieout.operators.band_join import band_join
from tieout.operators.components import connected_components
from tieout.operators.matching import greedy_matching
from tieout.operators.ranking import rank_with_totals
from tieout.operators.similar_text import find_similar_pairs
from tieout.session import session_settings

# Keep small inputs spread across many tasks and Arrow batches to simulate large inputs.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 500)
    edges = [*pairwise(nodes[:200]), *[(nodes[200], leaf) for leaf in nodes[201:400]]]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(60)] + [
        (7, 7),
        *edges[:5],
    ]
    with session_settings(spark, MULTI_PARTITION_CONF):
        actual = connected_components(
            spark.createDataFrame(edges, "one int, other int")
        ).collect()
    expected = [
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("short_length", [0, 5, 40])
def test_find_similar_pairs_matches_brute_force(spark, short_length):
    rng = random.Random(2)

    def generate_text_rows():
        words = ("".join(rng.choices("aé😀", k=rng.randrange(10))) for _ in range(150))
        return sorted({(rng.randrange(2), word) for word in words})

    left = generate_text_rows()
    right = generate_text_rows()
    dfs = (
        spark.createDataFrame(rows, "site int, text string") for rows in (left, right)
    )
    expected = [
        (left_site, left_text, right_text, edit_distance(left_text, right_text))
        for left_site, left_text in left
        for right_site, right_text in right
        if left_site == right_site and edit_distance(left_text, right_text) <= 2
    ]
    assert sorted(
        find_similar_pairs(*dfs, ["site"], 2, short_length).collect()
    ) == sorted(expected)


def match_amounts(spark, items, task_limit):
    """Greedily match items within each hotel whose amounts differ by at most 2, closest first."""

    def build_candidate_pairs(left_df, right_df):
        pairs_df = left_df.join(right_df.withColumnRenamed("amount", "other"), "hotel")
        return pairs_df.withColumn(
            "cost", F.abs(F.col("amount") - F.col("other"))
        ).filter("cost <= 2")

    df = spark.createDataFrame(
        items, "hotel int, is_left boolean, name int, amount int"
    )
    with session_settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "2"}
    ):
        pairs_df = greedy_matching(
            df, ["hotel"], ["amount"], ["name"], build_candidate_pairs, task_limit
        )
        return sorted(pairs_df.select("left.name", "right.name").collect())


@pytest.mark.parametrize("task_limit", [0, 25, 1000])
def test_greedy_matching_is_independent_of_task_limit(spark, task_limit):
    rng = random.Random(3)
    items = [
        (
            rng.choice([0, 0, 0, 0, 1]),
            item_id % 2 == 0,
            item_id,
            2 * rng.randrange(6) + item_id % 2,
        )
        for item_id in range(50)
    ]
    expected = match_greedily(
        (abs(left_amount - right_amount), left_id, right_id)
        for left_hotel, _, left_id, left_amount in items[::2]
        for right_hotel, _, right_id, right_amount in items[1::2]
        if left_hotel == right_hotel and abs(left_amount - right_amount) <= 2
    )
    assert match_amounts(spark, items, task_limit) == sorted(expected)


def test_million_tied_candidates_resolve_in_one_iteration(spark, monkeypatch):
    certain_pairs_spy = Mock(wraps=matching._certain_pairs)
    monkeypatch.setattr(matching, "_certain_pairs", certain_pairs_spy)
    items = [(0, item_id < 1000, item_id, 5) for item_id in range(2000)]
    assert match_amounts(spark, items, 0) == [
        (item_id, 1000 + item_id) for item_id in range(1000)
    ]
    assert certain_pairs_spy.call_count == 1


@pytest.mark.parametrize("reach", [0, 3])
def test_band_join_returns_each_pair_in_range_once(spark, reach):
    left_df = spark.range(-20, 20).selectExpr("1 AS key", "id AS one", "id AS place")
    pairs_df = band_join(
        left_df, left_df.withColumnRenamed("one", "other"), ["key"], {"place": reach}
    )
    values = range(-20, 20)
    assert to_row_multiset(pairs_df) == {
        (1, a, b): 1 for a in values for b in values if abs(a - b) <= reach
    }


def test_ranks_and_running_totals_span_partitions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaaab"), item_id, rng.choice([0, 0, 0, 1, 5]))
        for item_id in range(300)
    ]
    expected = []
    for site in "ab":
        sorted_rows = sorted(
            (row for row in rows if row[0] == site), key=lambda r: (-r[2], r[1])
        )
        totals = list(accumulate(row[2] for row in sorted_rows))
        expected += [
            (*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(sorted_rows)
        ]
    df = spark.createDataFrame(rows, "site string, name int, amount int")
    with session_settings(spark, MULTI_PARTITION_CONF):
        ranked_df = rank_with_totals(
            df, ["site"], [F.desc("amount"), F.asc("name")], "amount"
        )
    assert sorted(ranked_df.collect()) == sorted(expected)
