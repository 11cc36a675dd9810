import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_component_roots
from tests.llm.corpus import collect_column, documents, replace_random_words, prose
from tieout.llm.spot_signatures import (
    COMMON_WORDS,
    _build_inverted_index,
    _find_cross_component_candidates,
    compare_texts,
    length_partition,
    match_fingerprints,
    spot_signatures,
)


def slow_signatures(text, distance=1, chain=2):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = [pos for pos, word in enumerate(words) if word in COMMON_WORDS] or range(
        len(words)
    )
    gaps = [
        range(before + 1, after)
        for before, after in pairwise([-1, *anchors, len(words)])
    ]
    return {
        (words[pos], *content_words[distance - 1 :: distance][:chain])
        for pos in [*anchors, *(pos for gap in gaps if len(gap) >= 20 for pos in gap)]
        for content_words in [
            [word for word in words[pos + 1 : pos + 60] if word not in COMMON_WORDS]
        ]
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def test_signature_chains_content_words_after_anchor(spark):
    text = F.lit("At a rally to kick off the long campaign")
    chains = [
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "long", "campaign"),
    ]
    strided_chains = [
        ("a", "kick", "long"),
        ("to", "off", "campaign"),
        ("the", "campaign"),
    ]
    for distance, expected in ((1, chains), (2, strided_chains)):
        hashes = F.sort_array(
            F.array([F.xxhash64(*map(F.lit, chain)) for chain in expected])
        )
        assert (
            spark.range(1)
            .select(spot_signatures(text, distance=distance) == hashes)
            .first()[0]
        )


def test_similarity_equals_jaccard_of_signatures(spark, capsys):
    text, long_text = prose(1, 200), prose(2, 50_000)
    pairs = [
        (text, f"Home | News | Login {text}"),
        (text, replace_random_words(text, 1, 30)),
        (text, prose(3)),
    ]
    pairs += [
        (long_text, f"{long_text} the very end"),
        ("x y z", "x y z w"),
        (None, ""),
        (None, text),
    ] * 2
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    result_df = compare_texts(
        pairs_df.withColumn("near_other", F.lit("old")), "text", ["other"]
    )
    for row in result_df.drop("text_signatures", "other_signatures").collect():
        expected = jaccard(slow_signatures(row.text), slow_signatures(row.other))
        assert (row.near_other, row.matches_other) == (
            pytest.approx(expected),
            expected >= 0.8,
        )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_anchor_in_word_list_changes_only_nearby_signatures(spark):
    items, parts = (
        " ".join(f"{prefix}{n}" for n in range(200)) for prefix in ("item", "part")
    )
    pairs = [
        (items, items.replace("item100", "the item100")),
        (items, f"{items[: items.index('item100')]} {prose(1, 100)}"),
        (f"{items} the very end", f"{parts} the very end"),
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    similarities = [
        row.near_other for row in compare_texts(pairs_df, "text", ["other"]).collect()
    ]
    assert (
        similarities[0] > 0.99
        and 0.35 < similarities[1] < 0.5
        and similarities[2] < 0.01
    )
    assert similarities == pytest.approx(
        [jaccard(*map(slow_signatures, pair)) for pair in pairs]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_compatible_lengths_map_to_same_or_adjacent_partitions(spark, threshold):
    def get_partition(length):
        return length_partition(F.sequence(F.lit(1), length), threshold)

    gap = get_partition(F.floor(F.col("id") / threshold + 1e-9)) - get_partition(
        F.col("id")
    )
    assert spark.range(1, 2000).agg(F.max(gap)).first()[0] <= 1


def test_connected_components_match_brute_force(spark):
    texts = [
        replace_random_words(prose(n % 4, 60 + n % 3), n, n % 5) for n in range(90)
    ] + [None, "", "?"]
    signatures = list(map(slow_signatures, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    expected_roots = find_component_roots(edges)
    assert 4 <= len(set(expected_roots.values())) < len(expected_roots) < 90

    docs_df = documents(spark, texts).withColumn(
        "signatures", spot_signatures(F.col("text"))
    )
    edge_cases_df = docs_df.filter("doc_id < 3").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(0))
    )
    components_df = match_fingerprints(
        docs_df.union(edge_cases_df).withColumn("node", F.lit("x"))
    )
    assert collect_column(components_df, "component_id") == [
        expected_roots.get(n, n) for n in range(len(texts))
    ]
    assert match_fingerprints(docs_df.limit(0)).collect() == []


def test_pruning_keeps_all_matches_and_excludes_boilerplate_pairs(spark):
    rng = random.Random(1)
    signatures = [set(rng.sample(range(14), rng.randint(4, 13))) for _ in range(150)]
    edges = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    }
    assert any(jaccard(signatures[a], signatures[b]) == 0.8 for a, b in edges)
    signatures += [
        {*range(100, 185), *range(1000 * page, 1000 * page + 15)}
        for page in range(1, 301)
    ]

    nodes_df = spark.createDataFrame(
        enumerate(map(sorted, signatures)), "node long, signatures array<long>"
    )
    empty_roots_df = spark.range(0).selectExpr("id AS node", "id AS root")
    pairs_df = _find_cross_component_candidates(
        _build_inverted_index(nodes_df, 0.8), empty_roots_df, 0.8
    ).select("node", "other")
    candidates = {tuple(sorted(pair)) for pair in pairs_df.collect()}
    assert edges <= candidates and max(map(max, candidates)) < 150
