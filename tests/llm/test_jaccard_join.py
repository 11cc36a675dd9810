import random
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    documents,
    replace_random_words,
    prose,
    read_sample_table,
    run_crosscheck_sql,
)
from tieout.llm import ids, queries
from tieout.llm import jaccard_join as module
from tieout.llm.jaccard_join import jaccard_join
from tieout.llm.skipping_index import SkippingIndex, TokenSet
from tieout.session import session_settings


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_skipping_index_with_result_reuse_matches_brute_force(threshold):
    rng = random.Random(1)
    bases = [rng.sample(range(300), rng.randint(3, 60)) for _ in range(12)]
    sets = [
        {*base[rng.randrange(len(base) // 3 + 1) :], *rng.sample(range(600), i % 4)}
        for base in bases
        for i in range(25)
    ]
    token_counts = Counter(token for tokens in sets for token in tokens)
    shared_tokens = [
        sorted((token_counts[t], t) for t in tokens if token_counts[t] > 1)
        for tokens in sets
    ]
    ordered_sets = [
        TokenSet(np.array(shared)[:, 1], len(tokens))
        for shared, tokens in zip(shared_tokens, sets)
    ]
    index = SkippingIndex(ordered_sets, 600)
    for probe, matches in enumerate(index.join(ordered_sets, threshold)):
        similarities = (
            Fraction(len(sets[probe] & tokens), len(sets[probe] | tokens))
            for tokens in sets
        )
        assert {*matches, probe} == {
            n for n, similarity in enumerate(similarities) if similarity >= threshold
        }
    assert index.sets_derived > 50
    assert index.entries_read < sum(count**2 for count in token_counts.values()) / 5


def test_join_is_exact_across_shards_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(ids, "MAX_BROADCAST_IDS", 0)
    shared_prefix = prose("shared", 90)
    long_text = prose("long", 20_000)
    texts = [
        *(replace_random_words(prose("hot", 120), n, n % 4) for n in range(150)),
        *[prose("copied")] * 100,
        *(f"{shared_prefix} {prose(n, n)}" for n in range(40)),
        # A transitive chain, then pairs at (8 of 10 shingles) and just below (7 of 10) the threshold.
        *(make_numbered_words(start, start + 54) for start in range(1000, 1100, 5)),
        *[
            make_numbered_words(0, 14),
            make_numbered_words(0, 12),
            make_numbered_words(20, 34),
            make_numbered_words(20, 31),
        ],
        *[
            None,
            None,
            "",
            " \n",
            "a b",
            "A\t\x0bB ",
            "b a",
            "É",
            "é",
            "a\xa0b",
            long_text,
            f"{long_text} x",
        ],
    ]
    random.Random(1).shuffle(texts)
    docs_df = documents(spark, texts)
    invalid_ids_df = docs_df.filter("doc_id < 5").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(0))
    )
    with session_settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        input_df = docs_df.union(invalid_ids_df).withColumns(
            {"node": F.lit("x"), "n_shingles": F.lit("x")}
        )
        actual = jaccard_join(input_df, shard_shingles=2000).toArrow()
    assert_same_rows(
        actual, run_crosscheck_sql("shingle_components", documents=docs_df.toArrow())
    )


@pytest.mark.parametrize(("count_links", "edits"), [(True, 1), (False, 2)])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, count_links, edits
):
    split_spy = Mock(wraps=module._split_into_tasks)
    monkeypatch.setattr(module, "_split_into_tasks", split_spy)
    original = make_numbered_words(0, 120)
    docs_df = documents(
        spark,
        [original, *(replace_random_words(original, n, edits) for n in range(300))],
    )
    result_df = jaccard_join(docs_df, count_links=count_links, shard_shingles=2000)
    expected = run_crosscheck_sql("shingle_components", documents=docs_df.toArrow())
    assert_same_rows(result_df, expected.select(result_df.columns))
    indexed_df, probes_df, _ = split_spy.call_args.args
    assert (
        probes_df.count()
        < indexed_df.count() * indexed_df.select("shard").distinct().count() / 4
    )


def test_shingle_components_matches_crosscheck_sql(spark, sample_dir):
    expected = run_crosscheck_sql(
        "shingle_components", documents=read_sample_table(sample_dir, "documents")
    )
    assert_same_rows(queries.shingle_components(spark, sample_dir), expected)
