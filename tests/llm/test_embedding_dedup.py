import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_records
from tests.llm.corpus import MULTI_PARTITION_CONF, run_crosscheck_sql
from tieout.llm import embedding_dedup
from tieout.llm.embedding_dedup import find_near_duplicate_vectors
from tieout.session import session_settings


def embeddings(spark, rows):
    rows_with_ids = [(vec_id, *row) for vec_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "vec_id bigint, label int, embedding array<double>"
    )


def make_vector_at_cosine(rng, vector, cosine):
    """Generate a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def test_handles_clusters_larger_than_window_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_CHUNK", 40)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    rows = [
        (1, make_vector_at_cosine(rng, centre, cosine))
        for cosine in rng.uniform(0.95, 1, 250)
    ]
    rows += [(1, centre.tolist())] * 100 + [
        (2, centre.tolist()),
        *[(None, centre.tolist())] * 2,
    ]
    rows += [(1, [math.cos(step * 0.3), math.sin(step * 0.3)]) for step in range(15)]
    rows += [(3, [1.0, 0.0]), (3, [0.9301, 0.3673]), (3, [0.9299, -0.3679])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    embeddings_df = embeddings(
        spark, rows + [(1, vector) for vector in invalid_vectors * 2]
    )
    invalid_ids_df = embeddings_df.filter("vec_id < 5").withColumn(
        "vec_id", F.nullif("vec_id", F.lit(0))
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        result_df = find_near_duplicate_vectors(
            embeddings_df.union(invalid_ids_df).withColumn("kept", F.lit("x")), window=8
        )
    assert_same_rows(
        result_df,
        run_crosscheck_sql("embedding_duplicates", embeddings=embeddings_df.toArrow()),
    )


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng, rows = np.random.default_rng(2), []
    for i, vector in enumerate(rng.normal(size=(1500, 32))):
        rows += [
            (1, vector.tolist()),
            (1, make_vector_at_cosine(rng, vector, 0.931 - 0.002 * (i % 2))),
        ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), window=16, count_links=False
    )
    actual_pairs = {
        row["vec_id"]: row["component_id"]
        for row in collect_records(result_df)
        if not row["kept"]
    }
    expected_pairs = {vec_id + 1: vec_id for vec_id in range(0, len(rows), 4)}
    assert actual_pairs.items() <= expected_pairs.items() and len(
        actual_pairs
    ) >= 0.99 * len(expected_pairs)


def test_recalls_pairs_in_label_with_anisotropic_embeddings(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=64)
    vectors = [make_vector_at_cosine(rng, centre, math.sqrt(0.75)) for _ in range(3000)]
    vectors += [
        make_vector_at_cosine(rng, np.array(vector), 0.935) for vector in vectors[:600]
    ]
    unit_vectors = np.array(vectors)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1))
    expected_pairs = {dst: src for src, dst in edges.tolist()}
    assert len(expected_pairs) == len(edges) == 600

    result_df = find_near_duplicate_vectors(
        embeddings(spark, [(1, vector) for vector in vectors]), window=8
    )
    actual_pairs = {
        row["vec_id"]: row["component_id"]
        for row in collect_records(result_df)
        if not row["kept"]
    }
    assert len(actual_pairs) >= 0.995 * len(expected_pairs)
    assert actual_pairs.items() <= expected_pairs.items()


def test_later_passes_fetch_only_similar_unconnected_vectors():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 64)).tolist()
    for src, dst in [(10, 12), (50, 51), (100, 200)]:
        vectors[dst] = make_vector_at_cosine(rng, np.array(vectors[src]), 0.931)
    (sketches,) = embedding_dedup._compute_sketches(
        [pa.record_batch({"node": range(400), "vector": vectors})]
    )
    roots = [50 if node == 51 else None for node in range(400)]
    block = pa.table({**sketches.to_pydict(), "rank": range(400), "root": roots})
    candidates = embedding_dedup._screen_block(
        block, embedding_dedup._max_hamming_distance(0.93, 1e-4), 16
    )
    assert candidates["node"].to_pylist() == [10, 12]


def test_handles_extreme_magnitudes_and_empty_input(spark):
    embeddings_df = embeddings(spark, [(1, [1e300, 2e300]), (1, [1e-300, 2e-300])])
    assert sorted(find_near_duplicate_vectors(embeddings_df).collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).collect() == []
