import zlib
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_column, documents, junk, prose, read_sample_table
from tieout.llm import queries
from tieout.llm.factorization import SparseRows, TrainingSettings, predict_probabilities
from tieout.llm.quality import fit_quality, filter_by_quality, score_quality

FAST_TRAINING_SETTINGS = TrainingSettings(
    rounds=2, steps_per_round=100, examples_per_shard=50
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_factorized_prediction_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(4, 9))
    values = rng.normal(size=5)
    indices = [7, 0, 3, 8, 2]
    terms = (weights[:, indices] * values).T
    margin = terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    rows = SparseRows(np.array(indices), values, np.array([0, 0, 5]))
    assert predict_probabilities(weights, rows) == pytest.approx(
        [0.5, 1 / (1 + np.exp(-margin))]
    )


def test_learns_word_metadata_interactions(spark):
    cases = list(product(["north", "south"], ["a", None])) * 10
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    true_labels = [int((text == "north") == (source == "a")) for text, source in cases]
    model = fit_quality(
        docs_df,
        labels(spark, list(enumerate(true_labels))),
        ["source"],
        training=FAST_TRAINING_SETTINGS,
    )
    assert collect_column(score_quality(docs_df, model), "score") == pytest.approx(
        true_labels, abs=0.1
    )


def test_detects_junk_despite_dirty_rows_and_repartitioning(spark):
    docs_df = documents(
        spark, [*(junk(n) if n % 2 else prose(n) for n in range(150)), None]
    )
    docs_df = docs_df.union(docs_df).withColumns(
        {"label": F.lit("x"), "score": F.lit("x")}
    )
    label_rows = [(n, 1 - n % 2) for n in range(151)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    model, repartitioned_model = (
        fit_quality(
            df,
            labels(spark, label_rows),
            max_examples=120,
            training=FAST_TRAINING_SETTINGS,
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    prose_with_junk_suffix = prose(300) + "".join(f" {junk(3 * n)}" for n in range(500))
    texts = [
        *map(junk, range(200, 203)),
        prose_with_junk_suffix,
        prose(301),
        prose(301),
        None,
        "",
    ]
    scores = collect_column(score_quality(documents(spark, texts), model), "score")
    assert max(scores[:4]) < 0.3 and scores[4] == scores[5] > 0.7
    assert 0 <= scores[6] == scores[7] <= 1
    assert collect_column(
        filter_by_quality(documents(spark, texts[:6]), model, 0.3), "doc_id"
    ) == [4, 5]


def test_scores_default_to_half_without_training_data(spark):
    model = fit_quality(documents(spark, []), labels(spark, []))
    assert collect_column(
        score_quality(documents(spark, ["a", None]), model), "score"
    ) == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels(spark, sample_dir):
    true_labels = (
        read_sample_table(sample_dir, "labels")
        .to_pandas()
        .set_index("doc_id")["quality"]
    )
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0
