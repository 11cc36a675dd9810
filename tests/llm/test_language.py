import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    collect_column,
    documents,
    prose,
    read_sample_table,
)
from tieout.llm import queries
from tieout.llm.language import fit_languages, identify_languages, filter_by_language

TRAINING_TEXTS = [
    (lang, prose(seed, 60, lang)) for lang in SYLLABLES for seed in range(20)
]


def fit(spark, rows, **kwargs):
    return fit_languages(
        spark.createDataFrame(rows, "lang string, text string"), **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*TRAINING_TEXTS, (None, "unlabelled"), ("xx", None), ("yy", "")])


def reference_ppm_bits(training_texts, text, order):
    """Compute the byte-level PPM code length in bits, using escape method C and full exclusion."""

    def iter_contexts(doc):
        data = b"\xff" * order + doc.lower().encode()
        for pos in range(order, len(data)):
            yield [data[pos - size : pos] for size in range(order, -1, -1)], data[pos]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        event for doc in training_texts for event in iter_contexts(doc)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for context in contexts:
            if remaining := {
                b: n for b, n in context_counts[context].items() if b not in excluded
            }:
                escape_count = len(context_counts[context])
                bits += math.log2(
                    (sum(remaining.values()) + escape_count)
                    / remaining.get(byte, escape_count)
                )
                if byte in remaining:
                    break
                excluded |= remaining.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference_ppm(spark, order):
    training_texts = [prose(1), prose(2), prose(2), "a"]
    texts = [prose(3), prose(4, lang="de"), "Ω", "a"]
    english_model = fit(spark, [("en", text) for text in training_texts], order=order)
    expected = [
        reference_ppm_bits(training_texts, text, order) / len(text.encode())
        for text in texts
    ]
    actual = collect_column(
        identify_languages(documents(spark, texts), english_model), "bits_per_byte"
    )
    assert actual == pytest.approx(expected)


def test_pruned_model_respects_max_nodes_and_stays_normalized(spark):
    pruned_model = fit(spark, TRAINING_TEXTS, max_nodes=600)
    for tree in pruned_model.trees.values():
        assert 50 < tree.size <= 200
        for context in (b"the", b"sch", b"zzz"):
            ngrams = int.from_bytes(context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_pruning_is_minimal_and_preserves_frequent_ngram_code_lengths(spark, model):
    sizes = sorted(tree.size for tree in model.trees.values())
    pruned_model = fit(spark, TRAINING_TEXTS, max_nodes=sum(sizes) - 1)
    assert sorted(tree.size for tree in pruned_model.trees.values()) == [
        *sizes[:-1],
        sizes[-1] - 1,
    ]

    rows = [("en", "ab" * 50 + "acad")]
    frequent_ngrams = np.array([int.from_bytes(b"ab")])
    tree = fit(spark, rows, order=1, max_nodes=4).trees["en"]
    # Context "a" occurs 52 times with three distinct next bytes, and is followed by "b" 50 times.
    assert tree.code_lengths(frequent_ngrams) == pytest.approx(
        [math.log2((52 + 3) / 50)]
    )


def test_ngrams_are_not_pruned_without_max_nodes(spark):
    random_text = bytes(
        np.random.default_rng(1).integers(97, 123, 20_000, np.uint8)
    ).decode()
    unpruned_model = fit(
        spark, [("large", random_text), *((f"small{n}", "a") for n in range(99))]
    )
    data = b"\xff" * 3 + random_text.encode()
    ngrams = {
        data[pos - context_len : pos + 1]
        for pos in range(3, len(data))
        for context_len in range(4)
    }
    assert unpruned_model.trees["large"].size == len(ngrams)


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_french = prose(50, 300) + prose(50, 50_000, "fr")
    texts = [
        prose(50, 9, "de").upper(),
        mostly_french,
        mostly_french,
        None,
        "",
        "12 + 3 = …",
    ]
    docs_df = documents(spark, texts).withColumns(
        {"score": F.lit("old"), "lang": F.lit("en")}
    )
    predictions_df = identify_languages(docs_df, model)
    assert collect_column(predictions_df, "lang_pred") == [
        "de",
        "fr",
        "fr",
        "und",
        "und",
        "und",
    ]
    assert collect_column(predictions_df, "score") == pytest.approx([1, 1, 1, 0, 0, 0])


def test_drops_unknown_and_unselected_languages(spark, model):
    docs_df = documents(
        spark, [prose(50), prose(50, lang="de"), "Совсем другой язык", None]
    )
    assert collect_column(filter_by_language(docs_df, model), "doc_id") == [0, 1]
    assert collect_column(filter_by_language(docs_df, model, ["de"]), "doc_id") == [1]


def test_drops_unseen_latin_script_languages_and_keeps_short_known_texts(
    spark, sample_dir
):
    # Synthetic Portuguese, Dutch and Italian sentences.
    unseen_texts = [
        "O governo anunciou ontem que as escolas vão reabrir na próxima semana.",
        "De regering heeft gisteren aangekondigd dat de scholen volgende week weer opengaan.",
        "Il governo ha annunciato ieri che le scuole riapriranno la prossima settimana.",
    ]
    sample_rows = (
        read_sample_table(sample_dir, "documents").select(["lang", "text"]).to_pylist()
    )
    training_rows = [(row["lang"], row["text"]) for row in sample_rows[::2]]
    sample_model = fit(spark, training_rows + [(None, text) for text in unseen_texts])
    # Exclude the sample's symbol-heavy, low-quality texts, which the filter is allowed to drop.
    clean_texts = [
        row["text"]
        for row in sample_rows[1::2]
        if not re.search(r"\w[#$%&*]{3}", row["text"])
    ]
    texts = [text[:size] for text in clean_texts for size in (None, 20)]
    docs_df = documents(spark, unseen_texts + texts)
    confident_df = identify_languages(docs_df, sample_model).where(
        f"score >= 0.65 AND doc_id >= {len(unseen_texts)}"
    )
    retained_ids = collect_column(filter_by_language(docs_df, sample_model), "doc_id")
    assert retained_ids == collect_column(confident_df, "doc_id") and len(
        retained_ids
    ) > 0.99 * len(texts)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    tied_model = fit(spark, [("b", "same"), ("a", "same")])
    untrained_model = fit(spark, [])
    for language_model, expected in (
        (tied_model, ("a", 0.5)),
        (untrained_model, ("und", 0)),
    ):
        predictions_df = identify_languages(documents(spark, ["same"]), language_model)
        assert predictions_df.select("lang_pred", "score").collect() == [expected]
        assert filter_by_language(documents(spark, []), language_model).collect() == []


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    true_labels = (
        read_sample_table(sample_dir, "documents")
        .to_pandas()
        .set_index("doc_id")["lang"]
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
