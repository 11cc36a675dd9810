"""Score document quality with a factorization machine.

The features are a bias term, structural text statistics, hashed words and hashed metadata. The
model learns a weight per feature and low-rank factors for pairwise interactions. For example, a
high symbol count can matter less in a very short text.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    is_byte_in,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
    sum_segments,
    broadcast_model,
    sanitize_text,
    hash_words,
)
from tieout.llm.factorization import (
    SPARSE_ROW,
    SparseRows,
    TrainingSettings,
    fit_factorization_machine,
    predict_probabilities,
)
from tieout.storage import checkpoint_to_table

NUM_HASH_BUCKETS = 2**15
# Each character class contributes two statistics: its count per byte and its count per word.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "|\t",
    "#$%&*+<=>@\\^_`{}~",
)
_NUM_OTHER_STATISTICS = 8
# Feature layout: the bias term at index 0, then the text statistics, then the hash buckets.
_HASH_FEATURE_OFFSET = 1 + 2 * len(_CHARACTER_CLASSES) + _NUM_OTHER_STATISTICS


@dataclass(frozen=True)
class QualityModel:
    """Factorization machine weights and the metadata columns used in training."""

    weights: np.ndarray
    metadata: Sequence[Column | str]


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = 20_000,
    training: TrainingSettings = TrainingSettings(),
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on documents whose ``doc_id`` is labeled 0 or 1; other labels are ignored.

    ``metadata`` lists columns or expressions to use as categorical features, with null as its own
    category. Training uses up to ``max_examples`` labeled documents with the lowest ``doc_id``
    hashes. Examples are deduplicated by ``doc_id``, and conflicting labels resolve to the minimum.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("key", F.xxhash64("doc_id"))
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy("key", "doc_id").limit(max_examples)
    )
    sampled_docs = documents.select(
        "doc_id", _build_model_inputs(text, metadata).alias("inputs")
    ).join(sampled_labels, "doc_id")
    features = map_slices(
        sampled_docs, F.col("inputs"), SPARSE_ROW, lambda: _extract_arrow_features
    )
    examples = sampled_docs.select("key", "label", features.alias("features"))
    examples = examples.groupBy("key", "label").agg(F.min("features").alias("features"))
    weights = fit_factorization_machine(
        checkpoint_to_table(examples), _HASH_FEATURE_OFFSET + NUM_HASH_BUCKETS, training
    )
    return QualityModel(weights, tuple(metadata))


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace the ``output`` column with the probability that each full text has label 1.

    A null text is treated as empty and scored from the bias term and its metadata. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output.
    """
    return documents.withColumn(output, _score(documents, model, text))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Keep rows with a quality score of at least ``min_score``."""
    return documents.filter(_score(documents, model, text) >= min_score)


def _score(documents: DataFrame, model: QualityModel, text: str) -> Column:
    load_weights = broadcast_model(documents.sparkSession, model.weights)

    def make_scorer():
        weights = load_weights()
        return lambda inputs: pa.array(
            predict_probabilities(weights, _extract_features(inputs))
        )

    return map_slices(
        documents, _build_model_inputs(text, model.metadata), "double", make_scorer
    )


def _build_model_inputs(text: str, metadata: Sequence[Column | str]) -> Column:
    tags = [F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata)]
    tag_array = F.array(*tags).cast("array<bigint>")
    return F.struct(sanitize_text(text).alias("text"), tag_array.alias("tags"))


def _extract_arrow_features(inputs: pa.StructArray) -> pa.StructArray:
    return _extract_features(inputs).to_arrow()


def _extract_features(inputs: pa.StructArray) -> SparseRows:
    """Build a sparse feature vector for each row.

    Words are weighted by the square root of their relative frequency, so the word features have
    unit L2 norm regardless of text length.
    """
    texts, tags = inputs.flatten()
    word_hashes, offsets = hash_words(texts)
    dense = np.column_stack(
        [np.ones(len(texts)), *_compute_text_statistics(texts, word_hashes, offsets)]
    )
    dense_rows, dense_indices = np.indices(dense.shape).reshape(2, -1)
    word_rows, word_buckets, counts = _count_by_row_and_bucket(
        word_hashes, offsets_to_parent_indices(offsets), NUM_HASH_BUCKETS
    )
    tag_rows, tag_buckets, tag_counts = _count_by_row_and_bucket(
        tags.flatten().to_numpy().view(np.uint64),
        tags.value_parent_indices().to_numpy(),
        NUM_HASH_BUCKETS,
    )
    rows = np.concatenate([dense_rows, word_rows, tag_rows])
    indices = [
        dense_indices,
        _HASH_FEATURE_OFFSET + word_buckets,
        _HASH_FEATURE_OFFSET + tag_buckets,
    ]
    values = [dense.ravel(), np.sqrt(counts / np.diff(offsets)[word_rows]), tag_counts]
    order = np.argsort(rows, kind="stable")
    sorted_by_row = (np.concatenate(parts)[order] for parts in (indices, values))
    return SparseRows(*sorted_by_row, sizes_to_offsets(np.bincount(rows)))


def _compute_text_statistics(
    texts: pa.Array, word_hashes: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute structural statistics, each scaled to roughly [0, 4] and 0 for an empty text."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(offsets)
    word_rows = offsets_to_parent_indices(offsets)

    def scaled_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return 4 * np.minimum(count / np.maximum(total, 1), 1)

    def count_duplicates(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        bucket_rows, _, counts = _count_by_row_and_bucket(hashes, row_indices, 2**32)
        return np.bincount(bucket_rows, counts - 1, len(texts))

    char_class_counts = [
        sum_segments(is_byte_in(data, chars), byte_offsets)
        for chars in _CHARACTER_CLASSES
    ]
    is_adjacent_duplicate = (word_hashes[1:] == word_hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    is_valid_trigram = word_rows[2:] == word_rows[:-2]
    trigrams = (word_hashes[:-2] * np.uint64(31) + word_hashes[1:-1]) * np.uint64(
        31
    ) + word_hashes[2:]
    lines = pc.split_pattern(texts, "\n")
    line_codes = (
        lines.flatten().dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    n_duplicate_lines = count_duplicates(
        line_codes, lines.value_parent_indices().to_numpy()
    )
    return [
        *(
            scaled_ratio(count, total)
            for count in char_class_counts
            for total in (n_bytes, n_words)
        ),
        np.log1p(n_words) / 4,
        np.log1p(n_bytes / np.maximum(n_words, 1)),
        np.log1p(n_words / lines.value_lengths().to_numpy()) / 4,
        scaled_ratio(sum_segments(data >= 0x80, byte_offsets), n_bytes),
        scaled_ratio(
            np.bincount(word_rows[1:][is_adjacent_duplicate], minlength=len(texts)),
            n_words,
        ),
        scaled_ratio(count_duplicates(word_hashes, word_rows), n_words),
        scaled_ratio(
            count_duplicates(
                trigrams[is_valid_trigram], word_rows[2:][is_valid_trigram]
            ),
            n_words,
        ),
        scaled_ratio(n_duplicate_lines, lines.value_lengths().to_numpy()),
    ]


def _count_by_row_and_bucket(
    hashes: np.ndarray, row_indices: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return distinct (row, bucket) pairs and their counts. ``n_buckets`` must be a power of two."""
    keys = row_indices.astype(np.int64) * n_buckets + (
        hashes.view(np.int64) & n_buckets - 1
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys // n_buckets, keys & n_buckets - 1, counts
