"""Identify languages using byte-level prediction by partial matching (PPM).

Each language has a context tree that counts the bytes following each context. A text is assigned
to the language whose static tree encodes it in the fewest bits. Escapes follow method C of
Moffat, "Implementing the PPM Data Compression Scheme" (1990), with full exclusion.

A *gram* is a context plus the next byte, packed into an integer with that byte least significant.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.batches import (
    map_batches,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
    sum_segments,
    broadcast_model,
    iter_slices,
    sanitize_text,
)
from tieout.operators.ranking import rank_with_totals
from tieout.storage import checkpoint_to_table

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double, is_familiar: boolean>"
# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING_BYTE = 0xFF
# A language's limit is this margin times this quantile of its training texts' bits per byte.
_LIMIT_MARGIN = 1.25
_LIMIT_QUANTILE = 0.99
# Short texts have a noisier mean, so a text may exceed the limit by this value / sqrt(byte length).
_SHORT_TEXT_BITS = 12
# Each passage uses the limit of its best-matching language, so quotations are not penalized.
_PASSAGE_BYTES = 64


class ContextTree:
    """PPM statistics for one language, built from one count table per order, lowest order first.

    Each table contains the ``gram``, its count ``n``, and its context's ``total`` count and number
    of distinct ``successors`` before pruning.
    """

    def __init__(self, counts_by_order: list[pd.DataFrame]):
        self.size = sum(map(len, counts_by_order))
        self._levels: list[_ContextLevel] = []
        for order, nodes in enumerate(counts_by_order):
            grams = nodes["gram"].to_numpy()
            lower_order_counts = (
                self._levels[-1].counts(grams) if order else np.zeros(len(grams))
            )
            self._levels.append(_ContextLevel(order, nodes, lower_order_counts))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits for the last byte of each highest-order gram.

        Encoding starts in the longest known context. If the byte was never seen there, it escapes
        to a shorter context, with an escape count equal to the number of distinct successors.
        Those successors are then excluded from shorter contexts and from the final uniform model
        over 256 bytes. A pruned successor adds its count to the escape and is not excluded.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_count, excluded_bytes = np.zeros((2, len(grams)))
        for level in reversed(self._levels):
            count = level.counts(grams[pending])
            total, successors, pruned, n_retained, lower_total = level.contexts(
                grams[pending]
            )
            # Skip a context at no cost if it is unknown or all its successors are excluded.
            has_successors = total > excluded_count
            denominator = np.where(
                has_successors, total - excluded_count + successors, 1
            )
            numerator = np.where(
                has_successors, np.where(count > 0, count, successors + pruned), 1
            )
            bits[pending] += np.log2(denominator / numerator)
            escaped = count == 0
            pending = pending[escaped]
            excluded_count = lower_total[escaped]
            excluded_bytes = n_retained[escaped]
        bits[pending] += np.log2(256 - excluded_bytes)
        return bits


class _ContextLevel:
    """Lookup tables for the contexts of one order. Unknown keys map to a trailing zero entry."""

    def __init__(self, order: int, nodes: pd.DataFrame, lower_order_counts: np.ndarray):
        self._mask = 256 ** (order + 1) - 1
        grams = nodes["gram"].to_numpy()
        counts = nodes["n"].to_numpy()
        contexts, first_rows, context_indices = np.unique(
            grams >> 8, return_index=True, return_inverse=True
        )
        self._grams = pd.Index(grams)
        self._contexts = pd.Index(contexts)
        self._counts = np.append(counts, 0)
        weights = counts, np.ones(len(grams)), lower_order_counts
        retained_total, n_retained, lower_total = (
            np.bincount(context_indices, w, len(contexts) + 1) for w in weights
        )
        total, successors = (
            np.append(nodes[column].iloc[first_rows], 0)
            for column in ("total", "successors")
        )
        self._sums = np.stack(
            [total, successors, total - retained_total, n_retained, lower_total]
        )

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return self._counts[self._grams.get_indexer(grams & self._mask)]

    def contexts(self, grams: np.ndarray) -> np.ndarray:
        """Return the statistics of each gram's context.

        The rows are the total count, the number of distinct successors, the pruned successors'
        total count, the number of retained successors, and their total count one order lower.
        """
        return self._sums[:, self._contexts.get_indexer((grams & self._mask) >> 8)]


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, each with contexts of up to ``order`` bytes.

    ``limits`` maps each language to the maximum bits per byte expected for a long text.
    """

    order: int
    trees: dict[str, ContextTree]
    limits: dict[str, float] = field(default_factory=dict)


def fit_languages(
    documents: DataFrame,
    order: int = 3,
    max_nodes: int | None = None,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a context tree on the full, lowercased texts of each non-null ``lang``.

    By default the model keeps every gram, so it grows with the number of distinct grams. If
    ``max_nodes`` is set, the rarest grams are pruned from the largest trees until that many remain
    in total, and pruned grams fall back to shorter contexts. Duplicate rows are counted each time.
    Null and empty texts are ignored, and input without any text gives a model with no languages.

    A second pass over the texts fits each language's bits-per-byte limit from their code lengths.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    texts = documents.select(F.col(lang).cast("string"), sanitize_text(text)).toDF(
        "lang", "text"
    )
    count_grams = partial(_count, order=order)
    counts = map_batches(
        texts.dropna(subset="lang"), count_grams, "lang string, gram bigint, n bigint"
    )
    max_order_counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = F.array(*(F.col("gram") % 256 ** (k + 1) for k in range(order + 1)))
    nodes = max_order_counts.select(
        "lang", F.posexplode(suffixes).alias("order", "gram"), "n"
    )
    nodes = checkpoint_to_table(
        nodes.groupBy("lang", "order", "gram").agg(F.sum("n").alias("n"))
    )
    retained_nodes = _with_context_stats(nodes)
    if max_nodes is not None:
        retained_nodes = _keep_most_frequent_grams(retained_nodes, max_nodes)
    trees = {}
    for language, group in retained_nodes.toArrow().to_pandas().groupby("lang"):
        trees[language] = ContextTree(
            [group[group["order"] == k] for k in range(order + 1)]
        )
    return LanguageModel(
        order,
        trees,
        _fit_bits_per_byte_limits(texts, nodes, LanguageModel(order, trees)),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``bits_per_byte`` columns.

    ``score`` is the predicted language's likelihood, normalized over all languages. Ties go to the
    language that sorts first. If the text is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0 and null ``bits_per_byte``. Rows are scored independently.
    """
    prediction = _predict_language(documents, model, text)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
    text: str = "text",
) -> DataFrame:
    """Keep rows confidently identified as one of ``languages`` (default: any trained language).

    A row is dropped if it is ``und``, scores below ``min_score``, or needs more bits per byte than
    ``max_bits_per_byte`` or the limits of its closest languages, as is typical of a language unseen
    in training. Those limits are relaxed for short texts, so a few foreign words may pass the
    filter. A language that compresses almost as well as a trained one may also pass.
    """
    prediction = _predict_language(documents, model, text)
    is_allowed = prediction["lang_pred"].isin(
        *(model.trees if languages is None else languages)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return documents.where(is_allowed & is_confident & prediction["is_familiar"])


def _fit_bits_per_byte_limits(
    texts: DataFrame, nodes: DataFrame, model: LanguageModel
) -> dict[str, float]:
    """Fit each language's bits-per-byte limit from its training texts, weighted by byte length.

    Unseen text compresses worse than training text. Its rate of unseen grams is estimated from the
    grams that occur once in training (Good-Turing), and each is allowed eight extra bits.
    """
    load_model = broadcast_model(texts.sparkSession, model)
    scored = map_batches(
        texts.where(F.col("lang").isin(*model.trees) & (F.col("text") != "")),
        lambda batches: _score_training_batches(batches, load_model()),
        "lang string, bits double, size bigint",
    )
    # Round to limit the number of distinct values the exact percentile holds in memory.
    quantile = F.percentile(
        F.round(F.col("bits") / F.col("size"), 2), _LIMIT_QUANTILE, F.col("size")
    )
    singletons = nodes.where((F.col("order") == model.order) & (F.col("n") == 1))
    singleton_counts = dict(singletons.groupBy("lang").count().collect())
    return {
        language: _LIMIT_MARGIN * bits_per_byte
        + 8 * singleton_counts.get(language, 0) / n_bytes
        for language, bits_per_byte, n_bytes in scored.groupBy("lang")
        .agg(quantile, F.sum("size"))
        .collect()
    }


def _with_context_stats(nodes: DataFrame) -> DataFrame:
    """Add the ``total`` count and the number of distinct ``successors`` of each gram's context."""
    context_window = Window.partitionBy("lang", "order", F.shiftright("gram", 8))
    return nodes.withColumns(
        {
            "total": F.sum("n").over(context_window),
            "successors": F.count("*").over(context_window),
        }
    )


def _keep_most_frequent_grams(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune to ``max_nodes`` grams using equal per-language quotas, redistributing unused quota.

    A gram is never more frequent than its suffix, and ties favor the shorter gram, so pruning
    leaves no orphaned nodes.
    """
    tree_sizes = nodes.groupBy("lang").count().orderBy("count", "lang").collect()
    if sum(size for _, size in tree_sizes) <= max_nodes:
        return nodes
    quotas, remaining = [], max_nodes
    for index, (language, size) in enumerate(tree_sizes):
        quota = min(size, remaining // (len(tree_sizes) - index))
        quotas.append((language, quota))
        remaining -= quota
    quotas_df = nodes.sparkSession.createDataFrame(quotas, "lang string, share bigint")
    ranked = rank_with_totals(
        nodes, ["lang"], [F.desc("n"), F.col("order"), F.col("gram")], "n"
    )
    return (
        ranked.join(F.broadcast(quotas_df), "lang")
        .where("rank <= share")
        .select(nodes.columns)
    )


def _grams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the gram ending at each byte of the lowercased texts, and the text offsets."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    starts = offsets[offsets < len(data)]
    grams = np.zeros((len(data), 4 if order < 4 else 8), np.uint8)
    for lag in range(order + 1):
        grams[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = _START_PADDING_BYTE
    return pa.array(grams.view(f"<u{grams.shape[1]}").ravel()), offsets


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in iter_slices(texts):
                grams, counts = _grams(texts[rows], order)[0].value_counts().flatten()
                languages = pa.repeat(language, len(grams))
                yield pa.record_batch(
                    {"lang": languages, "gram": grams.cast("int64"), "n": counts}
                )


def _score_training_batches(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in iter_slices(texts):
                bits, sizes, passage_offsets = _score_passages(
                    texts[rows], model, [language.as_py()]
                )
                bits = sum_segments(bits[:, 0], passage_offsets)
                sizes = sum_segments(sizes, passage_offsets)
                languages = pa.repeat(language, len(sizes))
                yield pa.record_batch({"lang": languages, "bits": bits, "size": sizes})


def _score_passages(
    texts: pa.Array, model: LanguageModel, languages: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bits per passage and language, passage byte lengths, and per-text passage offsets."""
    grams, byte_offsets = _grams(texts, model.order)
    passage_offsets = sizes_to_offsets(
        (np.diff(byte_offsets) + _PASSAGE_BYTES - 1) // _PASSAGE_BYTES
    )
    rows = offsets_to_parent_indices(passage_offsets)
    starts = (
        byte_offsets[rows]
        + (np.arange(len(rows)) - passage_offsets[rows]) * _PASSAGE_BYTES
    )
    boundaries = np.append(starts, byte_offsets[-1])
    encoded = grams.dictionary_encode()
    distinct_grams = encoded.dictionary.to_numpy().astype(np.int64)
    gram_indices = encoded.indices.to_numpy().astype(np.intp)
    bits = np.zeros((len(starts), max(len(languages), 1)))
    for index, language in enumerate(languages):
        bits[:, index] = sum_segments(
            model.trees[language].code_lengths(distinct_grams)[gram_indices], boundaries
        )
    return bits, np.diff(boundaries), passage_offsets


def _predict_language(documents: DataFrame, model: LanguageModel, text: str) -> Column:
    load_model = broadcast_model(documents.sparkSession, model)
    return map_slices(
        documents,
        sanitize_text(text),
        _PREDICTION_SCHEMA,
        lambda: _make_predictor(load_model()),
    )


def _make_predictor(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    languages = np.array(sorted(model.trees) or [UNDETERMINED], object)
    limits = np.array([model.limits.get(language, np.inf) for language in languages])

    def predict(texts: pa.Array) -> pa.Array:
        passage_bits, passage_sizes, offsets = _score_passages(
            texts, model, sorted(model.trees)
        )
        bits = sum_segments(passage_bits, offsets).T
        sizes = np.maximum(sum_segments(passage_sizes, offsets), 1)
        excess = sum_segments(
            passage_bits.min(axis=1)
            - limits[passage_bits.argmin(axis=1)] * passage_sizes,
            offsets,
        )
        min_bits = bits.min(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_identifiable = has_letter & bool(model.trees)
        columns = {
            "lang_pred": pa.array(
                np.where(is_identifiable, languages[bits.argmin(axis=0)], UNDETERMINED)
            ),
            "score": pa.array(is_identifiable / np.exp2(min_bits - bits).sum(axis=0)),
            "bits_per_byte": pa.array(min_bits / sizes, mask=~is_identifiable),
            "is_familiar": pa.array(
                excess / sizes <= _SHORT_TEXT_BITS / np.sqrt(sizes)
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), names=list(columns))

    return predict
