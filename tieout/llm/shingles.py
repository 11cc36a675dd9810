"""Word shingling, and a prefilter for documents that cannot have a near-duplicate."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    map_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    iter_slices,
    hash_words,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BUCKET = 2**21
_MIN_BUCKETS = 32


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and row offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(starts, starts + n_words)] = word_hashes
    hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for step in range(width):
        hashes ^= padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ends = starts + np.maximum(n_words - (width - 1), n_words > 0)
    sorted_hashes = [
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    sets = [shingles[mark_run_starts(shingles)] for shingles in sorted_hashes]
    return np.concatenate(sets).view(np.int64), sizes_to_offsets(
        [len(shingles) for shingles in sets]
    )


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Map rows of ``doc_id`` and ``text`` to rows of ``doc_id`` and ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, offsets in _iter_shingle_slices(batches, width):
            shingles = pa.ListArray.from_arrays(offsets, hashes)
            yield pa.record_batch({"doc_id": doc_ids, "shingles": shingles})

    return map_batches(texts, shingle_batches, "doc_id bigint, shingles array<bigint>")


def count_exclusive_shingles(
    texts: DataFrame, width: int, sample_rate: Fraction, n_bytes: int
) -> DataFrame:
    """Return ``n_shingles`` per ``doc_id``, and ``n_own``, a lower bound on those unique to it.

    Only a ``sample_rate`` fraction of the hash range is sampled, and hashes are truncated to 32
    bits within their bucket for the shuffle. Both can only reduce ``n_own``. Shingles are
    deduplicated within each slice of texts before the shuffle, so common passages do not cause
    bucket skew. ``n_bytes``, the total text size, determines the number of buckets.
    """
    # A word and its trailing space average about six bytes.
    n_buckets = max(
        _MIN_BUCKETS, math.ceil(n_bytes / 6 * sample_rate / _SHINGLES_PER_BUCKET)
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, offsets in _iter_shingle_slices(batches, width):
            yield _build_size_batch(doc_ids, np.diff(offsets), n_buckets)
            yield _build_shingle_batch(
                doc_ids, hashes.view(np.uint64), offsets, sample_rate, n_buckets
            )

    shuffle_rows = map_batches(
        texts,
        bucket_shingles,
        "bucket int, holds_sizes boolean, doc_ids array<bigint>, values array<int>",
    )
    n_partitions = min(
        n_buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partial_counts = (
        shuffle_rows.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_bucket, "doc_id bigint, n_shingles bigint, n_own bigint")
    )
    return partial_counts.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("n_shingles"), F.sum("n_own").alias("n_own")
    )


def _iter_shingle_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch["doc_id"][row_slice], *compute_shingle_sets(
                batch["text"][row_slice], width
            )


def _build_size_batch(
    doc_ids: pa.Array, sizes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Send the set sizes to an arbitrary bucket in the same shuffle, to avoid shingling twice."""
    return _build_shuffle_batch(
        [doc_ids[0].as_py() % n_buckets], True, [0, len(sizes)], doc_ids, sizes
    )


def _build_shingle_batch(
    doc_ids: pa.Array,
    hashes: np.ndarray,
    offsets: np.ndarray,
    sample_rate: Fraction,
    n_buckets: int,
) -> pa.RecordBatch:
    """Build one row per bucket, with each sampled shingle's document id, or null if it is shared."""
    is_sampled = hashes <= int((2**64 - 1) * sample_rate)
    sampled = hashes[is_sampled]
    keys = (sampled >> 32) % n_buckets << 32 | sampled & 0xFFFFFFFF
    keys, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    doc_indices = np.where(
        counts == 1, offsets_to_parent_indices(offsets)[is_sampled][first_indices], -1
    )
    # Sort by document within each bucket, since runs of the same id compress well.
    order = np.lexsort((doc_indices, keys >> 32))
    keys = keys[order]
    doc_indices = doc_indices[order]
    bucket_ids, sizes = np.unique(keys >> 32, return_counts=True)
    shingle_doc_ids = doc_ids.take(pa.array(doc_indices, mask=doc_indices < 0))
    return _build_shuffle_batch(
        bucket_ids, False, sizes_to_offsets(sizes), shingle_doc_ids, keys
    )


def _build_shuffle_batch(
    bucket_ids, holds_sizes: bool, offsets, doc_ids, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "holds_sizes": pa.repeat(holds_sizes, len(bucket_ids)),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "values": pa.ListArray.from_arrays(offsets, values.astype(np.int32)),
        }
    )


def _count_bucket(parcels: pa.Table) -> pa.Table:
    def flatten_rows(mask: pa.ChunkedArray) -> tuple[pa.ChunkedArray, np.ndarray]:
        rows = parcels.filter(mask)
        return (
            pc.list_flatten(rows["doc_ids"]),
            pc.list_flatten(rows["values"]).to_numpy(),
        )

    size_doc_ids, sizes = flatten_rows(parcels["holds_sizes"])
    shingle_doc_ids, shingles = flatten_rows(pc.invert(parcels["holds_sizes"]))
    _, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    exclusive_doc_ids, n_exclusive = (
        shingle_doc_ids.take(first_indices[counts == 1])
        .drop_null()
        .value_counts()
        .flatten()
    )
    return pa.table(
        {
            "doc_id": pa.chunked_array([*size_doc_ids.chunks, exclusive_doc_ids]),
            "n_shingles": np.pad(sizes.astype(np.int64), (0, len(exclusive_doc_ids))),
            "n_own": np.pad(n_exclusive.to_numpy(), (len(sizes), 0)),
        }
    )
