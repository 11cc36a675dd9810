"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than the window are split, and each chunk is assigned, longest first, to the open window it fits
most tightly. Chunks are hash-partitioned into shards that are packed independently. Each shard
approximates the corpus's length distribution, so padding overhead is close to global packing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.llm import bpe
from tieout.llm.batches import (
    map_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
    sanitize_text,
)
from tieout.llm.vocabulary import broadcast_vocabulary
from tieout.storage import checkpoint_to_table

WINDOW = 2048
_ID_BYTES = 4


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = WINDOW,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into full windows plus a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (unsigned 32-bit, little-endian). A null or empty text produces one
    chunk containing only ``eos_id``. Rows are not deduplicated, and a null ``doc_id`` is passed
    through. Other columns are ignored.
    """
    vocabulary_broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe.make_encoder(vocabulary_broadcast.value)
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                yield _chunk_token_lists(
                    batch["doc_id"][rows], encode(batch["text"][rows]), eos_id, window
                )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text(text).alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, window: int = WINDOW, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``window``. All other columns are carried through the shuffle,
    so drop ``ids`` first if only the layout is needed. The layout is deterministic for a given set
    of rows: equal-length chunks are ordered by hash, and ties between windows go to the most
    recently filled one. Empty input produces no sequences.
    """
    chunks = checkpoint_to_table(chunks.drop("sequence_id", "offset", "_shard"))
    n_shards = max(1, math.ceil(chunks.count() / pieces_per_shard))
    row_hash = F.xxhash64(*(chunks[index] for index in range(len(chunks.columns))))
    sharded = chunks.withColumn("_shard", F.pmod(row_hash, n_shards))
    schema = (
        StructType(list(sharded.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = checkpoint_to_table(
        sharded.repartition("_shard")
        .sortWithinPartitions("_shard", F.desc("length"), row_hash)
        .mapInArrow(lambda batches: _pack_shards(batches, window), schema)
    )
    n_sequences = F.max("sequence_id") + 1
    first_sequence_id = F.sum(n_sequences).over(Window.orderBy("_shard")) - n_sequences
    shard_offsets = (
        packed.groupBy("_shard")
        .agg(first_sequence_id.alias("sequence_id"))
        .alias("firsts")
    )
    return (
        packed.alias("placed")
        .join(shard_offsets, "_shard")
        .select(
            *(f"placed.`{name}`" for name in chunks.columns),
            (F.col("firsts.sequence_id") + F.col("placed.sequence_id")).alias(
                "sequence_id"
            ),
            "offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``window``, and chunk ``lengths``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded = F.rpad(
        ids, window * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a max segment tree.

    Leaf ``i`` stores ``i`` if some window has exactly that remaining capacity, and 0 otherwise.
    Each internal node stores the maximum of its children.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, or a new one. Return the window ID and offset."""
        if length is None or not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} ids does not fit a window of {self._window}"
            )
        if self._tree[1] >= length:
            capacity = self._least_room(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_id = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node >> 1, max(max_capacity, self._tree[node ^ 1])


def _chunk_token_lists(
    doc_ids: pa.Array, token_lists: pa.ListArray, eos_id: int, window: int
) -> pa.RecordBatch:
    token_offsets = token_lists.offsets.to_numpy()
    ids = np.insert(
        token_lists.values.to_numpy().astype("<u4"), token_offsets[1:], eos_id
    )
    doc_tokens = np.diff(token_offsets).astype(np.int64) + 1
    chunk_offsets = sizes_to_offsets(-(-doc_tokens // window))
    doc_indices = offsets_to_parent_indices(chunk_offsets)
    starts = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    byte_offsets = (sizes_to_offsets(lengths) * _ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of chunks. Input must be sorted by shard, then by descending length."""
    current_shard, windows = None, None
    for batch in batches:
        placements = np.zeros((2, len(batch)), np.int64)
        chunks = zip(batch["_shard"].to_pylist(), batch["length"].to_pylist())
        for row, (shard, length) in enumerate(chunks):
            if shard != current_shard:
                current_shard = shard
                windows = OpenWindows(window)
            placements[:, row] = windows.place(length)
        sequence_ids, offsets = map(pa.array, placements)
        yield batch.append_column("sequence_id", sequence_ids).append_column(
            "offset", offsets
        )
