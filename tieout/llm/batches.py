"""Run NumPy and Arrow code over a text column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Intermediate arrays use tens of times more memory than the input slice.
SLICE_BYTES = 2 * 2**20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_slices(
    df: DataFrame,
    column: Column,
    return_type: DataType | str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Transform a column slice by slice, using a function built once per task by ``make_transform``."""
    _limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield transform(batch[row_slice])

    return transform_batches(column)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to text data."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(function, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at twice the slice size, unless the session already sets a limit.

    Spark's default is much higher, and both the JVM and the Python worker hold several copies of
    each batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size with its code, and return a loader for tasks to call."""
    model_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(model_broadcast.value)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` bytes or elements. Oversized rows are never split.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
    ).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield slice(start, end)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_byte_in(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and the word offsets of each text.

    Texts are lowercased (ASCII only) and split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each segment. ``offsets`` must cover all rows; empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=0, dtype=dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    sizes = np.maximum(ends - starts, 0)
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
