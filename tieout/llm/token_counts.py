"""Count BPE tokens using a heap and a linked list, without materializing token ids."""

from collections import defaultdict
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.batches import map_slices, sum_segments, sanitize_text
from tieout.llm.vocabulary import SegmentCache, Vocabulary, broadcast_vocabulary


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add each text's total token count as ``output_col``, replacing any column of that name.

    Counts match the tokenizers library with no added special tokens, truncation or padding. A
    special token that appears literally in the text counts as one token. Null or empty text counts
    as 0. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output.
    """
    broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    counts = map_slices(
        documents,
        sanitize_text(text_col),
        "bigint",
        lambda: _make_token_counter(broadcast.value),
    )
    return documents.withColumn(output_col, counts)


def count_merges(
    symbols: list[int], ranks: dict[int, dict[int, int]], merged_ids: list[int]
) -> int:
    """Count the BPE merges applied to a word, always merging the leftmost lowest-rank pair first.

    ``ranks[left][right]`` is the rank of a pair. The heap holds ``rank * n + pos`` for n symbols.
    An entry whose pair has changed since it was pushed has a stale rank and is skipped.
    """
    size = len(symbols)
    heap = [
        rank * size + pos
        for pos in range(size - 1)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    # None is an end-of-word sentinel: no merge rule has it as its right symbol.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    n_merges = 0
    while heap:
        rank, pos = divmod(heappop(heap), size)
        symbol, removed_pos = symbols[pos], next_pos[pos]
        if symbol is None or ranks[symbol].get(symbols[removed_pos]) != rank:
            continue
        n_merges += 1
        left = prev_pos[pos]
        right = next_pos[pos] = next_pos[removed_pos]
        prev_pos[right] = pos
        symbols[pos] = symbol = merged_ids[rank]
        symbols[removed_pos] = None
        if left >= 0 and (rank := ranks[symbols[left]].get(symbol)) is not None:
            heappush(heap, rank * size + left)
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            heappush(heap, rank * size + pos)
    return n_merges


def _make_token_counter(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    vocabulary = Vocabulary(tokenizer_json)
    ranks: dict[int, dict[int, int]] = defaultdict(dict)
    for (left, right), rank in vocabulary.ranks.items():
        ranks[left][right] = rank

    def count_segment_tokens(segments: list[str]) -> pa.Array:
        words = vocabulary.words(segments)
        counts = [
            end
            - start
            - count_merges(words.symbols[start:end].tolist(), ranks, vocabulary.merged)
            for start, end in pairwise(words.offsets.tolist())
        ]
        return pa.array(sum_segments(np.array(counts, np.int64), words.segment_offsets))

    cache = SegmentCache(count_segment_tokens)

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        counts, offsets = cache(texts)
        return pa.array(sum_segments(counts.to_numpy(), offsets))

    return count_text_tokens
