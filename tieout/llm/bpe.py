"""Byte-pair encoding and decoding, using a segment tree to select the next merge."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import map_slices, sizes_to_offsets, sanitize_text
from tieout.llm.merge_trees import BpeMerger
from tieout.llm.vocabulary import (
    SegmentCache,
    Vocabulary,
    build_char_to_byte_map,
    broadcast_vocabulary,
)


def encode(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Encode each text as token ids in ``output_col``, replacing any column of that name.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    A special token that appears literally in a text maps to its id. Null or empty text has no ids.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    vocab_broadcast = broadcast_vocabulary(df.sparkSession, tokenizer_path)
    ids = map_slices(
        df,
        sanitize_text(text_col),
        "array<int>",
        lambda: make_encoder(vocab_broadcast.value),
    )
    return df.withColumn(output_col, ids)


def decode(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids into ``output_col``, replacing any column of that name.

    Special tokens are kept. A byte-level decoder restores the bytes, replacing invalid UTF-8 with
    U+FFFD; without a decoder, tokens are joined with spaces. Null and unknown ids are skipped, and
    a null list decodes to an empty string.
    """
    vocab_broadcast = broadcast_vocabulary(df.sparkSession, tokenizer_path)
    id_lists = F.coalesce(ids_col, F.array())
    texts = map_slices(
        df, id_lists, "string", lambda: _make_decoder(vocab_broadcast.value)
    )
    return df.withColumn(output_col, texts)


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded`` columns in one pass, to check for lossy tokenization.

    Chaining ``encode`` and ``decode`` would use two Python workers per task and twice the memory.
    """
    vocab_broadcast = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    def make_transform() -> Callable[[pa.Array], pa.Array]:
        encoder = make_encoder(vocab_broadcast.value)
        decoder = _make_decoder(vocab_broadcast.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder(ids)], names=["ids", "decoded"]
            )

        return encode_and_decode

    result_struct = map_slices(
        df, sanitize_text(text_col), "ids array<int>, decoded string", make_transform
    )
    return df.withColumns({name: result_struct[name] for name in ("ids", "decoded")})


def make_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes non-null texts as token id lists, for use within one task."""
    vocabulary = Vocabulary(tokenizer_json)
    merger = BpeMerger(vocabulary.ranks, vocabulary.merged)

    def encode_segments(segments: list[str]) -> pa.ListArray:
        words = vocabulary.words(segments)
        ids, offsets = merger.merge(words.symbols, words.offsets)
        return pa.ListArray.from_arrays(
            offsets[words.segment_offsets], ids.astype(np.int32)
        )

    segment_cache = SegmentCache(encode_segments)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        id_lists, offsets = segment_cache(texts)
        return pa.ListArray.from_arrays(id_lists.offsets.take(offsets), id_lists.values)

    return encode_texts


def _make_decoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    config = json.loads(tokenizer_json)
    is_byte_level = config["decoder"] is not None
    char_to_byte = build_char_to_byte_map()
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
        for token, token_id in config["model"]["vocab"].items()
    } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    unknown_id = max(id_to_bytes) + 1
    token_bytes = pa.array(map(id_to_bytes.get, range(unknown_id + 1)), pa.binary())
    is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        is_valid = is_known[np.clip(ids, -1, unknown_id)]
        offsets = sizes_to_offsets(is_valid)[
            sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(offsets, token_bytes.take(ids[is_valid]))
        texts = pc.binary_join(token_lists, b"" if is_byte_level else b" ").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode_ids
