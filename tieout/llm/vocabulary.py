"""BPE vocabularies in the ``tokenizer.json`` format, and text pre-tokenization."""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tieout.llm.batches import is_byte_in, sizes_to_offsets, get_bytes_and_offsets

# Maximum number of cached results per task; a cache miss only costs a recomputation.
REMEMBERED = 2**18

# The only pattern, besides the byte-level default, known to split at every segment boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# ASCII punctuation that ends a word, excluding the characters used in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<|>[]/_")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read, validate and broadcast a tokenizer definition (a few megabytes).

    ``path`` is either a URL that Spark can read or a local file on the driver.
    """
    if "://" in str(path):
        tokenizer_json = spark.read.text(path, wholetext=True).first().value
    else:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_settings(json.loads(tokenizer_json))
    return spark.sparkContext.broadcast(tokenizer_json)


def build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Space and non-printable bytes start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
    }


class PreTokenizedWords(NamedTuple):
    """Unmerged symbols, with word offsets into the symbols and segment offsets into the words."""

    symbols: np.ndarray
    offsets: np.ndarray
    segment_offsets: np.ndarray


class Vocabulary:
    """BPE merge rules and the pre-tokenizer that splits text into words of unmerged symbols.

    ``ranks`` maps a symbol pair to its merge rank, and ``merged[rank]`` is the resulting symbol.
    Normalization and splitting are delegated to the tokenizers library, since they depend on its
    Unicode tables.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self.merged = [ids[left + right] for left, right in merges]

        # Words are stored as strings of code points: 0-255 for bytes, 256+ for special tokens.
        char_to_byte = build_char_to_byte_map()
        special_tokens = settings["added_tokens"]
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        special_ids = [token["id"] for token in special_tokens]
        self._to_codes = str.maketrans(char_to_byte)
        self._specials = {
            token["content"]: chr(code)
            for code, token in enumerate(special_tokens, 256)
        }
        self._inner_symbols = np.array([ids[char] for char in alphabet] + special_ids)
        self._last_symbols = np.array(
            [ids[char + suffix] for char in alphabet] + special_ids
        )
        longest_first = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split

        overrides = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        tokenizer = Tokenizer.from_str(json.dumps(settings | overrides))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._keeps_spaces = self._words_of(" a") == [" a"]

    def words(self, segments: list[str]) -> PreTokenizedWords:
        """Split segments into words. Each special token becomes a single-symbol word."""
        # Normalize all segments in one call. Those containing the separator are handled separately.
        joined = "\0".join(["" if "\0" in segment else segment for segment in segments])
        words, segment_offsets = [], [0]
        for segment, normalized in zip(segments, self._normalize(joined).split("\0")):
            stripped = normalized.removeprefix(" ")
            if stripped.isalpha():
                words.append(
                    (normalized if self._keeps_spaces else stripped)
                    .encode()
                    .decode("latin-1")
                )
            else:
                words += self._words_of(segment)
            segment_offsets.append(len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_symbols[codes]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols[codes[last_indices]]
        return PreTokenizedWords(symbols, offsets, np.array(segment_offsets))

    def _words_of(self, segment: str) -> list[str]:
        words = []
        for part in self._around_specials(segment):
            if part in self._specials:
                words.append(self._specials[part])
            else:
                pre_tokens = self._split(self._normalize(part))
                words += [word.translate(self._to_codes) for word, _ in pre_tokens]
        return words


class SegmentCache:
    """Split texts into segments and cache a function's result for each distinct segment.

    A segment is a word with its leading whitespace, or the punctuation after a word. Tokens never
    span segments, and a small number of distinct segments covers most of a corpus.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._known = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-segment results and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = _segment_offsets(data, text_offsets)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        # Dictionary encoding preserves first-seen order, so cached segments keep their indices.
        encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached = (
            encoded.dictionary[len(self._known) :]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        results = pa.concat_arrays([self._results, self._compute(uncached)])
        indices = encoded.indices[len(self._known) :]
        self._known, self._results = (
            encoded.dictionary[:REMEMBERED],
            results[:REMEMBERED],
        )
        return results.take(indices), np.searchsorted(boundaries, text_offsets)


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace runs and punctuation after a letter."""
    ends_space, ends_letter = _build_char_boundary_masks()
    byte_pairs = data.astype(np.uint16)
    byte_pairs[1:] |= byte_pairs[:-1] << 8
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiters, can_split in (
        (string.whitespace, ~ends_space),
        (_PUNCTUATION, ends_letter),
    ):
        end_indices = np.flatnonzero(is_byte_in(data[1:], delimiters))
        is_boundary[1:][end_indices] = can_split.take(byte_pairs.take(end_indices))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_char_boundary_masks() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup masks of the byte pairs that may end whitespace and those that end a letter.

    U+3000 is the highest whitespace code point. The letter mask only covers characters of up to
    two bytes that remain alphabetic when lowercased.
    """
    masks = np.zeros((2, 256, 256), bool)
    for char in map(chr, range(0x3001)):
        encoded = char.encode()
        index = (encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1])
        if char.isspace():
            masks[0][index] = True
        elif len(encoded) <= 2 and char.lower().isalpha():
            masks[1][index] = True
    return masks[0].ravel(), masks[1].ravel()


def _validate_tokenizer_settings(settings: dict) -> None:
    """Raise ValueError if encoding a text segment by segment could change its tokens."""
    model = settings["model"]
    normalizers = _get_component_steps(settings["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(settings["pre_tokenizer"], "pretokenizers")
    uses_word_pattern = [step.get("pattern") for step in pre_tokenizers] == [
        {"Regex": _WORD_PATTERN},
        None,
    ]
    requirements = {
        "plain byte-pair merges": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "byte-level words without an added space": bool(pre_tokenizers)
        and pre_tokenizers[-1]["type"] == "ByteLevel"
        and not pre_tokenizers[-1]["add_prefix_space"]
        and (
            uses_word_pattern
            or len(pre_tokenizers) == 1
            and pre_tokenizers[0].get("use_regex", True)
        ),
        "normalisers that act within a word": all(
            step["type"] in ("NFC", "Lowercase")
            or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
            for step in normalizers
        ),
        "literal special tokens in brackets": not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or (token["normalized"] and normalizers)
            or not re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"])
            for token in settings["added_tokens"]
        ),
        "a byte-level decoder or none": all(
            step["type"] == "ByteLevel"
            for step in _get_component_steps(settings["decoder"], "decoders")
        ),
    }
    if missing := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the vocabulary must have {' and '.join(missing)}")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
