"""Detect short license notices in text using fuzzy matching.

Texts and notices are normalized to words joined by single spaces, so case, punctuation and line
breaks do not count as edits. A notice that allows k edits is split into k + 1 seeds, at least one
of which must match exactly. A single Aho-Corasick pass finds all seeds, and only the window around
each hit is verified with the regex library's fuzzy matching.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.batches import map_slices, sanitize_text

# A word is a run of ASCII letters, digits and non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class Notice:
    """A labeled phrase and its maximum number of character insertions, deletions or substitutions.

    A notice that allows no edits matches only on word boundaries.
    """

    label: str
    wording: str
    max_edits: int = 0


# Common names of the MIT, Apache and GPL licenses.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Short phrases from the standard headers of well-known licenses, plus "All rights reserved".
SHORT_NOTICES = (
    Notice("mit", "under the MIT License", 2),
    Notice("mit", "Permission is hereby granted, free of charge, to any person", 4),
    Notice("apache", "under the Apache License", 2),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "GNU Lesser General Public License", 2),
    Notice("agpl", "GNU Affero General Public License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "Creative Commons Attribution 4.0", 2),
    Notice("cc-by", "under CC BY 4.0", 1),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    Notice("cc-by-nc", "under CC BY-NC 4.0", 1),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc-by-sa", "under CC BY-SA 4.0", 1),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "All rights reserved", 2),
)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = LICENSE_NAMES + SHORT_NOTICES,
    text: str = "text",
) -> DataFrame:
    """Scan each full text for notices, adding or replacing ``n_words`` and ``matches``.

    Each match contains the ``label``, the ``notice`` wording, the zero-based index of its first
    ``word``, its code point span from ``start`` to ``end`` (exclusive), the minimum number of
    ``edits``, and a ``score`` of 1 - edits / normalized notice length. Matches are sorted by
    position, and matches of different notices may overlap. Null and empty texts have no words or
    matches. Rows are scanned independently, so duplicates are preserved and empty input gives
    empty output.
    """
    if not notices or any(
        len(_normalize_text(notice.wording)) <= notice.max_edits for notice in notices
    ):
        raise ValueError(
            "give at least one notice, each longer than the edits that it allows"
        )
    return_type = from_arrow_type(_SCAN_RESULT_TYPE)
    result = map_slices(
        documents, sanitize_text(text), return_type, lambda: _Scanner(notices)
    )
    return documents.withColumns(
        {name: result[name] for name in ("n_words", "matches")}
    )


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


class _Pattern:
    """Compiled exact and fuzzy regexes for one notice."""

    def __init__(self, notice: Notice):
        self.notice = notice
        self.wording = _normalize_text(notice.wording)
        literal = regex.escape(self.wording)
        fuzzy = [
            f"(?:{literal}){{e<={edits}}}" for edits in range(1, notice.max_edits + 1)
        ]
        exact = literal if fuzzy else f"(?<![^ ]){literal}(?![^ ])"
        self._by_edits = [regex.compile(source) for source in (exact, *fuzzy)]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed and its end offset in the normalized wording."""
        n_seeds = self.notice.max_edits + 1
        offsets = [len(self.wording) * index // n_seeds for index in range(n_seeds + 1)]
        return (
            (self.wording[start:end], end) for start, end in zip(offsets, offsets[1:])
        )

    def verify(
        self, text: str, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, edits)`` for the best match, if any, near each candidate start."""
        max_edits, min_start = self.notice.max_edits, 0
        for start in sorted(candidate_starts):
            # Exact patterns need one extra character to check the trailing word boundary.
            window = max(start - max_edits, min_start), start + len(self.wording) + max(
                max_edits, 1
            )
            if self._by_edits[-1].search(text, *window):
                results = (pattern.search(text, *window) for pattern in self._by_edits)
                edits, match = next(item for item in enumerate(results) if item[1])
                min_start = match.end() if max_edits else match.start() + 1
                yield *match.span(), edits


class _Scanner:
    def __init__(self, notices: Sequence[Notice]):
        self._patterns = [_Pattern(notice) for notice in dict.fromkeys(notices)]
        self._seeds = ahocorasick.Automaton()
        for pattern_index, pattern in enumerate(self._patterns):
            for seed, end in pattern.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (pattern_index, end)]
                )
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    def _scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        candidates = defaultdict(set)
        for last_index, seed_entries in self._seeds.iter(normalized):
            for pattern_index, seed_end in seed_entries:
                candidates[pattern_index].add(last_index + 1 - seed_end)
        matches = sorted(
            (*match, pattern_index)
            for pattern_index, starts in candidates.items()
            for match in self._patterns[pattern_index].verify(normalized, starts)
        )
        return normalized.count(" ") + bool(normalized), list(
            self._describe(text, normalized, matches)
        )

    def _describe(
        self, text: str, normalized: str, matches: list[tuple]
    ) -> Iterator[tuple]:
        if not matches:
            return
        # Map offsets back to the original text. Normalization keeps every word character and the
        # first separator between words.
        translated = text.encode().translate(_NORMALIZATION_TABLE).decode()
        in_word = np.frombuffer(translated.encode("utf-32-le"), "<u4") != ord(" ")
        source_offsets = np.flatnonzero(in_word | np.append(False, in_word[:-1]))
        word_indices = np.cumsum(~in_word[source_offsets])
        for start, end, edits, pattern_index in matches:
            pattern = self._patterns[pattern_index]
            start = start + (normalized[start] == " ")
            end = end - (normalized[end - 1] == " ")
            location = (
                word_indices[start],
                source_offsets[start],
                source_offsets[end - 1] + 1,
            )
            score = 1 - edits / len(pattern.wording)
            yield pattern.notice.label, pattern.notice.wording, *location, edits, score
