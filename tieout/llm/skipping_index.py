"""Task-local Jaccard join, based on Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017).

Each set's tokens are sorted by ascending frequency. Tokens unique to one set are omitted, but they
still count towards its size and occupy its first positions.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tieout.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    sum_segments,
)

# A probe reuses the results of an earlier one within this Jaccard distance. Only affects performance.
_NEAR_DISTANCE_RATIO = 0.15
# Tolerance so that floating-point rounding in the filters never prunes a valid candidate.
_EPSILON = 1e-6


class TokenSet(NamedTuple):
    """A set's shared tokens, as small integer ids in ascending frequency order, and its full size."""

    tokens: np.ndarray
    size: int


class SkippingIndex:
    """Inverted index whose posting lists are split into blocks by set size, each sorted by position.

    ``entries_read`` counts the postings scanned, and ``sets_derived`` counts the probes whose
    results were computed incrementally.
    """

    def __init__(self, sets: list[TokenSet], n_tokens: int):
        self.entries_read = self.sets_derived = 0
        self._sizes = np.array([token_set.size for token_set in sets], np.int64)
        self._tokens = np.concatenate([token_set.tokens for token_set in sets]).astype(
            np.int64
        )
        self._offsets = sizes_to_offsets([len(token_set.tokens) for token_set in sets])
        self._is_marked = np.zeros(n_tokens, bool)

        set_indices = offsets_to_parent_indices(self._offsets)
        sizes = self._sizes[set_indices]
        positions = sizes - (
            self._offsets[set_indices + 1] - np.arange(len(set_indices))
        )
        keys = self._tokens << 32 | sizes
        order = np.lexsort((positions, keys))
        keys = keys[order]
        self._owners = set_indices[order]
        is_block_start = mark_run_starts(keys)
        self._block_keys = keys[is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entry_keys = (np.cumsum(is_block_start) - 1) << 32 | positions[order]
        self._list_offsets = sizes_to_offsets(
            np.bincount(self._tokens, minlength=n_tokens)
        )

    def join(self, probes: list[TokenSet], threshold: Fraction) -> Iterator[np.ndarray]:
        """For each probe, yield the indices of the sets with a similarity of at least ``threshold``.

        Only the first probe in a run of similar probes searches the index, with the threshold
        lowered by the run's radius. By the triangle inequality, this finds the matches of the whole
        run. The other probes' overlaps are updated incrementally from the few tokens that differ.
        """
        for run in self._runs(probes, min(_NEAR_DISTANCE_RATIO, threshold / 2)):
            pivot = run[0][0]
            radius = max(distance for _, distance in run)
            candidates = self._candidates(pivot, float(threshold) - radius)
            pivot_overlaps = self._overlaps(pivot, candidates)
            for probe, _ in run:
                overlaps = pivot_overlaps
                if probe is not pivot:
                    added_counts = self._holders(
                        self._without(probe.tokens, pivot.tokens)
                    )
                    removed_counts = self._holders(
                        self._without(pivot.tokens, probe.tokens)
                    )
                    overlaps = (
                        pivot_overlaps
                        + added_counts[candidates]
                        - removed_counts[candidates]
                    )
                    self.sets_derived += 1
                union_sizes = probe.size + self._sizes[candidates] - overlaps
                yield candidates[
                    overlaps * threshold.denominator
                    >= union_sizes * threshold.numerator
                ]

    def _runs(
        self, probes: list[TokenSet], max_distance: float
    ) -> Iterator[list[tuple[TokenSet, float]]]:
        """Yield runs of (probe, distance) pairs within ``max_distance`` of the run's first probe."""
        run = []
        for probe in probes:
            distance = self._distance(probe, run[0][0]) if run else 0.0
            if distance > max_distance:
                yield run
                run, distance = [], 0.0
            run.append((probe, distance))
        if run:
            yield run

    def _distance(self, left: TokenSet, right: TokenSet) -> float:
        overlap = np.count_nonzero(self._among(left.tokens, right.tokens))
        return 1 - overlap / (left.size + right.size - overlap)

    def _candidates(self, probe: TokenSet, threshold: float) -> np.ndarray:
        """Return the indices of the sets that pass the prefix, length and position filters.

        A match needs an overlap of ``overlap_ratio`` times the sum of the two set sizes. The
        probe's remaining token count therefore bounds which blocks are scanned, and each scan
        stops at the first posting whose position leaves too few tokens to match.
        """
        overlap_ratio = threshold / (1 + threshold)
        remaining = np.arange(len(probe.tokens), 0, -1)
        min_size = int(threshold * probe.size - _EPSILON)
        max_sizes = np.minimum(
            remaining / overlap_ratio - probe.size + _EPSILON, 2**31
        ).astype(np.int64)
        prefix = probe.tokens[max_sizes >= min_size].astype(np.int64) << 32
        blocks = concat_ranges(
            self._block_keys.searchsorted(prefix | min_size),
            self._block_keys.searchsorted(prefix | max_sizes[: len(prefix)], "right"),
        )
        sizes = self._block_keys[blocks] & 0xFFFFFFFF
        max_positions = np.floor(
            sizes - overlap_ratio * (sizes + probe.size) + _EPSILON
        ).astype(np.int64)
        ends = self._entry_keys.searchsorted((blocks << 32) + max_positions, "right")
        entries = concat_ranges(self._block_starts[blocks], ends)
        self.entries_read += len(entries)
        return np.flatnonzero(np.bincount(self._owners[entries]))

    def _overlaps(self, probe: TokenSet, candidates: np.ndarray) -> np.ndarray:
        starts = self._offsets[candidates]
        ends = self._offsets[candidates + 1]
        hits = self._among(self._tokens[concat_ranges(starts, ends)], probe.tokens)
        return sum_segments(hits, sizes_to_offsets(ends - starts))

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        entries = concat_ranges(
            self._list_offsets[tokens], self._list_offsets[tokens + 1]
        )
        return np.bincount(self._owners[entries], minlength=len(self._sizes))

    def _without(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        return tokens[~self._among(tokens, other_tokens)]

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._is_marked[other_tokens] = True
        is_member = self._is_marked[tokens]
        self._is_marked[other_tokens] = False
        return is_member
