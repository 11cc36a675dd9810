"""Apply byte-pair encoding (BPE) merges in rank order using a segment tree over adjacent pairs.

In a tree with ``width`` leaves, leaf ``i`` stores ``rank * width + i`` for the pair starting at
symbol ``i``, and each internal node stores the minimum of its children. The root therefore
identifies the leftmost lowest-rank pair, and each merge updates three leaves in logarithmic time.
"""

import numpy as np
import pandas as pd

from tieout.llm.batches import sizes_to_offsets

# Sentinel for end-of-word padding and symbols removed by a merge. It appears in no merge rule.
_GAP = -1
# Minimum number of same-width words for the vectorized path. Affects performance only.
_MIN_VECTORIZED_WORDS = 32
_LEAVES_PER_BATCH = 2**16


class BpeMerger:
    """Merges the symbols of each word until no BPE rule applies."""

    def __init__(self, ranks: dict[tuple[int, int], int], merged_ids: list[int]):
        self._ranks = ranks
        self._merged = np.array(merged_ids)
        self._no_rule = len(merged_ids)
        self._pairs = pd.Index([left << 32 | right for left, right in ranks], np.int64)
        self._pair_ranks = np.array([*ranks.values(), self._no_rule])

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word delimited by ``offsets``; return the tokens and new offsets."""
        symbols, sizes = symbols.copy(), np.diff(offsets)
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            word_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                word_indices, 1 + len(word_indices) * width // _LEAVES_PER_BATCH
            ):
                is_symbol = np.arange(width) < sizes[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[is_symbol]
                rows = np.full(is_symbol.shape, _GAP)
                rows[is_symbol] = symbols[positions]
                if len(rows) >= _MIN_VECTORIZED_WORDS:
                    self._merge_in_step(rows)
                else:
                    for row in rows:
                        row[:] = self._merge_alone(row.tolist())
                symbols[positions] = rows[is_symbol]
        is_token = symbols != _GAP
        return symbols[is_token], sizes_to_offsets(is_token)[offsets]

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single word, padded with ``_GAP`` to a power-of-two length."""
        width = len(symbols)
        no_merge_key = self._no_rule * width
        tree = [no_merge_key] * (2 * width)
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]

        def update(pos: int) -> None:
            pair = symbols[pos], symbols[next_pos[pos]]
            node = width + pos
            key = self._ranks.get(pair, self._no_rule) * width + pos
            while node and tree[node] != key:
                tree[node] = key
                node, key = node >> 1, min(key, tree[node ^ 1])

        for pos in range(symbols.index(_GAP)):
            update(pos)
        while tree[1] < no_merge_key:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self._merged[rank]), _GAP
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos, right_pos):
                update(changed_pos)
        return symbols

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Apply vectorized merges in place to an array with one padded word per row.

        Each iteration merges the pair at the root of every unfinished word's tree.
        """
        n_words, width = rows.shape
        symbols = rows.reshape(-1)
        positions = np.arange(rows.size).reshape(rows.shape)
        prev_pos = np.roll(positions, 1, axis=1).ravel()
        next_pos = np.roll(positions, -1, axis=1).ravel()

        def compute_keys(pos: np.ndarray) -> np.ndarray:
            rule_indices = self._pairs.get_indexer(
                symbols[pos] << 32 | symbols[next_pos[pos]]
            )
            return self._pair_ranks[rule_indices] * width + (pos & width - 1)

        # Each array concatenates one level of every tree; the last array holds the roots.
        levels = [compute_keys(positions.ravel())]
        while len(levels[-1]) > n_words:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(active := np.flatnonzero(roots < self._no_rule * width)):
            rank, pos = np.divmod(roots[active], width)
            pos += active * width
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = self._merged[rank], _GAP
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            nodes = np.concatenate([prev_pos[pos], pos, right_pos])
            levels[0][nodes] = compute_keys(nodes)
            for children, parents in zip(levels, levels[1:]):
                min_keys = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_keys
