"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf represents the pair starting at one symbol, packed as its rank followed by its position.
Internal nodes store the minimum of their children, so the root is the leftmost lowest-ranked pair.
A merge updates three leaves, each propagating to the root in one step per level, so a word of n
symbols takes O(n log n) time even when it is very long. Words of similar length are merged in
vectorized batches, with one tree per array row.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, offsets_to_parent_indices

# Sentinel for padding, or for a symbol that has been merged into its left neighbour.
_DELETED = -1

_NO_MERGE = np.iinfo(np.int64).max

# Sized so that the trees for one batch fit in the CPU cache.
_SYMBOLS_PER_BATCH = 2**15


class Merges(NamedTuple):
    """BPE merge table: packed and sorted id pairs, their ranks, and the merged id for each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, ranked_merges: Iterable[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left, right, result)`` id triples in rank order."""
        left, right, results = np.array(list(ranked_merges), np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, _NO_MERGE)
        ranks = np.argsort(pairs, kind="stable")
        return cls(pairs[ranks], ranks, results)

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each pair's packed rank and position, or ``_NO_MERGE`` if it has no merge."""
        keys = left << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys,
            self.ranks[indices] << 32 | positions,
            _NO_MERGE,
        )


def apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs within each word until no merge applies.

    Both the input and the output are a flat array of symbols with word offsets.
    """
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    word_indices = offsets_to_parent_indices(offsets)
    # Pad both ends so that every symbol has two neighbours.
    heights = np.frexp(lengths + 1)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        positions = np.arange(2**height)
        in_word = (positions > 0) & (positions <= lengths[heights == height, None])
        words = np.full(in_word.shape, _DELETED)
        symbol_mask = heights[word_indices] == height
        words[in_word] = symbols[symbol_mask]
        batch_size = max(1, _SYMBOLS_PER_BATCH >> height)
        for start in range(0, len(words), batch_size):
            _merge_rows(words[start : start + batch_size], merges)
        symbols[symbol_mask] = words[in_word]
    keep_mask = symbols != _DELETED
    return symbols[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]


def _merge_rows(words: np.ndarray, merges: Merges) -> None:
    """Merge each row in place, using a doubly linked list over the flattened positions."""
    symbols = words.reshape(-1)
    positions = np.arange(words.size)
    prev_index = positions - 1
    next_index = positions + 1
    pair_starts = np.flatnonzero((symbols[:-1] != _DELETED) & (symbols[1:] != _DELETED))
    leaves = np.full(words.size, _NO_MERGE)
    leaves[pair_starts] = merges.leaves(
        symbols[pair_starts], symbols[pair_starts + 1], pair_starts
    )
    trees = _MinSegmentTrees(leaves, len(words))

    while len(roots := trees.roots[trees.roots != _NO_MERGE]):
        merged = merges.results[roots >> 32]
        left = roots & (2**32 - 1)
        right = next_index[left]
        previous = prev_index[left]
        following = next_index[right]
        symbols[left], symbols[right] = merged, _DELETED
        next_index[left], prev_index[following] = following, left
        updated_leaves = [
            merges.leaves(symbols[previous], merged, previous),
            merges.leaves(merged, symbols[following], left),
            np.full(len(roots), _NO_MERGE),
        ]
        trees.update(
            np.concatenate([previous, left, right]), np.concatenate(updated_leaves)
        )


class _MinSegmentTrees:
    """Min segment trees stored in one array.

    With n trees, nodes n to 2n - 1 are the roots, and node k has children 2k and 2k + 1.
    """

    def __init__(self, leaves: np.ndarray, n_trees: int):
        levels = [leaves]
        while len(levels[0]) > n_trees:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        self.nodes = np.concatenate([levels[0], *levels])
        self.height = len(levels) - 1
        self.roots = self.nodes[n_trees : 2 * n_trees]

    def update(self, positions: np.ndarray, leaves: np.ndarray) -> None:
        node_indices = len(self.nodes) // 2 + positions
        self.nodes[node_indices] = leaves
        for _ in range(self.height):
            parent_values = np.minimum(
                self.nodes[node_indices], self.nodes[node_indices ^ 1]
            )
            node_indices >>= 1
            self.nodes[node_indices] = parent_values
