"""Byte-pair encoding (BPE) merges using a segment tree over each word's adjacent pair ranks.

Each leaf packs a pair's rank into its high bits and its position into its low bits. Each internal
node stores the minimum of its children, so the root is the leftmost pair with the lowest rank. A
merge updates three leaves, so a word of n bytes takes O(n log n). Words of similar length are
merged in vectorized batches, falling back to a scalar loop when only a few remain.
"""

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np

_NO_SYMBOL = -1
_NO_MERGE = np.iinfo(np.int64).max
_LOW_BITS = (1 << 32) - 1
# One vectorized merge step costs about as much as this many scalar steps.
_SMALL_BATCH_WORDS = 8


class MergeRules:
    """BPE merge rules, given as ``(left, right, merged)`` token ID triples in rank order."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        merges = list(merges)
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pairs = sorted(ranks)
        self._pairs = np.array([*pairs, _NO_MERGE], np.int64)
        self._ranks = np.array([*map(ranks.get, pairs), 0], np.int64)
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word until no rule matches, given a flat symbol array and the word lengths.

        Returns a flat array of token IDs and the offsets of the word boundaries within it.
        """
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        # Insert a sentinel after each word so that no pair crosses a word boundary.
        chain = _Chain(np.insert(symbols.astype(np.int64), offsets[1:], _NO_SYMBOL))
        starts = offsets + np.arange(len(offsets))
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            self._merge_words(
                chain, starts[:-1][depths == depth], lengths[depths == depth], depth
            )
        is_token = chain.symbols != _NO_SYMBOL
        return (
            chain.symbols[is_token],
            np.concatenate([[0], np.cumsum(is_token)])[starts],
        )

    def _merge_words(
        self, chain: "_Chain", starts: np.ndarray, lengths: np.ndarray, depth: int
    ) -> None:
        leaf_indices = np.arange(1 << depth)
        has_pair = leaf_indices < lengths[:, None] - 1
        leaves = np.full(has_pair.shape, _NO_MERGE)
        leaves[has_pair] = self._leaf(chain, (starts[:, None] + leaf_indices)[has_pair])
        trees = SegmentTrees(leaves)

        active = np.arange(len(starts))
        while (
            len(active := active[trees.roots(active) != _NO_MERGE]) > _SMALL_BATCH_WORDS
        ):
            best = trees.roots(active)
            word_starts = starts[active]
            left = best & _LOW_BITS
            right = chain.merge(left, self._merged[best >> 32])
            prev = np.maximum(chain.preceding[left], word_starts)
            trees.update(active, right - word_starts, _NO_MERGE)
            trees.update(active, left - word_starts, self._leaf(chain, left))
            trees.update(active, prev - word_starts, self._leaf(chain, prev))
        for word_idx in active.tolist():
            self._finish_word(chain, int(starts[word_idx]), trees.single(word_idx))

    def _finish_word(self, chain: "_Chain", start: int, tree: "SegmentTree") -> None:
        """Apply the remaining merges to a single word using scalar operations."""
        symbols = memoryview(chain.symbols)
        following = memoryview(chain.following)
        pairs = memoryview(self._pairs)
        ranks = memoryview(self._ranks)
        while (best := tree.root()) != _NO_MERGE:
            left = best & _LOW_BITS
            tree.update(
                int(chain.merge(left, self._merged[best >> 32])) - start, _NO_MERGE
            )
            for position in (max(int(chain.preceding[left]), start), left):
                pair = symbols[position] << 32 | symbols[following[position]]
                pair_idx = bisect_left(pairs, pair)
                value = (
                    ranks[pair_idx] << 32 | position
                    if pairs[pair_idx] == pair
                    else _NO_MERGE
                )
                tree.update(position - start, value)

    def _leaf(self, chain: "_Chain", positions: np.ndarray) -> np.ndarray:
        pairs = (
            chain.symbols[positions] << 32 | chain.symbols[chain.following[positions]]
        )
        pair_idx = self._pairs.searchsorted(pairs)
        values = self._ranks[pair_idx] << 32 | positions
        return np.where(self._pairs[pair_idx] == pairs, values, _NO_MERGE)


class SegmentTrees:
    """A batch of min segment trees, one per row of a matrix whose width is a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        self._levels = np.arange(self._width.bit_length())[:, None]
        nodes = np.concatenate([np.empty_like(leaves), leaves], axis=1)
        size = self._width
        while size := size // 2:
            children = nodes[:, 2 * size : 4 * size]
            nodes[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        self._nodes = nodes.ravel()

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each selected tree."""
        return self._nodes[tree_indices * 2 * self._width + 1]

    def update(
        self,
        tree_indices: np.ndarray,
        leaf_indices: np.ndarray,
        values: np.ndarray | int,
    ) -> None:
        """Set one leaf in each selected tree and recompute its ancestors."""
        base = tree_indices * 2 * self._width
        path = (leaf_indices + self._width) >> self._levels
        candidates = np.empty_like(path)
        candidates[0] = values
        candidates[1:] = self._nodes[base + (path[:-1] ^ 1)]
        self._nodes[base + path] = np.minimum.accumulate(candidates)

    def single(self, tree_idx: int) -> "SegmentTree":
        """Return a view of one tree that shares memory with the batch."""
        return SegmentTree(self._nodes.reshape(-1, 2 * self._width)[tree_idx])


class SegmentTree:
    """A min segment tree stored as a 1-indexed array, where node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = memoryview(nodes)

    def root(self) -> int:
        """Return the minimum leaf value."""
        return self._nodes[1]

    def update(self, leaf_idx: int, value: int) -> None:
        """Set a leaf and recompute its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = leaf_idx + len(nodes) // 2
        while node and nodes[node] != value:
            nodes[node] = value
            value = min(value, nodes[node ^ 1])
            node = node >> 1


class _Chain:
    """An array-backed doubly linked list of symbols, so merges never shift elements."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.following = np.arange(len(symbols)) + 1
        self.preceding = np.arange(len(symbols)) - 1

    def merge(self, left: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Replace the pairs starting at ``left`` with ``merged``; return the unlinked positions."""
        right = self.following[left]
        self.symbols[left], self.symbols[right] = merged, _NO_SYMBOL
        self.following[left] = self.following[right]
        self.preceding[self.following[left]] = left
        return right
