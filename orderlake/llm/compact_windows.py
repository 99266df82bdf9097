"""Compact windows: a single representation for all passages of a text that share a min-hash.

The root of a text's Cartesian tree is its minimum hash, and the subtrees cover the tokens to its
left and right. Every passage that lies within a node's span and contains the node has that node's
hash as its min-hash. Nodes whose span is shorter than a passage are pruned, which leaves about
2n / width nodes for n tokens (Peng, Wang and Deng, SIGMOD 2023).
"""

from typing import NamedTuple

import numpy as np

# Ties between equal hashes are broken by position times this odd constant (2^32 / golden ratio).
# This keeps the tree shallow even for a text that repeats a single word.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))
_HIGH_BITS = np.uint64(0xFFFFFFFF << 32)


class CompactWindows(NamedTuple):
    """Per-node arrays: text index, position in the text, and first and last passage start."""

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


class CartesianForest:
    """Cartesian trees of multiple texts, whose concatenated tokens are delimited by ``offsets``."""

    def __init__(self, offsets: np.ndarray):
        self._offsets = offsets
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
        self._tie_breaks = (positions.astype(np.uint32) * _HASH_MULTIPLIER).astype(
            np.uint64
        )

    def windows(self, hashes: np.ndarray, width: int) -> CompactWindows:
        """Compute the compact windows by traversing all trees level by level.

        Each passage of ``width`` tokens belongs to exactly one window.
        """
        keys = np.append(hashes & _HIGH_BITS | self._tie_breaks, _HIGH_BITS)
        text_idx = np.arange(len(self._offsets) - 1)
        spans = np.column_stack([self._offsets[:-1], self._offsets[1:]])
        levels = [np.zeros((4, 0), np.int64)]
        while (is_wide_enough := spans[:, 1] - spans[:, 0] >= width).any():
            text_idx = text_idx[is_wide_enough]
            spans = spans[is_wide_enough]
            (left, right), text_start = spans.T, self._offsets[text_idx]
            min_keys = np.minimum.reduceat(keys[: right[-1] + 1], spans.ravel())[::2]
            node = text_start + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
            first = np.maximum(left, node - width + 1)
            last = np.minimum(node, right - width)
            levels.append(
                np.stack(
                    [text_idx, node - text_start, first - text_start, last - text_start]
                )
            )
            text_idx = np.repeat(text_idx, 2)
            spans = np.column_stack([left, node, node + 1, right]).reshape(-1, 2)
        return CompactWindows(*np.concatenate(levels, axis=1))
