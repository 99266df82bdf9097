"""Array-backed forests of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance d from a node only needs to search the subtrees keyed from d - radius to d + radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from orderlake.llm.hashing import expand_ranges, find_matching_indices

_ROOT = -1
_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class BKForest:
    """BK-trees over distinct ``fingerprints``, with one tree per value of the ``mask`` bits."""

    mask: np.uint64
    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def build(cls, mask: np.uint64, fingerprints: np.ndarray) -> "BKForest":
        """Bulk-load the fingerprints, building all trees one level at a time."""
        fingerprints = fingerprints[np.lexsort((fingerprints, fingerprints & mask))]
        parents = np.full(len(fingerprints), _ROOT)
        pending = np.arange(len(fingerprints))
        edges = fingerprints & mask
        while len(pending):
            # The first node on each edge is inserted there; the rest move into its subtree.
            _, first_idx, inverse_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            inserted = pending[first_idx][inverse_idx]
            pending, parent_idx = (
                pending[pending != inserted],
                inserted[pending != inserted],
            )
            parents[pending] = parent_idx
            edges = _edge_key(
                parent_idx,
                np.bitwise_count(fingerprints[pending] ^ fingerprints[parent_idx]),
            )
        return cls(mask, fingerprints, parents)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) pairs within ``radius``, from each query's tree."""
        fingerprints = self.fingerprints
        parents = self.parents
        roots = np.flatnonzero(parents == _ROOT)
        children = np.flatnonzero(parents != _ROOT)
        parent_idx = parents[children]
        edges = _edge_key(
            parent_idx,
            np.bitwise_count(fingerprints[children] ^ fingerprints[parent_idx]),
        )
        children = children[np.argsort(edges)]
        edges = np.sort(edges)

        query_idx, tree_idx = find_matching_indices(
            fingerprints[roots] & self.mask, queries & self.mask
        )
        stack = [(queries[query_idx], roots[tree_idx])]
        while stack:
            queries, nodes = stack.pop()
            distance = np.bitwise_count(queries ^ fingerprints[nodes]).astype(np.int64)
            yield queries[distance <= radius], fingerprints[nodes[distance <= radius]]

            min_edge = _edge_key(nodes, np.maximum(distance - radius, 0))
            max_edge = _edge_key(
                nodes, np.minimum(distance + radius, _NUM_DISTANCES - 1)
            )
            query_idx, edge_idx = expand_ranges(
                edges.searchsorted(min_edge), edges.searchsorted(max_edge, "right")
            )
            for start in range(0, len(query_idx), _VISIT_BATCH_SIZE):
                batch = slice(start, start + _VISIT_BATCH_SIZE)
                stack.append((queries[query_idx[batch]], children[edge_idx[batch]]))


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent * _NUM_DISTANCES + distance
