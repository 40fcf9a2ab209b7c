"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query
is at distance ``d`` from a node, descendants within ``radius`` of the query can only be under edges
``d - radius`` to ``d + radius``. Build and search process all fingerprints one level at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_EDGE_KEYS = 65

# The search handles at most this many (query, node) pairs at once.
_MAX_FRONTIER = 2**16


class BKForest(NamedTuple):
    """One tree per bucket. Nodes are sorted by bucket, each bucket's root first with parent -1."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        parents = np.full(len(buckets), -1, np.int32)

        ancestors = buckets.searchsorted(buckets)
        pending = np.flatnonzero(ancestors != np.arange(len(buckets)))
        ancestors = ancestors[pending]
        while len(pending):
            edges = ancestors * _EDGE_KEYS + hamming_distance(
                fingerprints[pending], fingerprints[ancestors]
            )
            _, first_idx, edge_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            parents[pending[first_idx]] = ancestors[first_idx]
            child = pending[first_idx][edge_idx]
            pending, ancestors = pending[child != pending], child[child != pending]
        return cls(buckets, fingerprints, parents)

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for matches within ``radius``.

        Each query's bucket must have a tree.
        """
        children = self._children(margin=radius)
        edge_offsets = np.arange(2 * radius + 1)
        stack = [(np.arange(len(queries)), self.buckets.searchsorted(buckets))]
        while stack:
            query_idx, node_idx = stack.pop()
            distance = hamming_distance(queries[query_idx], self.fingerprints[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]

            candidates = children[node_idx[:, None], distance[:, None] + edge_offsets]
            rows, edges = np.nonzero(candidates >= 0)
            for start in range(0, len(rows), _MAX_FRONTIER):
                batch = slice(start, start + _MAX_FRONTIER)
                stack.append(
                    (query_idx[rows[batch]], candidates[rows[batch], edges[batch]])
                )

    def _children(self, margin: int) -> np.ndarray:
        """Build a lookup table with each node's child at column ``margin + distance``, or -1."""
        children = np.full((len(self.parents), _EDGE_KEYS + 2 * margin), -1, np.int32)
        nodes = np.flatnonzero(self.parents >= 0)
        parents = self.parents[nodes]
        distances = hamming_distance(
            self.fingerprints[nodes], self.fingerprints[parents]
        )
        children[parents, margin + distances] = nodes
        return children


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.intp)
