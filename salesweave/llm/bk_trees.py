"""BK-trees over 64-bit fingerprints. Many trees are built and searched at once, one level at a time.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query is at distance d
from a node, only the subtrees on edges d - radius to d + radius can contain values within `radius` of the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from salesweave.llm.arrays import lengths_to_offsets, concat_ranges

# An edge is encoded as `parent * _MAX_EDGES + distance`, which leaves room for any distance plus any radius.
_MAX_EDGES = 256


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each value's parent index, relative to its tree's root (the first value). Values must be unique per tree."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        edges = parents[pending] * _MAX_EDGES + hamming_distance(
            values[pending], values[parents[pending]]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        # The first value to reach an unused edge is inserted there, and the others descend into its subtree.
        inserted = pending[first_indices][inverse]
        still_pending = inserted != pending
        pending = pending[still_pending]
        parents[pending] = inserted[still_pending]
    return parents - roots


class BKForest:
    """BK-trees stored contiguously, in the layout produced by `build_trees`."""

    def __init__(
        self, values: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.values = values
        self.roots = lengths_to_offsets(sizes)[:-1]
        parents = parents + np.repeat(self.roots, sizes)
        edges = parents * _MAX_EDGES + hamming_distance(values, values[parents])
        self._children = np.argsort(edges)
        self._edges = edges[self._children]

    def walk(
        self, queries: np.ndarray, trees: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search `trees[i]` for `queries[i]`, yielding the (query index, node index, distance) of all visits per level."""
        query_ids = np.arange(len(queries))
        node_ids = self.roots[trees]
        while len(query_ids):
            distances = hamming_distance(queries[query_ids], self.values[node_ids])
            yield query_ids, node_ids, distances
            # Skip edge 0, which is a root's self-loop.
            starts = np.searchsorted(
                self._edges, node_ids * _MAX_EDGES + np.maximum(distances - radius, 1)
            )
            counts = (
                np.searchsorted(
                    self._edges, node_ids * _MAX_EDGES + distances + radius, "right"
                )
                - starts
            )
            query_ids = np.repeat(query_ids, counts)
            node_ids = self._children[concat_ranges(starts, counts)]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place. Before and after, every item points directly at its set's smallest item."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def find_spanning_edges(
    forest: BKForest, queries: np.ndarray, trees: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs forming a spanning forest with the same components as the matches within `radius`."""
    values, value_ids = np.unique(
        np.concatenate([queries, forest.values]), return_inverse=True
    )
    roots = np.arange(len(values))
    for query_ids, node_ids, distances in forest.walk(queries, trees, radius):
        in_radius = distances <= radius
        _union_sets(
            roots,
            value_ids[query_ids[in_radius]],
            value_ids[len(queries) + node_ids[in_radius]],
        )
    non_root = roots != np.arange(len(values))
    return values[non_root], values[roots[non_root]]
