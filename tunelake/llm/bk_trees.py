"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored together in flat arrays.

A node's children are keyed by their Hamming distance to it, and a child's entire subtree is at that same distance.
A query at distance ``d`` from a node therefore only needs to follow edges from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tunelake.llm.arrays import enumerate_items, concat_ranges

# Each node has one child slot per Hamming distance from 0 to 64.
_SLOTS_PER_NODE = 65
_ROOT_SLOT = -1


def build_bk_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per consecutive group of ``sizes`` fingerprints, rooted at the group's first fingerprint.

    Returns each node's slot: 65 times its parent's position in the tree plus its distance to the parent.
    """
    _, positions = enumerate_items(sizes)
    slots = np.full(len(fingerprints), _ROOT_SLOT)
    pending = np.flatnonzero(positions)
    parents = pending - positions[pending]
    while len(pending):
        distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
        # When nodes collide on a slot, the first is inserted and the rest descend into its subtree.
        _, inserted, inverse = np.unique(
            parents * _SLOTS_PER_NODE + distances,
            return_index=True,
            return_inverse=True,
        )
        slots[pending[inserted]] = (
            positions[parents[inserted]] * _SLOTS_PER_NODE + distances[inserted]
        )
        parents = pending[inserted][inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return slots


class BKForest:
    """Search index over the trees built by ``build_bk_trees``."""

    def __init__(self, fingerprints: np.ndarray, slots: np.ndarray, sizes: np.ndarray):
        _, positions = enumerate_items(sizes)
        children = np.flatnonzero(positions)
        edges = (children - positions[children]) * _SLOTS_PER_NODE + slots[children]
        order = np.argsort(edges)
        self._fingerprints = fingerprints
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search breadth-first from each query's root, yielding query and node indices within ``radius`` per level."""
        query_ids, nodes = np.arange(len(queries)), roots
        while len(nodes):
            distances = np.bitwise_count(
                queries[query_ids] ^ self._fingerprints[nodes]
            ).astype(np.int64)
            yield query_ids[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                self._edges, nodes * _SLOTS_PER_NODE + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self._edges,
                nodes * _SLOTS_PER_NODE
                + np.minimum(distances + radius + 1, _SLOTS_PER_NODE),
            )
            query_ids = np.repeat(query_ids, ends - starts)
            nodes = self._children[concat_ranges(starts, ends - starts)]
