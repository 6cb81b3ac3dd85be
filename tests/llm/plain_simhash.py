"""Naive reference implementations of SimHash and Hamming distance."""

from __future__ import annotations

from random import Random

import numpy as np
import xxhash


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(
    text: str | None, shingle_words: int, weight_fn=lambda term: 1
) -> int:
    words = (text or "").encode().lower().split()
    terms = [
        b" ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in terms], np.uint64)
    weights = np.array([weight_fn(term) for term in terms])
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * weights[hashes >> bit & 1 == 1].sum() > weights.sum()
        )
    )


def generate_fingerprint_clusters(count: int, size: int, flips: int) -> list[int]:
    """Generate ``count`` clusters of ``size`` fingerprints, each within ``flips`` bits of its cluster centre."""
    rng = Random(0)
    centres = [rng.getrandbits(64) for _ in range(count)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, flips)))
        for _ in range(count * size)
    )
    return [
        to_signed_int64(centres[i % count] ^ mask) for i, mask in enumerate(flip_masks)
    ]


def reference_connected_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component."""
    root_by_node, unvisited = {}, set(nodes)
    for root in sorted(unvisited):
        queue = [root] if root in unvisited else []
        unvisited.discard(root)
        for node in queue:
            root_by_node[node] = root
            neighbours = {
                candidate for candidate in unvisited if has_edge(node, candidate)
            }
            unvisited -= neighbours
            queue += neighbours
    return root_by_node
