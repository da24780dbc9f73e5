"""A BK-tree of 64-bit fingerprints, stored as two arrays that fit in one DataFrame row."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import lengths_to_offsets, concat_ranges

_QUERY_BATCH_SIZE = 512
# Entry d is the bitmask of the edges at distances 1 through d.
_EDGE_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)


class BKTree(NamedTuple):
    """Array-backed BK-tree in which each node has at most one child per Hamming distance.

    `nodes` holds the fingerprints in breadth-first order, with siblings contiguous and sorted by
    distance. Bit d - 1 of a node's entry in `edges` is set if it has a child at distance d.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree, level by level, from a non-empty array of unsigned fingerprints."""
        nodes = np.unique(fingerprints)
        edges = np.zeros(len(nodes), np.uint64)
        pending = nodes[1:].copy()
        parents = np.zeros(len(nodes) - 1, np.int64)
        size = 1
        while len(pending):
            distances = np.bitwise_count(pending ^ nodes[parents])
            _, first_idx, child_idx = np.unique(
                parents * 65 + distances, return_index=True, return_inverse=True
            )
            nodes[size : size + len(first_idx)] = pending[first_idx]
            np.bitwise_or.at(
                edges, parents[first_idx], np.uint64(1) << (distances[first_idx] - 1)
            )
            pending = np.delete(pending, first_idx)
            parents = np.delete(size + child_idx, first_idx)
            size += len(first_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and node indices for all pairs within Hamming distance `radius`.

        By the triangle inequality, a query at distance d from a node can match only in subtrees
        with edge distances from d - radius to d + radius, so all other subtrees are pruned.
        """
        child_offsets = 1 + lengths_to_offsets(np.bitwise_count(self.edges))
        below_range_masks = _EDGE_MASKS[np.clip(np.arange(65) - radius - 1, 0, 64)]
        in_range_masks = (
            _EDGE_MASKS[np.clip(np.arange(65) + radius, 0, 64)] & ~below_range_masks
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            node_idx = np.zeros(len(query_idx), np.int64)
            matches = []
            while len(query_idx):
                distances = np.bitwise_count(
                    queries[query_idx] ^ self.nodes[node_idx]
                ).astype(np.int64)
                match_idx = np.flatnonzero(distances <= radius)
                matches.append((query_idx[match_idx], node_idx[match_idx]))
                edges = self.edges[node_idx]
                num_children = np.bitwise_count(edges & in_range_masks[distances])
                num_skipped = np.bitwise_count(edges & below_range_masks[distances])
                query_idx = np.repeat(query_idx, num_children)
                node_idx = concat_ranges(
                    child_offsets[node_idx] + num_skipped, num_children
                )
            yield tuple(np.concatenate(matches, axis=1))
