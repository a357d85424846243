"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints under Hamming distance.

Each internal node has a vantage point and a radius: fingerprints within the radius go to its left child, the others
to its right. By the triangle inequality, a query at distance d from the vantage point can have neighbours within
`max_distance` in the left child only if d - max_distance <= radius, and in the right only if d + max_distance > radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import RaggedArray, lengths_to_offsets, slice_by_size

_NUM_DISTANCES = 65
_LEAF_SIZE = 8
_QUERY_BATCH_SIZE = 2048
_COMPARISON_BATCH_SIZE = 1 << 20


class VantageTree(NamedTuple):
    """A complete binary tree. The root is node 1, and the children of node n are 2n and 2n + 1."""

    depth: int
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, depth: int, max_distance: int, num_trials: int = 3
    ) -> VantageTree:
        """Build a tree by splitting `points` at their median distance, `depth` levels deep.

        Each node tries `num_trials` vantage points and keeps the one that splits most evenly and leaves the fewest
        points within `max_distance` of the boundary. The choice only affects speed; results are exact for any tree.
        """
        tree = cls(
            depth, np.zeros(1 << depth, np.uint64), np.full(1 << depth, 32, np.int16)
        )
        rng = np.random.default_rng(0)
        nodes = np.ones(len(points), np.int64)
        for _ in range(depth):
            active_nodes, node_indices, sizes = np.unique(
                nodes, return_inverse=True, return_counts=True
            )
            order = np.argsort(node_indices, kind="stable")
            starts = lengths_to_offsets(sizes)[:-1]
            best_costs = np.full(len(active_nodes), np.inf)
            for _ in range(num_trials):
                vantages = points[order[starts + rng.integers(sizes)]]
                radii, costs = _median_split(
                    np.bitwise_count(points ^ vantages[node_indices]),
                    node_indices,
                    sizes,
                    max_distance,
                )
                improved = costs < best_costs
                best_costs[improved] = costs[improved]
                (
                    tree.vantages[active_nodes[improved]],
                    tree.radii[active_nodes[improved]],
                ) = (vantages[improved], radii[improved])
            nodes = 2 * nodes + (tree._beyond(points, nodes) > 0)
        return tree

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the 0-based index of the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond(points, nodes) > 0)
        return nodes - self.leaves

    def visits(
        self, points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point index, leaf index) for all leaves not pruned by the triangle inequality."""
        for start in range(0, len(points), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(points))
            )
            nodes = np.ones(len(query_indices), np.int64)
            for _ in range(self.depth):
                margins = self._beyond(points[query_indices], nodes)
                visit_inner = margins <= max_distance
                visit_outer = margins > -max_distance
                query_indices = np.concatenate(
                    [query_indices[visit_inner], query_indices[visit_outer]]
                )
                nodes = np.concatenate(
                    [2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1]
                )
            yield query_indices, nodes - self.leaves

    def _beyond(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(points ^ self.vantages[nodes]) - self.radii[nodes]


class HammingIndex:
    """A range search index over distinct fingerprints, bucketed by leaf of a vantage-point tree."""

    def __init__(self, points: np.ndarray, max_distance: int) -> None:
        self._reach = max_distance
        self._tree = VantageTree.build(
            points, (len(points) // (2 * _LEAF_SIZE)).bit_length(), max_distance
        )
        leaf_ids = self._tree.homes(points)
        self._members = RaggedArray(
            points[np.argsort(leaf_ids)],
            lengths_to_offsets(np.bincount(leaf_ids, minlength=self._tree.leaves)),
        )

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query, indexed fingerprint) pairs within the maximum Hamming distance."""
        leaf_sizes = self._members.lengths
        for query_indices, leaf_ids in self._tree.visits(queries, self._reach):
            for batch in slice_by_size(leaf_sizes[leaf_ids], _COMPARISON_BATCH_SIZE):
                candidates = self._members.take(leaf_ids[batch])
                repeated_queries = np.repeat(
                    queries[query_indices[batch]], candidates.lengths
                )
                is_close = (
                    np.bitwise_count(repeated_queries ^ candidates.values)
                    <= self._reach
                )
                yield repeated_queries[is_close], candidates.values[is_close]


def _median_split(
    distances: np.ndarray,
    node_indices: np.ndarray,
    sizes: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's most balanced split radius and its cost, the most points that would visit either child."""
    counts = np.bincount(
        node_indices * _NUM_DISTANCES + distances, minlength=len(sizes) * _NUM_DISTANCES
    )
    cumulative = counts.reshape(-1, _NUM_DISTANCES).cumsum(axis=1)
    radii = np.abs(2 * cumulative - sizes[:, None]).argmin(axis=1)
    num_inner, num_inner_only = (
        cumulative[np.arange(len(sizes)), (radii + offset).clip(0, _NUM_DISTANCES - 1)]
        for offset in (max_distance, -max_distance)
    )
    return radii, np.maximum(num_inner, sizes - num_inner_only)
