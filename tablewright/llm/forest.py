"""A forest of random-projection trees over unit vectors.

All trees are complete, have the same depth, and use a binary heap layout: node 1 is the root, and node i has children
2i and 2i + 1. Leaf ids are unique across the forest.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_REFINEMENT_STEPS = 3


class Forest(NamedTuple):
    """Splitting hyperplanes: unit `normals` indexed by (tree, node, dimension), and `offsets` by (tree, node)."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Build a forest by splitting each node's sample points at their median along a random direction."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
        offsets = np.zeros((trees, 1 << depth), np.float32)
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(sample))}
            for node in range(1, 1 << depth):
                rows = rows_by_node.pop(node)
                normals[tree, node] = _choose_split_direction(sample[rows], rng)
                projections = sample[rows] @ normals[tree, node]
                offsets[tree, node] = np.median(projections) if len(rows) else 0
                is_right = projections > offsets[tree, node]
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[~is_right],
                    rows[is_right],
                )
        return cls(normals, offsets)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree, indexed by (vector, tree)."""
        num_trees, leaves_per_tree = self.offsets.shape
        nodes = np.ones((num_trees, len(vectors)), np.int32)
        for tree, current_nodes in enumerate(nodes):
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", vectors, self.normals[tree, current_nodes]
                )
                current_nodes += current_nodes + (
                    projections > self.offsets[tree, current_nodes]
                )
            current_nodes += (tree - 1) * leaves_per_tree
        return nodes.T

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first search order.

        All trees share one priority queue. Branches are ranked by the sum of squared distances from the query to the
        hyperplanes that separate it from the branch.
        """
        num_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            normals = self.normals[tree]
            offsets = self.offsets[tree]
            while node < leaves_per_tree:
                margin = float(normals[node].dot(query) - offsets[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node


def _choose_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a unit split direction, initialized from two random points and refined with 2-means-style updates."""
    direction = (
        np.subtract(*points[rng.choice(len(points), 2, replace=False)])
        if len(points) > 1
        else 0
    )
    if not np.any(direction):
        direction = rng.normal(size=points.shape[1])
    for _ in range(_REFINEMENT_STEPS if len(points) > 1 else 0):
        projections = points @ direction
        is_right = projections > projections.mean()
        if 0 < is_right.sum() < len(points):
            centroid_diff = (
                is_right / is_right.sum() - ~is_right / (~is_right).sum()
            ).astype(points.dtype) @ points
            direction = centroid_diff if centroid_diff.any() else direction
    return direction / np.linalg.norm(direction.astype(np.float64))
