"""A forest of random-projection trees over unit vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of hyperplanes. The root is node 1, and node n has children 2n, 2n + 1.

    Leaf ids start at 0 and are unique across the forest.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Build a forest from ``sample``.

        Each node projects its points onto the line through two of them, chosen at random, and
        splits at the median.
        """
        rng = np.random.default_rng(seed)
        normals = rng.normal(scale=1e-9, size=(trees, 1 << depth, sample.shape[1]))
        offsets = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            node_points = {1: sample}
            for node in range(1, 1 << depth):
                points = node_points.pop(node)
                normal = normals[tree, node]
                if len(points) > 1:
                    normal += np.subtract(*rng.choice(points, 2, replace=False))
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                offsets[tree, node] = np.median(projections) if len(points) else 0.0
                above = projections > offsets[tree, node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~above],
                    points[above],
                )
        return cls(normals.astype(np.float32), offsets)

    @property
    def leaf_count(self) -> int:
        """Total number of leaves across all trees."""
        return self.offsets.size

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        num_trees, leaves_per_tree = self.offsets.shape
        leaves = np.empty((len(points), num_trees), np.int32)
        for tree in range(num_trees):
            node = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, node])
                node = 2 * node + (projections > self.offsets[tree, node])
            leaves[:, tree] = (tree - 1) * leaves_per_tree + node
        return leaves

    def leaves_near(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue for all trees.

        The cost of a branch is the sum of the squared distances to the planes crossed to reach it,
        so trees in which the query lies close to a boundary are searched the most.
        """
        num_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node
