"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

Follows Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 8


class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so leaves with nearby ids are close."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        self._children: dict[int, tuple[list[int], np.ndarray]] = {}
        self.n_nodes = 0
        rng = np.random.default_rng(0)
        stack: list[tuple[list[int], np.ndarray]] = [([], sample.astype(np.float32))]
        while stack:
            siblings, points = stack.pop()
            siblings.append(self.n_nodes)
            if len(points) > leaf_size:
                n_clusters = min(
                    branching, math.ceil(2 * len(points) / leaf_size), len(points)
                )
                centroids, labels = _spherical_kmeans(points, n_clusters, rng)
                if len(centroids) > 1:
                    children: list[int] = []
                    self._children[self.n_nodes] = children, centroids
                    clusters = (
                        points[labels == i] for i in reversed(range(len(centroids)))
                    )
                    stack += ((children, cluster) for cluster in clusters)
            self.n_nodes += 1

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node in self._children:
                children, centroids = self._children[node]
                labels = (points[rows] @ centroids.T).argmax(axis=1)
                stack += ((children[i], rows[labels == i]) for i in np.unique(labels))
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-bin-first, queueing unexplored branches by centroid distance."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self._children:
                children, centroids = self._children[node]
                (_, node), *unexplored = sorted(
                    zip((-centroids @ point).tolist(), children, strict=True)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _spherical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of up to `n_clusters` non-empty clusters and each point's label."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        membership = (points @ centroids.T).argmax(axis=1) == np.arange(n_clusters)[
            :, None
        ]
        sums = membership.astype(points.dtype) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    non_empty, labels = np.unique(
        (points @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[non_empty].astype(np.float64), labels
