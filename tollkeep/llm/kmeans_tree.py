"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, VISAPP 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. ``children[node]`` is the range of child node ids, empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, vectors: np.ndarray, branching: int, leaf_rows: int) -> "KMeansTree":
        """Split ``vectors`` with k-means until each leaf has at most ``leaf_rows`` rows or only identical vectors."""
        rng = np.random.default_rng(0)
        centroids, children = [vectors.mean(axis=0)], []
        queue = deque([np.arange(len(vectors))])
        while queue:
            indices = queue.popleft()
            first_child = len(centroids)
            if len(indices) > leaf_rows:
                n_clusters = min(branching, -(-2 * len(indices) // leaf_rows))
                child_centroids, labels = _fit_kmeans(vectors[indices], n_clusters, rng)
                if len(nonempty_clusters := np.unique(labels)) > 1:
                    centroids.extend(child_centroids[nonempty_clusters])
                    queue.extend(
                        indices[labels == cluster] for cluster in nonempty_clusters
                    )
            children.append(range(first_child, len(centroids)))
        return cls(np.array(centroids), children)

    @property
    def leaf_count(self) -> int:
        """The number of leaves."""
        return sum(not child_ids for child_ids in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if child_ids := self.children[node]:
                labels = _nearest_centroids(
                    vectors[indices], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(
                    (child_ids[cluster], indices[labels == cluster])
                    for cluster in np.unique(labels)
                )
            else:
                leaves[indices] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest centroids and pushes their siblings onto a priority queue. The next
        descent starts from the queued node whose centroid is nearest to the query.
        """
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while child_ids := self.children[node]:
                sq_distances = np.square(
                    self.centres[child_ids.start : child_ids.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(sq_distances.tolist(), child_ids))
                for sibling in siblings:
                    heapq.heappush(heap, sibling)
            yield node


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(
        axis=1
    )


def _fit_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialisation, and return the centroids and cluster labels."""
    seeds = [vectors[rng.integers(len(vectors))]]
    min_sq_distances = np.square(vectors - seeds[0]).sum(axis=1)
    while len(seeds) < n_clusters and 0 < min_sq_distances.sum() < np.inf:
        seeds.append(
            vectors[
                rng.choice(len(vectors), p=min_sq_distances / min_sq_distances.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(vectors - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        membership = (labels == np.unique(labels)[:, None]).astype(float)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, _nearest_centroids(vectors, centroids)
