"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12
# A node's best vector is estimated to score this many standard deviations above its center.
OPTIMISM_FACTOR = 2.0


@dataclass(frozen=True)
class Node:
    """An internal tree node. Each child is a node or a leaf id, with a center and a spread (RMS per dimension)."""

    children: list["Node | int"]
    centers: np.ndarray
    spreads: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest center at every level."""
        assignments = _find_nearest_centers(vectors, self.centers)
        leaf_ids = np.empty(len(vectors), np.int32)
        for child_index in np.unique(assignments):
            child = self.children[child_index]
            mask = assignments == child_index
            leaf_ids[mask] = (
                child if isinstance(child, int) else child.leaves_of(vectors[mask])
            )
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        The search follows the child with the highest estimated score down to a leaf, pushing its siblings onto a
        priority queue. It then resumes from the best queued branch.
        """
        queue = [(0.0, 0, self)]
        spread_weight = OPTIMISM_FACTOR * np.linalg.norm(query)
        push_count = 0
        while queue:
            node = heapq.heappop(queue)[2]
            while not isinstance(node, int):
                estimated_scores = (
                    node.centers @ query + spread_weight * node.spreads
                ).tolist()
                best_index = estimated_scores.index(max(estimated_scores))
                for child_index, child in enumerate(node.children):
                    if child_index != best_index:
                        heapq.heappush(
                            queue,
                            (
                                -estimated_scores[child_index],
                                push_count := push_count + 1,
                                child,
                            ),
                        )
                node = node.children[best_index]
            yield node


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int
) -> tuple[Node, int]:
    """Cluster the sample, recursively splitting clusters larger than `leaf_size`. Return the root and leaf count.

    Leaves are numbered from left to right, so leaves with nearby ids hold similar vectors.
    """
    rng, num_leaves = np.random.default_rng(seed), 0

    def build_node(vectors: np.ndarray) -> Node:
        nonlocal num_leaves
        centers = _fit_kmeans(
            vectors, min(branching, -(-len(vectors) // leaf_size)), rng
        )
        nonempty_clusters, assignments = np.unique(
            _find_nearest_centers(vectors, centers), return_inverse=True
        )
        children, spreads = [], []
        for child_index, center in enumerate(centers[nonempty_clusters]):
            members = vectors[assignments == child_index]
            spreads.append(np.sqrt(np.mean((members - center) ** 2)))
            if leaf_size < len(members) < len(vectors):
                children.append(build_node(members))
            else:
                children.append(num_leaves)
                num_leaves += 1
        return Node(children, centers[nonempty_clusters], np.array(spreads))

    return build_node(sample), num_leaves


def _fit_kmeans(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `max_clusters` centers using k-means++ initialization and Lloyd's algorithm."""
    seeds, distances = [], np.ones(len(vectors))
    while len(seeds) < max_clusters and distances.any():
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        seed_distances = ((vectors - seeds[-1]) ** 2).sum(axis=1)
        distances = (
            np.minimum(distances, seed_distances) if len(seeds) > 1 else seed_distances
        )
    centers = np.array(seeds)
    for _ in range(LLOYD_ITERATIONS):
        membership = (
            _find_nearest_centers(vectors, centers) == np.arange(len(centers))[:, None]
        )
        membership = membership[membership.any(axis=1)].astype(float)
        centers = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centers


def _find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centers.T - 0.5 * (centers**2).sum(axis=1), axis=1)
