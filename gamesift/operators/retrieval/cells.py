"""NumPy routines for a two-level centroid index, run inside tasks on a bounded sample or tile.

Every metric is reduced to Euclidean distance. Each entry is assigned to the cell of its nearest centroid, and cells
are grouped into regions, so a point is compared with only about sqrt(n) of the n centroids.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from gamesift.operators.retrieval.kernels import normalize_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LLOYD_STEPS = 8
NEAREST_REGIONS = 4
MAX_DISTANCES_PER_BATCH = 1 << 22

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MetricTransform:
    """Maps vectors to points in Euclidean space, where a smaller distance means a higher score.

    For 'dot', entries are divided by `longest` and padded to unit norm with an extra coordinate (Neyshabur and Srebro,
    2015). No entry's norm may exceed `longest`.
    """

    metric: str
    longest: float = 1.0

    def points(self, vectors: np.ndarray, are_questions: bool = False) -> np.ndarray:
        if self.metric != "dot":
            return normalize_rows(vectors) if self.metric == "cosine" else vectors
        scaled = normalize_rows(vectors) if are_questions else vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def radii(self, questions: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Convert each question's minimum score to a search radius in the transformed space."""
        if self.metric == "euclidean":
            return -min_scores
        scale = (
            np.linalg.norm(questions, axis=1) * self.longest
            if self.metric == "dot"
            else 1
        )
        return np.sqrt(np.maximum(2 - 2 * min_scores / scale, 0))


class CentroidTree:
    """The centroids of one namespace, indexed in input order. A region's centroid is the mean of its cell centroids."""

    def __init__(self, regions: np.ndarray, centroids: np.ndarray):
        order = np.argsort(regions, kind="stable")
        self._centers = centroids
        self._members = np.split(
            order, np.unique(regions[order], return_index=True)[1][1:]
        )
        self._region_centers = np.stack(
            [centroids[cells].mean(axis=0) for cells in self._members]
        )

    def nearest(self, points: np.ndarray, k: int) -> IndexPairs:
        """Find up to k nearest cells within each point's nearest regions.

        Returns (point, cell) index pairs, sorted by point and then by distance.
        """
        region_distances = squared_distances(points, self._region_centers)
        probe_mask = region_distances <= np.sort(region_distances)[
            :, :NEAREST_REGIONS
        ].max(axis=1, keepdims=True)
        candidates = []
        for rows, cells in self._visitors(probe_mask):
            distances = squared_distances(points[rows], self._centers[cells])
            top_k = distances.argsort(axis=1, kind="stable")[:, :k]
            candidates.append(
                (
                    rows.repeat(top_k.shape[1]),
                    cells[top_k],
                    np.take_along_axis(distances, top_k, axis=1),
                )
            )
        rows, cells, distances = (
            np.concatenate(parts, axis=None) for parts in zip(*candidates)
        )
        order = np.lexsort((cells, distances, rows))
        selected = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return rows[selected], cells[selected]

    def within(self, points: np.ndarray, margins: np.ndarray) -> IndexPairs:
        """Return (point, cell) index pairs where the cell's boundary with the point's own cell is within its margin."""
        assigned_centroids = self._centers[self.nearest(points, 1)[1]]
        nearest_regions = self._region_centers[
            squared_distances(points, self._region_centers).argmin(axis=1)
        ]
        matches = []
        for rows, cells in self._visitors(
            _boundaries_within_margin(
                points, nearest_regions, self._region_centers, margins
            )
        ):
            row, cell = np.nonzero(
                _boundaries_within_margin(
                    points[rows],
                    assigned_centroids[rows],
                    self._centers[cells],
                    margins[rows],
                )
            )
            matches.append((rows[row], cells[cell]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _visitors(self, probe_mask: np.ndarray) -> Iterator[IndexPairs]:
        return (
            (np.flatnonzero(mask), cells)
            for mask, cells in zip(probe_mask.T, self._members)
            if mask.any()
        )


def fit_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to k distinct centroids using k-means with k-means++ initialization. The result is deterministic."""
    rng = np.random.default_rng(0)
    seed_indices = [0]
    min_sq_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(seed_indices) < k and min_sq_distances.any():
        seed_indices.append(
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    centroids = points[seed_indices]
    for _ in range(LLOYD_STEPS):
        batches = np.array_split(
            points, math.ceil(len(points) * len(centroids) / MAX_DISTANCES_PER_BATCH)
        )
        labels = np.concatenate(
            [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        order = np.argsort(labels, kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def _boundaries_within_margin(
    points: np.ndarray,
    assigned_centroids: np.ndarray,
    centroids: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    """Check whether the hyperplane midway between a point's assigned centroid and each centroid is within its margin.

    Always true for the assigned centroid itself.
    """
    sq_distances = squared_distances(points, centroids)
    assigned_sq_distances = ((points - assigned_centroids) ** 2).sum(
        axis=1, keepdims=True
    )
    centroid_distances = (
        np.sqrt(squared_distances(assigned_centroids, centroids)) + np.finfo(float).tiny
    )
    tolerance = 1e-9 * (assigned_sq_distances + (points**2).sum(axis=1, keepdims=True))
    return (
        sq_distances - assigned_sq_distances
        <= 2 * np.maximum(margins, 0)[:, None] * centroid_distances + tolerance
    )
