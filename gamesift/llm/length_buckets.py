"""Exact inner product search using length buckets and coordinate pruning (LEMP; Teflioudi et al., 2015).

A score is the product of two vector lengths and a cosine. Within a bucket of similar lengths, a score threshold
implies a cosine threshold, which bounds every coordinate of a matching unit vector. The ranges for the anchor's
largest coordinates are looked up in the bucket's sorted lists, and only rows within all of them are scored.
"""

from collections.abc import Iterator

import numpy as np

ROWS_PER_BUCKET = 2048
FOCUS_COORDINATES = 4
# Widens every bound enough to absorb floating-point rounding error.
TOLERANCE = 1e-6


class Anchor:
    """An integer query vector with its focus (largest-magnitude) coordinates and its angles to their axes."""

    def __init__(self, vector: np.ndarray):
        self.vector = vector
        self.length = float(np.linalg.norm(vector))
        self.focus = np.argsort(-np.abs(vector))[:FOCUS_COORDINATES]
        self.angles = np.arccos(
            np.clip(vector[self.focus] / max(self.length, 1), -1, 1)
        )

    def feasible_ranges(self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return focus coordinate bounds for unit vectors whose cosine with the anchor is at least `min_cosine`."""
        max_deviation = np.arccos(min(min_cosine, 1)) + TOLERANCE
        max_angles = np.minimum(self.angles + max_deviation, np.pi)
        min_angles = np.maximum(self.angles - max_deviation, 0)
        return np.cos(max_angles) - TOLERANCE, np.cos(min_angles) + TOLERANCE


class Bucket:
    """Vectors of similar length, indexed by one sorted list per normalized coordinate."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        coordinates = np.ascontiguousarray(vectors.T / np.maximum(lengths, 1))
        self._shortest = lengths.min()
        self._longest = lengths.max()
        self._rows = coordinates.argsort(axis=1).astype(np.int32)
        self._places = self._rows.argsort(axis=1).astype(np.int32)
        self._values = np.take_along_axis(coordinates, self._rows, axis=1)

    def candidates(self, anchor: Anchor, min_score: int) -> np.ndarray:
        """Return the indices of the rows that could score at least `min_score`."""
        scale = anchor.length * (self._longest if min_score > 0 else self._shortest)
        if min_score > scale * (1 + TOLERANCE):
            return np.empty(0, np.int32)
        if min_score <= -scale:
            return np.arange(self._rows.shape[1])
        bounds = zip(anchor.focus, *anchor.feasible_ranges(min_score / scale))
        spans = [
            (axis, *self._values[axis].searchsorted([low, high]))
            for axis, low, high in bounds
        ]
        (axis, start, end), *remaining_spans = sorted(
            spans, key=lambda span: span[2] - span[1]
        )
        rows = self._rows[axis, start:end]
        for axis, start, end in remaining_spans:
            positions = self._places[axis, rows]
            rows = rows[(start <= positions) & (positions < end)]
        return rows


class LengthBucketIndex:
    """Integer vectors bucketed by descending length. Each has an id for tie-breaking and a tag for exclusion."""

    def __init__(
        self,
        ids: np.ndarray,
        tags: np.ndarray,
        vectors: np.ndarray,
        bucket_rows: int = ROWS_PER_BUCKET,
    ):
        order = np.argsort(-np.linalg.norm(vectors, axis=1))
        self._ids = ids[order]
        self._tags = tags[order]
        self._vectors = vectors[order]
        starts = range(0, len(order), bucket_rows)
        self._buckets = [
            (start, Bucket(self._vectors[start : start + bucket_rows]))
            for start in starts
        ]

    def best_in_bands(
        self,
        anchor: Anchor,
        excluded_tag: int,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
    ) -> Iterator[tuple[int, int, int]]:
        """Return (band index, id, score) for the top `k` rows in each inclusive score band.

        Once a band has `k` rows, its lowest score becomes its threshold, which prunes more from the later buckets.
        """
        thresholds = lows.copy()
        top_matches = [np.empty((2, 0), np.int64)] * len(lows)
        for start, bucket in self._buckets:
            rows = start + bucket.candidates(anchor, int(thresholds.min()))
            rows = rows[self._tags[rows] != excluded_tag]
            scored = np.stack([self._ids[rows], self._vectors[rows] @ anchor.vector])
            scored = scored[:, scored[1] >= thresholds.min()]
            for band, high in enumerate(highs):
                candidates = np.hstack(
                    [
                        top_matches[band],
                        scored[
                            :, (thresholds[band] <= scored[1]) & (scored[1] <= high)
                        ],
                    ]
                )
                top_matches[band] = candidates[
                    :, np.lexsort((candidates[0], -candidates[1]))[:k]
                ]
                if top_matches[band].shape[1] == k:
                    thresholds[band] = top_matches[band][1, -1]
        return (
            (band, *row)
            for band, rows in enumerate(top_matches)
            for row in rows.T.tolist()
        )
