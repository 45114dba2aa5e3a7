"""Logistic regression on the hashed character n-grams of a URL's host and path (after Baykan et al., 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gamesift.llm.arrays import Ragged, changes, to_code_points, mix_bits

NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18
# Pads both ends of each field, so that its start and end produce distinct n-grams.
BOUNDARY_MARKER = -1


@dataclass(frozen=True)
class Features:
    """A sparse matrix with one row per URL. Each field's vector of distinct n-grams is L2-normalized."""

    urls: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, fields: Sequence[pa.Array]) -> "Features":
        """Extract features from non-null string columns. The same n-gram hashes differently in each field."""
        parts = [
            _field_features(to_code_points(field), idx)
            for idx, field in enumerate(fields)
        ]
        return cls(len(fields[0]), *map(np.concatenate, zip(*parts)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.urls)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram and a bias. Its size is independent of the data."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: Features) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.bias)


def fit_url_model(
    features: Features, labels: np.ndarray, penalty: float = 1e-4, steps: int = 600
) -> UrlModel:
    """Minimize the mean log loss plus an L2 penalty using Nesterov's method. With no examples, all scores are 0."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not len(labels):
        return UrlModel(weights, -np.inf)
    active, columns = np.unique(features.columns, return_inverse=True)
    features = Features(features.urls, features.rows, columns, features.values)
    # The curvature of the loss is at most a quarter of the mean squared row norm, including the bias term.
    curvature = (np.square(features.values).sum() / len(labels) + 1) / 4 + penalty
    momentum = (curvature**0.5 - penalty**0.5) / (curvature**0.5 + penalty**0.5)
    current = previous = np.zeros(len(active) + 1)
    for _ in range(steps):
        lookahead = current + momentum * (current - previous)
        errors = (_sigmoid(features.times(lookahead) + lookahead[-1]) - labels) / len(
            labels
        )
        gradient = (
            np.bincount(columns, features.values * errors[features.rows], len(active))
            + penalty * lookahead[:-1]
        )
        previous = current
        current = lookahead - np.append(gradient, errors.sum()) / curvature
    weights[active] = current[:-1]
    return UrlModel(weights, float(current[-1]))


def _field_features(
    texts: Ragged, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded = texts.append(BOUNDARY_MARKER, times=2)
    characters = np.roll(padded.values, 1).astype(np.uint64)
    row_ids = padded.owners()
    positions = padded.places()
    hashes = np.full(len(characters), seed + 1 << 32, np.uint64)
    flat_indices = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = mix_bits(np.roll(hashes, 1) + characters)
        if size in NGRAM_SIZES:
            columns = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            flat_indices.append(
                (row_ids << FEATURE_BITS | columns)[positions >= size - 1]
            )
    flat_indices = np.sort(np.concatenate(flat_indices))
    rows, columns = np.divmod(flat_indices[changes(flat_indices)], 1 << FEATURE_BITS)
    return rows, columns, np.bincount(rows)[rows] ** -0.5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (np.tanh(values / 2) + 1) / 2
