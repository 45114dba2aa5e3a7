"""A NumPy log-bilinear model (Mnih and Hinton, 2007) with noise-contrastive estimation (NCE; Mnih and Teh, 2012)."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

CONTEXTS_PER_MATMUL = 24
SAFE_EXPONENT = 50
MAX_TABULATED_HISTORIES = 1 << 23


@dataclass(frozen=True)
class LogBilinear:
    """Language model that predicts a vector from the context embeddings and scores next tokens by dot product.

    `weights` stacks a context embedding per token, a target embedding per token and a square matrix per context
    position. The first component of a prediction is always 1, so the first component of a target embedding acts as
    the token's bias. Scores are added to `log_prior`, so an untrained model reproduces the prior. `normalizers` is
    set by `tabulated`.
    """

    weights: np.ndarray
    log_prior: np.ndarray
    normalizers: np.ndarray | None = None

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        context_emb = np.random.default_rng(seed).normal(
            0, 0.1, (len(prior), dimensions)
        )
        weights = np.vstack(
            [context_emb, np.zeros_like(context_emb), *[np.eye(dimensions)] * context]
        )
        return cls(weights.astype(np.float32), np.log(prior).astype(np.float32))

    def tabulated(self) -> "LogBilinear":
        """Return the trained model with all log normalizers precomputed, which gives the same scores faster.

        With a two-token history, the exponential of a score factorizes into one term per token, so a single matrix
        multiplication sums over the vocabulary for all histories. Models with another context length, or whose
        lookup table would be too large to send to every task, are returned unchanged and normalize per batch.
        """
        context_emb, target_emb, position_weights = self._parts(
            self.weights.astype(float)
        )
        if (
            len(position_weights) != 2 * context_emb.shape[1]
            or len(context_emb) ** 2 > MAX_TABULATED_HISTORIES
        ):
            return self
        near_logits, far_logits = (
            context_emb @ matrix[:, 1:] @ target_emb[:, 1:].T
            for matrix in np.split(position_weights, 2)
        )
        near_logits += target_emb[:, 0] + self.log_prior
        near_max = near_logits.max(axis=1, keepdims=True)
        far_max = far_logits.max(axis=1, keepdims=True)
        exp_sums = np.exp(near_logits - near_max) @ np.exp(far_logits - far_max).T
        exp_sums[exp_sums < np.exp(-SAFE_EXPONENT)] = np.nan
        return replace(
            self,
            normalizers=(np.log(exp_sums) + near_max + far_max.T).astype(
                self.weights.dtype
            ),
        )

    def log_probabilities(
        self, histories: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token given its history, normalized over the vocabulary."""
        shape = (len(self.log_prior),) * histories.shape[1]
        history_idx, unique_histories = pd.factorize(
            np.ravel_multi_index(histories.T, shape)
        )
        _, predicted = self._predict(
            np.column_stack(np.unravel_index(unique_histories, shape))
        )
        target_emb = self._parts(self.weights)[1].T.copy()
        target_emb[0] += self.log_prior
        normalizers = (
            np.full(len(unique_histories), np.nan)
            if self.normalizers is None
            else self.normalizers.take(unique_histories)
        )
        is_missing = np.isnan(normalizers)
        normalizers[is_missing] = _log_normalizers(predicted[is_missing], target_emb)
        scores = sum(
            prediction[history_idx] * target[tokens]
            for prediction, target in zip(predicted.T.copy(), target_emb)
        )
        return scores - normalizers[history_idx]

    def noise_contrast_gradient(
        self, histories: np.ndarray, tokens: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient (ascent direction) of the NCE objective, given noise tokens sampled from the prior."""
        _, target_emb, position_weights = self._parts(self.weights)
        inputs, predicted = self._predict(histories)
        observed_emb = target_emb.take(tokens, axis=0)
        noise_emb = target_emb[noise]
        log_noise_ratio = np.float32(np.log(len(noise)))
        observed_error = _sigmoid(
            log_noise_ratio - np.einsum("ij,ij->i", predicted, observed_emb)
        )[:, None]
        noise_error = _sigmoid(predicted @ noise_emb.T - log_noise_ratio)
        prediction_grad = observed_error * observed_emb - noise_error @ noise_emb
        prediction_grad[:, 0] = 0

        gradient = np.zeros_like(self.weights)
        context_grad, target_grad, position_grad = self._parts(gradient)
        _scatter_add_rows(
            context_grad, histories.ravel(), prediction_grad @ position_weights.T
        )
        _scatter_add_rows(target_grad, tokens, observed_error * predicted)
        _scatter_add_rows(target_grad, noise, -(noise_error.T @ predicted))
        position_grad += inputs.T @ prediction_grad
        return gradient

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_emb, _, position_weights = self._parts(self.weights)
        inputs = context_emb.take(histories, axis=0).reshape(len(histories), -1)
        predicted = inputs @ position_weights
        predicted[:, 0] = 1
        return inputs, predicted

    def _parts(self, stacked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vocab_size = len(self.log_prior)
        return (
            stacked[:vocab_size],
            stacked[vocab_size : 2 * vocab_size],
            stacked[2 * vocab_size :],
        )


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    width, dtype = matrix.shape[1], matrix.dtype.type
    # An unpickled array carries a copy of its dtype, which makes `np.add.at` 30x slower without these views.
    np.add.at(
        matrix.ravel().view(dtype),
        (rows[:, None] * width + np.arange(width)).ravel(),
        updates.ravel().view(dtype),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _log_normalizers(predicted: np.ndarray, target_emb: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of the scores for each prediction.

    NCE keeps the sums near 1, so the slower, numerically stable fallback is rarely needed.
    """
    scores = np.empty((CONTEXTS_PER_MATMUL, target_emb.shape[1]), target_emb.dtype)
    exp_sums = np.empty(len(predicted))
    ones = np.ones_like(target_emb[0])
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        for start in range(0, len(predicted), CONTEXTS_PER_MATMUL):
            block = predicted[start : start + CONTEXTS_PER_MATMUL]
            block_scores = np.matmul(block, target_emb, out=scores[: len(block)])
            exp_sums[start : start + len(block)] = (
                np.exp(block_scores, out=block_scores) @ ones
            )
        normalizers = np.log(exp_sums)
    for unstable_idx in np.flatnonzero(~(np.abs(normalizers) < SAFE_EXPONENT)):
        normalizers[unstable_idx] = np.logaddexp.reduce(
            predicted[unstable_idx] @ target_emb, dtype=float
        )
    return normalizers
