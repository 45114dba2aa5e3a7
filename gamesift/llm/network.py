"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class NetworkSettings:
    hidden_units: int = 24
    steps: int = 300
    minibatch: int = 1024
    learning_rate: float = 0.02
    weight_decay: float = 0.3
    calibration_folds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer and one output. Each layer's last row is its bias."""

    center: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.forward(features)[-1] / self.temperature)

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs and hidden activations, each with a bias column, and the logits."""
        inputs = _add_bias_column((features - self.center) / self.spread)
        activations = _add_bias_column(np.maximum(inputs @ self.hidden, 0))
        return inputs, activations, activations @ self.output


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> Network:
    """Train on all examples and calibrate the network. Requires at least one example and labels between 0 and 1.

    The temperature is chosen to minimize log loss on out-of-fold logits. It stays 1 if there are fewer examples
    than folds.
    """
    network = _train_with_adam(features, labels, settings)
    if len(labels) < settings.calibration_folds:
        return network
    folds = np.arange(len(labels)) % settings.calibration_folds
    logits = np.empty(len(labels))
    for fold in range(settings.calibration_folds):
        holdout = folds == fold
        logits[holdout] = _train_with_adam(
            features[~holdout], labels[~holdout], settings
        ).forward(features[holdout])[-1]
    return replace(network, temperature=fit_temperature(logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes the log loss of the scaled logits.

    Labels are smoothed as in Platt (1999); otherwise perfect separation would drive the temperature to zero.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t) for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    features: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> Network:
    """Minimize L2-regularized log loss over all examples, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    n_samples, n_features = features.shape
    hidden = rng.normal(
        0, 0.3 / np.sqrt(n_features), (n_features + 1, settings.hidden_units)
    )
    output = rng.normal(
        0, 0.3 / np.sqrt(settings.hidden_units), settings.hidden_units + 1
    )
    network = Network(
        features.mean(axis=0), features.std(axis=0) + 0.01, hidden, output
    )
    moments = [
        (np.zeros_like(layer), np.zeros_like(layer)) for layer in (hidden, output)
    ]
    for step in range(1, settings.steps + 1):
        batch_idx = rng.choice(
            n_samples, min(n_samples, settings.minibatch), replace=False
        )
        inputs, activations, logits = network.forward(features[batch_idx])
        errors = (_sigmoid(logits) - labels[batch_idx]) / len(batch_idx)
        gradients = (
            inputs.T @ (np.outer(errors, output[:-1]) * (activations[:, :-1] > 0)),
            activations.T @ errors,
        )
        step_size = (
            settings.learning_rate
            * (1 - step / settings.steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            (hidden, output), gradients, moments
        ):
            gradient[:-1] += settings.weight_decay / n_samples * layer[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
