"""Two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """MLP with standardised inputs, one ReLU hidden layer, and a single output logit divided by `temperature`."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, scaled_inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(scaled_inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.layers((inputs - self.mean) / self.scale)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Platt's label smoothing keeps it finite on separable data."""
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: np.sum(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 3000,
    learning_rate: float = 0.005,
    weight_decay: float = 0.001,
    input_noise: float = 0.5,
) -> Network:
    """Train with Adam on 80% of the rows and calibrate the temperature on the rest. Rows must already be shuffled.

    If either class is missing, training is skipped and every input gets the add-one smoothed positive rate.
    """
    rng = np.random.default_rng(0)
    num_features = inputs.shape[1]
    prior_log_odds = np.log([(np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)])
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        *np.zeros((2, hidden_units)),
        prior_log_odds,
    ]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), *weights)

    held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    network = Network(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, *weights)
    train_inputs = (inputs[~held_out] - network.mean) / network.scale
    train_labels = labels[~held_out]
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(train_inputs), size=_BATCH_SIZE)
        batch = train_inputs[batch_idx] + rng.normal(
            0, input_noise, (_BATCH_SIZE, num_features)
        )
        hidden, logits = network.layers(batch)
        errors = (_sigmoid(logits) - train_labels[batch_idx]) / _BATCH_SIZE
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        )
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient += weight_decay * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    if not held_out.any():
        return network
    return replace(
        network,
        temperature=fit_temperature(network.logits(inputs[held_out]), labels[held_out]),
    )
