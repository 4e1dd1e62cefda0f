"""A two-layer neural network for binary classification, trained with Adam (Kingma and Ba, 2015)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class NetworkSettings:
    """Network size and training hyperparameters. The learning rate decays linearly to zero.

    ``l1`` encourages sparse hidden weights, which keeps units from overfitting to rare examples.
    """

    hidden_units: int = 32
    steps: int = 2000
    rows_per_step: int = 256
    learning_rate: float = 0.01
    l1: float = 0.0003
    l2: float = 0.0001
    seed: int = 0


class Layers(NamedTuple):
    """Parameters of a ReLU hidden layer and a single linear output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds each row the same way regardless of batch size.
        return (
            np.einsum("ri,iu->ru", inputs, self.hidden_weights) + self.hidden_biases
        ).clip(0)

    def output(self, hidden: np.ndarray) -> np.ndarray:
        return (hidden * self.output_weights).sum(axis=1) + self.output_bias

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray, l1: float, l2: float
    ) -> "Layers":
        """Return the gradient of the regularised mean log loss.

        The penalties are ``l1 * |w|`` on hidden weights and ``l2 * w^2 / 2`` on all weights.
        """
        hidden = self.hidden(inputs)
        errors = (sigmoid(self.output(hidden)) - labels) / len(labels)
        hidden_grad = np.outer(errors, self.output_weights) * (hidden > 0)
        penalty_grad = l1 * np.sign(self.hidden_weights) + l2 * self.hidden_weights
        return Layers(
            np.einsum("ri,ru->iu", inputs, hidden_grad) + penalty_grad,
            hidden_grad.sum(axis=0),
            errors @ hidden + l2 * self.output_weights,
            errors.sum(keepdims=True),
        )


@dataclass(frozen=True)
class Network:
    """Trained layers, with the mean and scale used to standardise their inputs."""

    centre: np.ndarray
    scale: np.ndarray
    layers: Layers

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.layers.output(
            self.layers.hidden((features - self.centre) / self.scale)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_network(
    features: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> Network:
    """Train on one row of ``features`` per 0/1 label. With no rows, the model's log odds are 0."""
    rng, (n_rows, n_inputs) = np.random.default_rng(settings.seed), features.shape
    weights = rng.normal(0, math.sqrt(2 / n_inputs), (n_inputs, settings.hidden_units))
    layers = Layers(weights, *np.zeros((2, settings.hidden_units)), np.zeros(1))
    if not n_rows:
        return Network(np.zeros(n_inputs), np.ones(n_inputs), layers)

    mean = features.mean(axis=0, dtype=np.float64)
    scale = features.std(axis=0, dtype=np.float64).clip(1e-3)
    inputs = (features - mean) / scale
    first_moments, second_moments = (
        [np.zeros_like(param) for param in layers] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(n_rows, size=min(settings.rows_per_step, n_rows))
        grads = layers.gradient(
            inputs[batch_indices], labels[batch_indices], settings.l1, settings.l2
        )
        bias_correction = math.sqrt(1 - _SQUARES_MOMENTUM**step) / (1 - _MOMENTUM**step)
        step_size = (
            settings.learning_rate * bias_correction * (1 - (step - 1) / settings.steps)
        )
        for param, grad, m, v in zip(
            layers, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SQUARES_MOMENTUM) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(mean, scale, layers)
