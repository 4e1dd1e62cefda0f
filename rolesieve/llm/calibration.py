"""Temperature scaling to calibrate classifier probabilities (Guo et al., 2017)."""

import math

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Label smoothing equivalent to one example prevents overconfidence when accuracy is perfect.
    The loss is convex in the inverse temperature, so bisection finds the root of its derivative.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        temperature = math.sqrt(low * high)
        is_overconfident = (
            (softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature
