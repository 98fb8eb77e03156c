"""NumPy gradient descent helpers for fitting linear classifiers."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, steps: int, rate: float
) -> np.ndarray:
    """Run ``steps`` iterations of Adam (Kingma and Ba, 2015) from ``x0`` and return the final weights.

    The learning rate decays linearly from ``rate`` towards zero.
    """
    weights = x0.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
