"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


def softplus(x: np.ndarray | float) -> np.ndarray:
    """Compute ``log(1 + exp(x))`` without overflow."""
    return np.logaddexp(0, x)


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    """Convert the log-odds ``x`` to a probability."""
    return np.exp(-softplus(-x))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int = 600,
    learning_rate: float = 0.3,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam, decaying the learning rate linearly to zero.

    Parameters are clipped to the lower bound ``floor`` after each step.
    """
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = _ADAM_BETA1 * first_moment + (1 - _ADAM_BETA1) * gradient
        second_moment = _ADAM_BETA2 * second_moment + (1 - _ADAM_BETA2) * gradient**2
        denominator = np.sqrt(second_moment / (1 - _ADAM_BETA2**step) + 1e-16)
        update = first_moment / (1 - _ADAM_BETA1**step) / denominator
        params = np.maximum(
            params - learning_rate * (1 - step / num_steps) * update, floor
        )
    return params
