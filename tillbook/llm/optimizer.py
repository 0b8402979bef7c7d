"""Gradient descent for small models trained in NumPy."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
