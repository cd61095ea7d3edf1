"""Adam optimizer (Kingma and Ba, 2015) for training small models on bounded samples."""

from collections.abc import Sequence

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


class Adam:
    """Adam optimizer that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - BETA2**self._steps) ** 0.5 / (1 - BETA1**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - BETA1) * (gradient - first_moment)
            second_moment += (1 - BETA2) * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
