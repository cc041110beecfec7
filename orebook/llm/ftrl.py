"""Online logistic regression with FTRL-Proximal (McMahan et al., 2013)."""

from typing import NamedTuple

import numpy as np


class FtrlParams(NamedTuple):
    """FTRL hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    is exactly zero until the magnitude of its accumulator (`z` in the paper) exceeds `l1`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without overflowing on large inputs."""
    return 0.5 * (1.0 + np.tanh(0.5 * margin))


class Ftrl:
    """An FTRL-Proximal learner over `n_features` coordinates."""

    def __init__(self, n_features: int, rates: FtrlParams):
        self._rates = rates
        self._evidence = np.zeros(n_features, np.float32)
        self._squared = np.zeros(n_features, np.float32)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: bool) -> None:
        """Update the model on one sparse example with `values` at the distinct `indices`."""
        z = self._evidence[indices]
        grad_sq_sum = self._squared[indices]
        weights = self._solve(z, grad_sq_sum)
        gradient = (sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self._rates.alpha
        self._evidence[indices] = z + gradient - sigma * weights
        self._squared[indices] = new_grad_sq_sum

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the nonzero weights."""
        indices = np.flatnonzero(np.abs(self._evidence) > self._rates.l1)
        return indices, self._solve(self._evidence[indices], self._squared[indices])

    def _solve(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        alpha, beta, l1, l2 = self._rates
        return (z.clip(-l1, l1) - z) / ((beta + np.sqrt(grad_sq_sum)) / alpha + l2)
