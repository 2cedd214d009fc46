"""L2-regularised (ridge) logistic regression for datasets that fit in memory."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 50
_BLOCK_ROWS = 1024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row."""
        # Unlike a matrix product, einsum avoids a float64 copy of the features.
        return np.einsum("ij,j->i", features, self.weights) + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        counts: np.ndarray | float = 1.0,
        ridge: float = 0.1,
        expected_weight: float = 0.0,
    ) -> Self:
        """Fit `targets` in [0, 1] with damped Newton steps, using `counts` as sample weights.

        The `ridge` penalty shrinks the weights towards `expected_weight` and the bias towards 0.
        With no rows, the model takes these prior values.
        """
        prior = np.append(np.full(features.shape[1], expected_weight), 0.0)

        def compute_logits(candidate: np.ndarray) -> np.ndarray:
            return cls(candidate[:-1], candidate[-1]).margins(features)

        def loss(candidate: np.ndarray) -> float:
            logits = compute_logits(candidate)
            log_loss = np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
            return log_loss + ridge / 2 * np.sum((candidate - prior) ** 2)

        params = prior
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(compute_logits(params))
            residuals = counts * (probs - targets)
            variances = counts * probs * (1 - probs)
            gradient = ridge * (params - prior)
            hessian = ridge * np.eye(len(prior))
            for start in range(0, len(features), _BLOCK_ROWS):
                rows = slice(start, start + _BLOCK_ROWS)
                block = np.column_stack([features[rows], np.ones_like(residuals[rows])])
                gradient += residuals[rows] @ block
                block *= np.sqrt(variances[rows, None])
                hessian += block.T @ block
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-4 * (1 + loss(params)):
                break
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
        return cls(params[:-1], float(params[-1]))
