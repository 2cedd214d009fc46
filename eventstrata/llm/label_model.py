"""Estimate how reliable noisy labelers are from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from eventstrata.llm.logistic import sigmoid

# A prior of 16 correct votes out of 20 per labeler resolves cases that the data leaves
# underdetermined. Accuracy is assumed to be no worse than chance but less than perfect.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_ACCURACY_BOUNDS = 0.5, 0.99
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """A model of each labeler's accuracy when it votes. A vote is 1, -1, or 0 to abstain."""

    reliabilities: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the true label is 1 for each row of `votes`."""
        return sigmoid(votes @ np.log(self.reliabilities / (1 - self.reliabilities)))

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit by expectation-maximisation, weighting the rows of `votes` by their `counts`."""
        model = cls(np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        total_votes = counts @ (votes != 0) + _PRIOR_VOTES
        for _ in range(_MAX_ITERATIONS):
            positives = counts * model.posteriors(votes)
            correct_votes = (
                positives @ (votes > 0)
                + (counts - positives) @ (votes < 0)
                + _PRIOR_RIGHT
            )
            previous = model
            model = cls(np.clip(correct_votes / total_votes, *_ACCURACY_BOUNDS))
            if np.allclose(
                previous.reliabilities, model.reliabilities, rtol=0, atol=1e-7
            ):
                break
        return model
