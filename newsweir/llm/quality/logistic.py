"""Logistic regression on a bounded sample, applied to whole tables as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_STEPS = 50
_TOLERANCE = 1e-4
# Features that hardly vary are not blown up to the scale of the others.
_MIN_SCALE = 0.1
_BIAS_PENALTY = 1e-3
_CALIBRATION_PENALTY = 1e-2


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Logistic:
    """The log odds of the positive class, as a linear function of the features."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Newton's method with a ridge ``penalty``. Without examples, all odds are even."""
        if not len(targets):
            return cls(np.zeros(features.shape[1]), 0.0)
        centre = features.mean(axis=0)
        spread = np.maximum(features.std(axis=0), _MIN_SCALE)
        design = np.column_stack([(features - centre) / spread, np.ones(len(targets))])
        ridge = np.append(np.full(len(centre), penalty), _BIAS_PENALTY)

        def loss(solution: np.ndarray) -> float:
            log_odds = design @ solution
            return (
                np.logaddexp(0, log_odds).sum()
                - targets @ log_odds
                + ridge @ solution**2 / 2
            )

        solution = np.zeros(len(ridge))
        for _ in range(_MAX_STEPS):
            chances = sigmoid(design @ solution)
            gradient = design.T @ (chances - targets) + ridge * solution
            weighed = design * np.sqrt(chances * (1 - chances))[:, None]
            step = np.linalg.solve(weighed.T @ weighed + np.diag(ridge), gradient)
            while loss(solution - step) > loss(solution):
                step /= 2
            solution -= step
            if gradient @ step < _TOLERANCE:
                break
        weights = solution[:-1] / spread
        return cls(weights, float(solution[-1] - weights @ centre))

    @classmethod
    def calibrating(cls, scores: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Platt's scaling of columns of held-out ``scores``.

        The targets are softened, so few labels never give certainty. A score that points the wrong way is noise, and
        gets no weight.
        """
        n_good = labels.sum()
        targets = np.where(
            labels, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
        )
        while (
            (scaling := cls.fit(scores, targets, _CALIBRATION_PENALTY)).weights < 0
        ).any():
            scores = scores * (scaling.weights > 0)
        return scaling

    def then(self, scaling: "Logistic") -> "Logistic":
        """This model followed by a ``scaling`` of its log odds."""
        (slope,) = scaling.weights
        return Logistic(self.weights * slope, float(self.bias * slope + scaling.bias))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: Column | str) -> Column:
        """The log odds of an array column."""
        terms = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(
            F.array_compact(terms), F.lit(self.bias), lambda so_far, term: so_far + term
        )
