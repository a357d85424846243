"""Probability calibration and threshold selection from per-score counts of held-out examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 50
_RIDGE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Calibration(NamedTuple):
    """Platt scaling: the probability of the positive class is `sigmoid(slope * score + intercept)`."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> Calibration:
        """Fit by maximum likelihood on Platt's smoothed targets. If a class is missing, treat scores as log-odds."""
        if not positives.sum() or not negatives.sum():
            return cls()
        counts = positives + negatives
        targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
            negatives.sum() + 2
        )
        inputs = np.stack([scores, np.ones_like(scores)])
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(coefficients @ inputs)
            gradient = inputs @ (counts * predicted - targets) + _RIDGE * coefficients
            hessian = (
                inputs * counts * predicted * (1 - predicted)
            ) @ inputs.T + _RIDGE * np.eye(2)
            coefficients -= np.linalg.solve(hessian, gradient)
        return cls(*coefficients.tolist())

    def probability(self, score: Column) -> Column:
        return 0.5 + 0.5 * F.tanh(0.5 * (score * self.slope + self.intercept))


def threshold_for_precision(
    probabilities: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    precision: float,
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision`, or infinity if there is none.

    The threshold is the midpoint between the lowest accepted and the highest rejected probability.
    """
    neg_probs, bin_indices = np.unique(-probabilities, return_inverse=True)
    tp, fp = (
        np.bincount(bin_indices, counts, len(neg_probs)).cumsum()
        for counts in (positives, negatives)
    )
    candidates = np.flatnonzero((tp >= precision * (tp + fp)) & (-neg_probs >= 0.5))
    if not len(candidates):
        return float("inf")
    return max(
        0.5,
        float(np.append(-neg_probs, 0.0)[candidates[-1] : candidates[-1] + 2].mean()),
    )
