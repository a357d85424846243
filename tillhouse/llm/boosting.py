"""Gradient-boosted trees for binary classification (Friedman, 2001), evaluated as a column expression.

Trees are fitted on example counts per distinct vector of small integer features. The fitted trees are embedded as
a literal and traversed with higher-order functions, so a model can score array elements without exploding them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import collection_literal
from tillhouse.llm.calibration import sigmoid

FEATURE_VALUES = 64
_RIDGE = 1.0


class Tree(NamedTuple):
    """A 1-indexed complete binary tree. Node n branches to 2n + 1 if its feature exceeds its threshold, else to 2n."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


class BoostedTrees(NamedTuple):
    depth: int
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the model by Newton boosting on the logistic loss. Feature values must be less than `FEATURE_VALUES`."""
        model = cls(depth, [])
        margins = np.zeros(len(features))
        for _ in range(trees):
            probabilities = sigmoid(margins)
            expected = (positives + negatives) * probabilities
            tree = _fit_tree(
                features,
                positives - expected,
                expected * (1 - probabilities),
                depth,
                learning_rate,
            )
            model.trees.append(tree)
            margins += cls(depth, [tree]).margins(features)
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        rows = np.arange(len(features))
        log_odds = np.zeros(len(features))
        for tree in self.trees:
            nodes = np.ones(len(features), int)
            for _ in range(self.depth):
                nodes = 2 * nodes + (
                    features[rows, np.take(tree.features, nodes)]
                    > np.take(tree.cuts, nodes)
                )
            log_odds += np.take(tree.leaves, nodes - (1 << self.depth))
        return log_odds

    def margin(self, features: Column) -> Column:
        """Return the log-odds for an array<int> of features, which should be a column reference or a bound value."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return node * 2 + (
                    features[tree["features"][node]] > tree["cuts"][node]
                ).cast("int")

            leaf_node = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.lit(1), select_child
            )
            return tree["leaves"][leaf_node - (1 << self.depth)]

        data_type = (
            "array<struct<features array<int>, cuts array<int>, leaves array<double>>>"
        )
        ensemble = collection_literal(
            [tree._asdict() for tree in self.trees], data_type
        )
        return F.aggregate(
            ensemble, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )


def _fit_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    shrinkage: float,
) -> Tree:
    """Grow a tree level-wise, splitting each node to maximize the second-order estimate of the loss reduction."""
    n_rows, n_features = features.shape
    feature_bins = np.arange(n_features) * FEATURE_VALUES + features
    split_features, thresholds, nodes = [0], [0], np.zeros(n_rows, int)
    for level in range(depth):
        shape = 1 << level, n_features, FEATURE_VALUES
        bin_indices = (
            nodes[:, None] * n_features * FEATURE_VALUES + feature_bins
        ).ravel()
        grad, hess = (
            np.bincount(bin_indices, values.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = grad**2 / (hess + _RIDGE) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + _RIDGE
        )
        feature, threshold = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), FEATURE_VALUES
        )
        split_features += feature.tolist()
        thresholds += threshold.tolist()
        nodes = 2 * nodes + (
            features[np.arange(n_rows), feature[nodes]] > threshold[nodes]
        )
    grad, hess = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return Tree(
        split_features, thresholds, (shrinkage * grad / (hess + _RIDGE)).tolist()
    )
