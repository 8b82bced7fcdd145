"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_LEVELS = 64

_L2_PENALTY = 1.0
_MIN_GAIN = 0.25


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over integer features from 0 to ``FEATURE_LEVELS`` - 1. Leaf values sum to log odds."""

    trees: Sequence[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss (Friedman, Hastie and Tibshirani, 2000)."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def as_sql(self, features: str) -> str:
        """Return SQL that computes the margin. ``features`` is a SQL expression for the feature array."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            return f"IF({features}[{tree.feature}] <= {tree.at_most}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return f"aggregate(array({', '.join(map(tree_to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
    if max_depth == 0:
        return leaf_value
    n_features = features.shape[1]
    bins = (features + np.arange(n_features) * FEATURE_LEVELS).ravel()
    left_residual, left_hessian = (
        np.bincount(bins, np.repeat(values, n_features), n_features * FEATURE_LEVELS)
        .reshape(n_features, -1)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    gains = left_residual**2 / (left_hessian + _L2_PENALTY) + (
        residual_sum - left_residual
    ) ** 2 / (hessian_sum - left_hessian + _L2_PENALTY)
    if gains.max() - residual_sum**2 / (hessian_sum + _L2_PENALTY) < _MIN_GAIN:
        return leaf_value
    feature, threshold = divmod(int(gains.argmax()), FEATURE_LEVELS)
    is_left = features[:, feature] <= threshold
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return Split(feature, threshold, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
