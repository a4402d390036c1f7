"""Gradient-boosted trees over small integer features, compilable to a SQL expression.

Each tree takes a Newton step on the logistic loss, using histogram-based split finding (Friedman
2001, Chen and Guestrin 2016). The training data consists of distinct feature vectors with their
positive and negative example counts.
"""

from dataclasses import dataclass

import numpy as np

# Feature values are clipped to this maximum during split finding.
_MAX_FEATURE_VALUE = 63


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    `rate` is the learning rate, `l2` regularizes leaf values, and splits must exceed `min_gain`.
    """

    trees: int = 40
    depth: int = 5
    rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf with a `value`, or a split routing rows with `feature` <= `limit` to `low`."""

    value: float = 0.0
    feature: int = 0
    limit: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row."""
        if self.low is None:
            return self.value
        is_low = features[:, self.feature] <= self.limit
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features: str) -> str:
        """Return the SQL equivalent of `predict` for the array expression `features`."""
        if self.low is None:
            return f"{self.value!r}D"
        condition = f"{features}[{self.feature}] <= {self.limit}"
        return f"if({condition}, {self.low.sql(features)}, {self.high.sql(features)})"


def fit_boosted_trees(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    config: BoostingConfig,
) -> list[Tree]:
    """Fit trees whose predictions sum to the log-odds of the positive class."""
    n_features = features.shape[1]
    bin_indices = np.minimum(features, _MAX_FEATURE_VALUE) + (
        _MAX_FEATURE_VALUE + 1
    ) * np.arange(n_features)

    def grow_tree(rows: np.ndarray, grad_hess: np.ndarray, depth: int) -> Tree:
        node_sums = grad_hess[:, rows].sum(axis=1)
        if depth:
            low_sums = np.stack(
                [cumulative_histogram(rows, weights) for weights in grad_hess]
            )
            gains = (
                leaf_score(low_sums)
                + leaf_score(node_sums[:, None, None] - low_sums)
                - leaf_score(node_sums)
            )
            feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
            if gains[feature, threshold] > config.min_gain:
                is_low = features[rows, feature] <= threshold
                children = (
                    grow_tree(rows[mask], grad_hess, depth - 1)
                    for mask in (is_low, ~is_low)
                )
                return Tree(0.0, feature, threshold, *children)
        return Tree(float(config.rate * node_sums[0] / (node_sums[1] + config.l2)))

    def cumulative_histogram(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n_bins = n_features * (_MAX_FEATURE_VALUE + 1)
        histogram = np.bincount(
            bin_indices[rows].ravel(), weights[rows].repeat(n_features), n_bins
        )
        return histogram.reshape(n_features, -1)[:, :-1].cumsum(axis=1)

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    trees = []
    margins = np.zeros(len(features))
    counts = positives + negatives
    for _ in range(config.trees):
        probs = sigmoid(margins)
        grad_hess = np.stack([positives - counts * probs, counts * probs * (1 - probs)])
        trees.append(grow_tree(np.arange(len(features)), grad_hess, config.depth))
        margins += trees[-1].predict(features)
    return trees


def fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt 1999).

    A weak prior keeps them near 1 and 0 when examples are few or perfectly separable.
    """
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    counts = positives + negatives
    prior = coefs = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + ((coefs - prior) ** 2).sum() / 2
        )

    for _ in range(25):
        probs = sigmoid(inputs @ coefs)
        neg_gradient = inputs.T @ (positives - counts * probs) + prior - coefs
        hessian = (inputs.T * counts * probs * (1 - probs)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, neg_gradient)
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def find_min_cost_threshold(
    probs: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    false_negative_cost: float,
) -> float:
    """Return the probability threshold with the lowest misclassification cost on these examples.

    A false positive costs 1. Ties go to the threshold closest to the Bayes-optimal one.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.append(np.arange(1, 100) / 100, bayes_threshold)
    predicted_positive = probs >= thresholds[:, None]
    costs = predicted_positive @ negatives + false_negative_cost * (
        ~predicted_positive @ positives
    )
    return float(thresholds[np.lexsort((abs(thresholds - bayes_threshold), costs))[0]])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
