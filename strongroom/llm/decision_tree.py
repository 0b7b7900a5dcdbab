"""A binary decision tree (CART with Gini impurity) for tables of a few hundred labelled rows.

The tree is small enough to serialise with each task, so rows are classified on the executors.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A node that routes rows with `feature` at most `threshold` to `low`, and others to `high`."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree to one row of features per label. Leaves with tied labels predict true."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    candidate_splits = [
        (_impurity(labels[low]) + _impurity(labels[~low]), feature, float(threshold))
        for feature, values in enumerate(features.T)
        for threshold in _midpoints(values)
        if min_leaf <= (low := values <= threshold).sum() <= len(labels) - min_leaf
    ]
    if not candidate_splits:
        return majority
    _, feature, threshold = min(candidate_splits)
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the label of each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, classify(tree.low, features), classify(tree.high, features))


def _midpoints(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return (distinct[:-1] + distinct[1:]) / 2


def _impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean())
