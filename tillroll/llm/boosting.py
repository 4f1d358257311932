"""Gradient-boosted trees that are fitted on a small table and applied as one SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


class Split(NamedTuple):
    """A tree node that sends rows whose feature is at most `limit` to `low`. Each child is a split or a leaf value."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[Split | float]:
    """Fit trees by Newton boosting on the logistic loss. Features must be small non-negative integers."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Return each row's raw margin, the sum of all tree predictions."""
    return sum(_predict_tree(tree, features) for tree in trees)


def build_margin_sql(
    trees: Sequence[Split | float], feature_exprs: Sequence[str]
) -> str:
    """Build the SQL equivalent of `predict_margins`, given an expression for each feature."""

    def tree_to_sql(tree: Split | float) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"IF({feature_exprs[tree.feature]} <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    if len(trees) == 1:
        return tree_to_sql(trees[0])
    middle = len(trees) // 2
    return f"({build_margin_sql(trees[:middle], feature_exprs)} + {build_margin_sql(trees[middle:], feature_exprs)})"


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, returning the slope and intercept that map held-out margins to calibrated log odds."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + 0.1
    best_split = None
    for feature, values in enumerate(
        features.T if max_depth and len(residuals) else ()
    ):
        low_residual, low_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + _L2_PENALTY) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + _L2_PENALTY)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
    low_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (low_mask, ~low_mask)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )
