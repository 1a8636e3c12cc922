"""Gradient-boosted trees (Friedman, 2001) over small non-negative integer features, compiled to a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallymill.llm.learning import sigmoid

_SHRINKAGE = 0.3
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: int
    low: "Tree"
    high: "Tree"


Tree = Split | float


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> list[Tree]:
    """Fit trees whose outputs sum to the log odds of the label. Each tree is a Newton step on the log loss."""
    ensemble, logits = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(logits)
        ensemble.append(
            _grow_tree(features, labels - probs, probs * (1 - probs), depth)
        )
        logits += _predict_tree(ensemble[-1], features)
    return ensemble


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of the tree outputs) for each row."""
    return sum(_predict_tree(tree, features) for tree in trees)


def build_margin_sql(trees: Sequence[Tree], features: Sequence[str]) -> str:
    """Build a SQL expression for the raw margin, given a SQL expression for each feature."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features[tree.feature]} <= {tree.threshold}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return " + ".join(map(tree_to_sql, trees))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain, best_split = _MIN_SPLIT_GAIN, None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        low_residuals = np.bincount(values, residuals).cumsum()
        low_hessians = np.bincount(values, hessians).cumsum()
        gains = (
            low_residuals**2 / (low_hessians + _L2_PENALTY)
            + (residual_sum - low_residuals) ** 2
            / (hessian_sum - low_hessians + _L2_PENALTY)
            - residual_sum**2 / (hessian_sum + _L2_PENALTY)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(_SHRINKAGE * residual_sum / (hessian_sum + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, low, high)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
