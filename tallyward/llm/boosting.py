"""Gradient-boosted trees with monotonic constraints, flattened into node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyward.session import register_module_by_value

BINS = 64

# L2 penalty on leaf values, and the minimum number of training rows per leaf.
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3

register_module_by_value(__name__)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as one array per node field. Leaves list themselves as children."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log odds. Traversal is by level, vectorized over rows and trees."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[node], axis=1)
            node = np.where(
                values <= self.threshold[node], self.left[node], self.right[node]
            )
        return self.value[node].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.margin(features))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _quantile_thresholds(column: np.ndarray) -> np.ndarray:
    """Return split thresholds at the midpoint between each quantile and the next distinct value."""
    values = np.unique(column)
    if len(values) < 2:
        return values[:0]
    quantiles = np.quantile(column, np.arange(BINS - 1) / (BINS - 1), method="lower")
    lower_idx = np.unique(
        np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
    )
    return (values[lower_idx] + values[lower_idx + 1]) / 2


def _find_best_split(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> tuple[int, int, float] | None:
    """Return the highest-gain split as (feature, last left bin, child value midpoint), or None."""
    n_features = bins.shape[1]
    flat_bins = (bins + BINS * np.arange(n_features)).ravel()
    histograms = [
        np.bincount(
            flat_bins, np.repeat(weights, n_features), n_features * BINS
        ).reshape(n_features, BINS)
        for weights in (gradient, hessian, np.ones(len(bins)))
    ]
    left_sums = np.cumsum(histograms, axis=2)
    totals = left_sums[:, :, -1:]

    def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-sums[0] / (sums[1] + _L2_PENALTY), *bounds)
        return value, sums[0] * value + (sums[1] + _L2_PENALTY) * value**2 / 2

    (left_value, left_loss), (right_value, right_loss) = evaluate_leaf(
        left_sums
    ), evaluate_leaf(totals - left_sums)
    is_valid = np.minimum(left_sums[2], (totals - left_sums)[2]) >= _MIN_LEAF_ROWS
    is_valid &= constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(is_valid, evaluate_leaf(totals)[1] - left_loss - right_loss, 0)
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-6
        else None
    )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 50,
    max_depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit log odds to binary labels using histogram-based Newton boosting.

    A constraint of 1 or -1 makes the prediction non-decreasing or non-increasing in that feature.
    A split on such a feature must order its child values accordingly, and their midpoint bounds
    all leaves in each subtree. With no training rows, the model predicts a probability of 0.5.
    """
    constraints = np.asarray(constraints)
    thresholds = [_quantile_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
    )
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margin = np.full(len(labels), prior)
    nodes, roots = [(0, 0.0, 0, 0, prior)], [0]

    def grow_tree(
        rows: np.ndarray, remaining_depth: int, lower: float, upper: float
    ) -> int:
        prob = _logistic(margin[rows])
        gradient = prob - labels[rows]
        hessian = prob * (1 - prob)
        split = remaining_depth and _find_best_split(
            bins[rows], gradient, hessian, constraints, (lower, upper)
        )
        if split:
            feature, split_bin, midpoint = split
            child_bounds = {
                0: [(lower, upper)] * 2,
                1: [(lower, midpoint), (midpoint, upper)],
            }
            child_bounds[-1] = child_bounds[1][::-1]
            left_mask = bins[rows, feature] <= split_bin
            branches = zip((left_mask, ~left_mask), child_bounds[constraints[feature]])
            children = [
                grow_tree(rows[mask], remaining_depth - 1, *bounds)
                for mask, bounds in branches
            ]
            nodes.append((feature, thresholds[feature][split_bin], *children, 0.0))
        else:
            value = learning_rate * np.clip(
                -gradient.sum() / (hessian.sum() + _L2_PENALTY), lower, upper
            )
            margin[rows] += value
            nodes.append((0, 0.0, len(nodes), len(nodes), value))
        return len(nodes) - 1

    for _ in range(n_trees):
        roots.append(grow_tree(np.arange(len(labels)), max_depth, -np.inf, np.inf))
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), max_depth)
