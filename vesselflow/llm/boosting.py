"""Gradient-boosted trees with monotonic constraints, stored as flat numpy node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_BINS = 64
LEARNING_RATE = 0.25

# L2 regularisation on leaf values, in the same units as the hessian sum.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row; node ``i`` has children 2i+1 and 2i+2.

    A sample goes to the right child when its ``feature`` exceeds the ``threshold``. Nodes without a
    split have an infinite threshold, so every sample is traversed to the same depth.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorised over all rows and trees."""
        n_trees, n_splits = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return sigmoid(self.prior + self.leaf_value[trees, node - n_splits].sum(axis=1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 60,
    depth: int = 3,
) -> BoostedTrees:
    """Fit trees that minimise logistic loss, using Newton boosting over quantile bins.

    ``constraints`` makes the probability monotonic per feature: 1 for non-decreasing, -1 for non-increasing.
    """
    bin_edges = np.quantile(features, np.arange(1, N_BINS) / N_BINS, axis=0).T
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    positive_weight = weights @ labels
    prior = float(np.log((positive_weight + 1) / (weights.sum() - positive_weight + 1)))
    margin, trees = np.full(len(labels), prior), []
    for _ in range(n_trees):
        probs = sigmoid(margin)
        grad_hess = np.stack([probs - labels, probs * (1 - probs)]) * weights
        *tree, leaf_ids = _grow_tree(
            features, bins, grad_hess, np.array(constraints), depth
        )
        trees.append(tree)
        margin += tree[-1][leaf_ids]
    return BoostedTrees(*map(np.stack, zip(*trees)), prior)


def _grow_tree(
    features: np.ndarray,
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: np.ndarray,
    depth: int,
):
    """Grow one tree; return its split features, thresholds, leaf values and each training row's leaf index.

    A split on a constrained feature propagates the midpoint of its child values as a bound on both
    subtrees, so their leaf values cannot violate the monotonic constraint.
    """
    n_splits = 2**depth - 1
    feature = np.zeros(n_splits, np.intp)
    threshold = np.full(n_splits, np.inf)
    bounds = np.tile([-np.inf, np.inf], (2 * n_splits + 1, 1))
    node_ids = np.zeros(len(features), np.intp)
    for node in range(n_splits):
        rows = np.flatnonzero(node_ids == node)
        left = 2 * node + 1
        right = 2 * node + 2
        bounds[[left, right]], node_ids[rows] = bounds[node], left
        if split := _find_best_split(
            bins[:, rows], grad_hess[:, rows], constraints, bounds[node]
        ):
            feature[node], last_bin, midpoint = split
            values = features[rows, feature[node]]
            goes_right = bins[feature[node], rows] > last_bin
            threshold[node] = (values[~goes_right].max() + values[goes_right].min()) / 2
            node_ids[rows[goes_right]] = right
            if direction := constraints[feature[node]]:
                lower, upper = (left, right)[::direction]
                bounds[lower, 1] = bounds[upper, 0] = midpoint
    leaf_ids = node_ids - n_splits
    grad_sum, hess_sum = (
        np.bincount(leaf_ids, stat, n_splits + 1) for stat in grad_hess
    )
    values = np.clip(-grad_sum / (hess_sum + L2_PENALTY), *bounds[n_splits:].T)
    return feature, threshold, LEARNING_RATE * values, leaf_ids


def _find_best_split(
    bins: np.ndarray, grad_hess: np.ndarray, constraints: np.ndarray, bounds: np.ndarray
):
    """Return the best valid split as (feature, last left bin, mean child value), or None if there is no gain."""
    histograms = np.array(
        [[np.bincount(column, stat, N_BINS) for column in bins] for stat in grad_hess]
    )
    left = histograms.cumsum(axis=2)
    total = left[:, :, -1:]

    def evaluate_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray):
        value = np.clip(-grad_sum / (hess_sum + L2_PENALTY), *bounds)
        return value, grad_sum * value + (hess_sum + L2_PENALTY) * value**2 / 2

    (left_value, left_loss), (right_value, right_loss) = evaluate_leaf(
        *left
    ), evaluate_leaf(*total - left)
    gain = evaluate_leaf(*total)[1] - left_loss - right_loss
    is_valid = (
        (constraints[:, None] * (right_value - left_value) >= 0)
        & (0 < left[1])
        & (left[1] < total[1])
    )
    best = np.unravel_index(np.argmax(np.where(is_valid, gain, 0)), gain.shape)
    if is_valid[best] and gain[best] > 1e-9:
        return *best, (left_value[best] + right_value[best]) / 2
    return None
