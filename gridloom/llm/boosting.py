"""Histogram gradient-boosted trees for binary classification (Friedman 2001; Chen and Guestrin 2016)."""

from dataclasses import dataclass

import numpy as np

from gridloom.llm.training import Sample, sigmoid

BINS = 64

# Added to the Hessian sum of every leaf, which shrinks leaves with little support towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, one per array row, with nodes in zero-based heap order.

    A row goes right at an internal node if its value of ``features`` exceeds ``thresholds``. A node
    that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``values``. Traversal is vectorized over rows and trees."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    values: np.ndarray, sample: Sample, n_trees: int, depth: int, learning_rate: float
) -> BoostedTrees:
    """Fit trees level by level to the Newton steps of the log loss. ``values`` has one row per row of ``sample``."""
    n_internal = 2**depth - 1
    features = np.zeros((n_trees, n_internal), np.intp)
    thresholds = np.full((n_trees, n_internal), np.inf)
    model = BoostedTrees(
        features, thresholds, np.zeros((n_trees, n_internal + 1)), sample.prior()
    )
    if not len(values):
        return model

    edges = np.array([_bin_edges(column) for column in values.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, values.T)])
    rows = np.arange(len(values))
    log_odds = np.full(len(values), model.bias)
    for tree in range(n_trees):
        derivatives = sample.derivatives(log_odds)
        node_indices = np.zeros(len(values), np.intp)
        for n_nodes in (2**level for level in range(depth)):
            split_features, split_bins = _best_splits(
                bins, node_indices, n_nodes, *derivatives
            )
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_features, split_bins
            ]
            node_indices = 2 * node_indices + (
                bins[split_features[node_indices], rows] > split_bins[node_indices]
            )
        grad_sums, hess_sums = (
            np.bincount(node_indices, derivative, n_internal + 1)
            for derivative in derivatives
        )
        model.leaves[tree] = -learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
        log_odds += model.leaves[tree, node_indices]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, BINS + 1) / BINS, method="lower")
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _best_splits(
    bins: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(node_indices * BINS + feature, weights, n_nodes * BINS).reshape(
                n_nodes, BINS
            )
            for feature in bins
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    left_grad = cumulative_histogram(gradients)
    left_hess = cumulative_histogram(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    score = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    gain = (score - score[..., -1:]).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-6, gain.argmax(axis=1), BINS - 1), BINS
    )
