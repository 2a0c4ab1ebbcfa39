"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

N_BINS = 128
LEAF_PENALTY = 1.0
MIN_SPLIT_GAIN = 1e-3
FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row of each array.

    Node ``n`` sends a row to ``2n + 2`` if its value of ``features[n]`` exceeds ``thresholds[n]``, else to
    ``2n + 1``. A node that doesn't split has an infinite threshold. Leaf values are added to the ``base`` log odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Traversal is level by level, vectorised over rows and trees."""
        n_trees, n_internal = self.features.shape
        tree_offsets = np.arange(n_trees) * n_internal
        row_offsets = np.arange(len(matrix))[:, None] * matrix.shape[1]
        nodes = np.zeros((len(matrix), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            flat_indices = tree_offsets + nodes
            nodes = (
                2 * nodes
                + 1
                + (
                    matrix.take(row_offsets + self.features.take(flat_indices))
                    > self.thresholds.take(flat_indices)
                )
            )
        return _sigmoid(
            self.base + self.leaves[np.arange(n_trees), nodes - n_internal].sum(axis=1)
        )


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
    prior: float = 0.5,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton boosting, fitting each tree on a random subset of the features.

    ``prior`` is the prior probability of class 1 and has the weight of one training row.
    """
    positive_rate = (labels.sum() + prior) / (len(labels) + 1)
    n_trees = n_trees if len(labels) else 0
    model = BoostedTrees(
        base=float(np.log(positive_rate / (1 - positive_rate))),
        features=np.zeros((n_trees, 2**depth - 1), np.intp),
        thresholds=np.zeros((n_trees, 2**depth - 1)),
        leaves=np.zeros((n_trees, 2**depth)),
    )
    if not n_trees:
        return model
    edges = np.array([_compute_bin_edges(column) for column in matrix.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, matrix.T, strict=True)
        ]
    )
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), model.base)
    row_indices = np.arange(len(labels))
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(bins))[
            : max(2, round(FEATURE_FRACTION * len(bins)))
        ]
        nodes = np.zeros(len(labels), np.intp)
        for level in range(depth):
            best_indices, split_bins = _find_best_splits(
                bins[sampled_features], nodes, 2**level, residuals, hessians
            )
            features = sampled_features[best_indices]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice], model.thresholds[tree, level_slice] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (bins[features[nodes], row_indices] > split_bins[nodes])
        newton_steps = np.bincount(nodes, residuals, 2**depth) / (
            np.bincount(nodes, hessians, 2**depth) + LEAF_PENALTY
        )
        model.leaves[tree] = learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, placed midway between adjacent values and padded with infinity."""
    values = np.append(np.unique(column).astype(float), np.inf)
    quantiles = np.quantile(column, np.arange(N_BINS) / (N_BINS - 1), method="lower")
    indices = (
        np.arange(len(values) - 1)
        if len(values) <= N_BINS
        else np.unique(np.searchsorted(values, quantiles))
    )
    return np.pad(
        (values[indices] + values[indices + 1]) / 2,
        (0, N_BINS - len(indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and the highest bin sent left, or the last bin if no split gains enough."""
    histogram_indices = nodes * N_BINS + bins
    left_residual, left_hessian = (
        np.array(
            [
                np.bincount(indices, values, n_nodes * N_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, n_nodes, N_BINS)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_residual**2 / (
        left_hessian + LEAF_PENALTY
    ) + right_residual**2 / (right_hessian + LEAF_PENALTY)
    gains = (scores - scores[..., -1:]).transpose(1, 0, 2)
    features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(n_nodes), features]
    # Empty bins between the two sides tie on gain; split at the middle one to leave the widest margin.
    is_best = gains == gains.max(axis=1, keepdims=True)
    split_bins = (
        2 * is_best.cumsum(axis=1) >= is_best.sum(axis=1, keepdims=True)
    ).argmax(axis=1)
    return features, np.where(
        gains.max(axis=1) > MIN_SPLIT_GAIN, split_bins, N_BINS - 1
    )
