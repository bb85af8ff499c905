"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size, learning rate and regularisation."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    leaf_penalty: float = 1.0
    least_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row. A node that does not split has an infinite threshold."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is level by level, vectorised across samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-child bin for each node in a level (the final bin if gain is too low)."""
    histogram_indices = binned + nodes * config.bins

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(column, weights, num_nodes * config.bins).reshape(num_nodes, -1)
            for column in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + config.leaf_penalty)

    left_sums = np.stack(
        [build_cumulative_histograms(residuals), build_cumulative_histograms(hessians)]
    )
    parent_sums = left_sums[..., -1:]
    gains = (
        score_leaf(*left_sums)
        + score_leaf(*(parent_sums - left_sums))
        - score_leaf(*parent_sums)
    ).reshape(num_nodes, -1) / 2
    features, bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(
        gains.max(axis=1) > config.least_gain, bins, config.bins - 1
    )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting over quantile bins. With no samples, the model predicts 0.5."""
    bin_edges = np.full((samples.shape[1], config.bins), np.inf)
    if len(samples):
        bin_edges[:, :-1] = np.quantile(
            samples, np.arange(1, config.bins) / config.bins, axis=0
        ).T
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(samples), prior)
    sample_indices = np.arange(len(samples))
    num_leaves = 2**config.depth
    model = BoostedTrees(
        prior,
        np.zeros((config.trees, num_leaves - 1), np.int64),
        np.zeros((config.trees, num_leaves - 1)),
        np.zeros((config.trees, num_leaves)),
    )
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(config.depth):
            features, bins = _find_best_splits(
                binned, nodes, num_nodes, residuals, hessians, config
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                features,
                bin_edges[features, bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, num_leaves) for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            config.learning_rate * residual_sums / (hessian_sums + config.leaf_penalty)
        )
        margins += model.leaves[tree, nodes]
    return model
