"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 150
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    leaf_penalty: float = 1.0
    feature_share: float = 0.4


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right when its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1. Traversal is vectorised over samples and trees per level."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.base
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig, seed: int
) -> FlatTrees:
    """Fit trees by Newton boosting on the logistic loss. If either class is missing, the model always predicts 0.5."""
    shape = (config.trees, 2**config.depth - 1)
    features = np.zeros(shape, np.intp)
    thresholds = np.full(shape, np.inf)
    leaves = np.zeros((shape[0], shape[1] + 1))
    if len(np.unique(labels)) < 2:
        return FlatTrees(0.0, features, thresholds, leaves)

    edges = np.array([_compute_bin_edges(values, config.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T, strict=True)
        ]
    )
    base_logit = float(np.log(labels.mean() / (1 - labels.mean())))
    logits = np.full(len(labels), base_logit)
    rng = np.random.default_rng(seed)
    for tree in range(config.trees):
        probabilities = sigmoid(logits)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(config.feature_share * len(edges)))
        ]
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in (2**level for level in range(config.depth)):
            split_features, split_bins = _find_best_splits(
                binned[sampled_features], nodes, num_nodes, gradients, hessians, config
            )
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = sampled_features[
                split_features
            ]
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                sampled_features[split_features], split_bins
            ]
            nodes = 2 * nodes + (
                binned[sampled_features[split_features][nodes], np.arange(len(nodes))]
                > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, leaves.shape[1])
            for values in (gradients, hessians)
        )
        leaves[tree] = (
            config.learning_rate * grad_sum / (hess_sum + config.leaf_penalty)
        )
        logits += leaves[tree, nodes]
    return FlatTrees(base_logit, features, thresholds, leaves)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper bin edges, each midway between two observed values, padded with infinity.

    Half are based on quantiles and half are evenly spaced over the value range, so a gap between two clusters gets an
    edge even if few samples lie beyond it.
    """
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, (num_bins - 1) // 2, endpoint=False)
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            distinct[0] + fractions * (distinct[-1] - distinct[0]),
        ]
    )
    upper_indices = np.unique(np.searchsorted(distinct, candidates, "right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return np.concatenate(
        [
            (distinct[upper_indices - 1] + distinct[upper_indices]) / 2,
            np.full(num_bins - len(upper_indices), np.inf),
        ]
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    num_bins = config.bins
    histogram_indices = nodes * num_bins + binned

    def compute_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * num_bins)
                for indices in histogram_indices
            ]
        )
        return histograms.reshape(-1, num_nodes, num_bins).swapaxes(0, 1).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.leaf_penalty)

    left_grad = compute_cumulative_histograms(gradients)
    left_hess = compute_cumulative_histograms(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        score_leaf(left_grad, left_hess)
        + score_leaf(total_grad - left_grad, total_hess - left_hess)
        - score_leaf(total_grad, total_hess)
    )
    split_features, split_bins = np.divmod(
        gains.reshape(num_nodes, -1).argmax(axis=1), num_bins
    )
    return split_features, np.where(
        gains.max(axis=(1, 2)) > 1e-9, split_bins, num_bins - 1
    )
