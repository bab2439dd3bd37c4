"""Histogram-based gradient-boosted trees, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 256
_L2 = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold. Nodes that do not split
    have an infinite threshold, so every sample traverses the same number of levels.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, traversing all trees level by level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.15,
    min_samples_leaf: int = 3,
) -> Forest:
    """Fit trees to 0/1 labels using logistic loss. With no training rows, every score is 0.5."""
    n_splits = 2**depth - 1
    forest = Forest(
        features=np.zeros((n_trees, n_splits), np.intp),
        thresholds=np.full((n_trees, n_splits), np.inf),
        leaves=np.zeros((n_trees, n_splits + 1)),
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(rows):
        return forest

    bin_edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    margins = np.full(len(rows), forest.base)
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(rows), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            histograms = [
                _build_cumulative_histograms(binned, nodes, n_nodes, w)
                for w in (gradients, hessians, None)
            ]
            features, bins = _find_best_splits(*histograms, min_samples_leaf)
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, w, n_splits + 1) for w in (gradients, hessians)
        )
        forest.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2)
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at the midpoints between quantiles. The last edge is infinite."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
    )
    edges = (quantiles[1:] + quantiles[:-1]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _build_cumulative_histograms(
    binned: np.ndarray, nodes: np.ndarray, n_nodes: int, weights: np.ndarray | None
) -> np.ndarray:
    """Return cumulative sums of the weights over bins, indexed by node, feature and bin."""
    node_offsets = nodes * _BINS
    histograms = [
        np.bincount(node_offsets + bins, weights, n_nodes * _BINS) for bins in binned
    ]
    return np.stack(
        [hist.reshape(n_nodes, _BINS) for hist in histograms], axis=1
    ).cumsum(axis=2)


def _find_best_splits(
    gradients: np.ndarray,
    hessians: np.ndarray,
    counts: np.ndarray,
    min_samples_leaf: int,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + _L2)

    grad_sum = gradients[..., -1:]
    hess_sum = hessians[..., -1:]
    total_count = counts[..., -1:]
    gains = score_leaf(gradients, hessians) + score_leaf(
        grad_sum - gradients, hess_sum - hessians
    )
    gains -= score_leaf(grad_sum, hess_sum)
    gains[np.minimum(counts, total_count - counts) < min_samples_leaf] = 0
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, bins, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
