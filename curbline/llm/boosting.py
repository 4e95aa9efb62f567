"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        subsample: float = 0.3,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, subsampling rows for each tree."""
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros((trees, 2**depth), np.int64), *np.zeros((2, trees, 2**depth), "f4")
        )
        if not len(labels):
            return model
        edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)], np.uint8
        )
        margins = np.zeros(len(labels))
        for tree in range(trees):
            rows = np.flatnonzero(rng.random(len(labels)) < subsample)
            probs = (1 + np.tanh(margins[rows] / 2)) / 2
            neg_gradients = labels[rows] - probs
            hessians = probs * (1 - probs)
            columns, split_bins, leaf_values = _grow(
                bins[:, rows], neg_gradients, hessians, depth
            )
            model.columns[tree], model.thresholds[tree] = (
                columns,
                edges[columns, split_bins],
            )
            model.leaves[tree] = learning_rate * leaf_values
            margins += model._tree_margins(tree, features)
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return sum(
            self._tree_margins(tree, features) for tree in range(len(self.leaves))
        )

    def _tree_margins(self, tree: int, features: np.ndarray) -> np.ndarray:
        columns = self.columns[tree]
        thresholds = self.thresholds[tree]
        leaves = self.leaves[tree]
        flat = features.ravel()
        row_starts = features.shape[1] * np.arange(len(features))
        nodes = np.ones(len(features), np.int64)
        for _ in range(len(leaves).bit_length() - 1):
            nodes += nodes + (
                flat.take(row_starts + columns.take(nodes)) > thresholds.take(nodes)
            )
        return leaves.take(nodes - len(leaves))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile-based upper bin edges.

    The first edge is the minimum value, so even sparse binary features can be split on.
    """
    quantiles = np.quantile(values, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
    return np.append(quantiles, np.inf)


def _grow(
    bins: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split columns, split bins and leaf values.

    Rows at or below a node's split bin go to the left child.
    """
    columns, split_bins = np.zeros((2, 2**depth), np.int64)
    nodes, rows = np.zeros(len(neg_gradients), np.int64), np.arange(len(neg_gradients))
    for level in range(depth):
        width = 2**level
        hist_indices = bins + _BINS * nodes
        left_grad, left_hess = (
            np.array(
                [np.bincount(column, weights, width * _BINS) for column in hist_indices]
            )
            .reshape(len(bins), width, _BINS)
            .cumsum(axis=2)
            for weights in (neg_gradients, hessians)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + _RIDGE) + right_grad**2 / (
            right_hess + _RIDGE
        )
        best_column, best_bin = np.divmod(
            gains.swapaxes(0, 1).reshape(width, -1).argmax(axis=1), _BINS
        )
        columns[width : 2 * width], split_bins[width : 2 * width] = (
            best_column,
            best_bin,
        )
        nodes = 2 * nodes + (bins[best_column[nodes], rows] > best_bin[nodes])
    leaf_grad, leaf_hess = (
        np.bincount(nodes, weights, 2**depth) for weights in (neg_gradients, hessians)
    )
    return columns, split_bins, leaf_grad / (leaf_hess + _RIDGE)
