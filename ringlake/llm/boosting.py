"""Gradient-boosted decision trees for binary classification, small enough to ship with a task.

Trees are grown level-wise from histograms of binned features, using the second-order gain of the
logistic loss. Each round downsamples well-fitted rows (influence trimming, Friedman 2001).
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
_TRIM_THRESHOLD = 0.02
_TRIM_DOWNSAMPLE_FACTOR = 16


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. The root is 1; node `n` has children `2n`, `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        rounds: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble to a feature matrix. Training is deterministic."""
        rng = np.random.default_rng(0)
        num_leaves = 2**depth
        edges = np.quantile(
            rows, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
        ).T
        bins = np.stack(
            [np.searchsorted(*feature) for feature in zip(edges, rows.T)], axis=1
        )
        trees = cls(
            np.zeros((rounds, num_leaves), np.int64),
            *np.zeros((2, rounds, num_leaves), np.float32)
        )
        margins = np.zeros(len(rows))
        for tree_idx, (features, thresholds, leaves) in enumerate(zip(*trees)):
            probs = 1 / (1 + np.exp(-margins))
            well_fitted = np.abs(labels - probs) < _TRIM_THRESHOLD
            sampled = ~well_fitted | (
                rng.integers(_TRIM_DOWNSAMPLE_FACTOR, size=len(rows)) == 0
            )
            grad_hess = np.array([labels - probs, probs * (1 - probs)])[:, sampled]
            grad_hess *= np.where(well_fitted[sampled], _TRIM_DOWNSAMPLE_FACTOR, 1)
            features[:], split_bins, leaf_values = _grow_tree(
                bins[sampled], grad_hess, depth
            )
            thresholds[:], leaves[:] = (
                edges[features, split_bins],
                learning_rate * leaf_values,
            )
            margins += cls(
                *(array[tree_idx : tree_idx + 1] for array in trees)
            ).log_odds(rows)
        return trees

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        num_leaves = self.leaves.shape[1]
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*self):
            node = np.ones(len(rows), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            margins += leaves[node - num_leaves]
        return margins


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit a tree to gradients and Hessians. Return split features, last left bins, leaf values."""
    num_rows, num_features = bins.shape
    features, split_bins = np.zeros((2, 2**depth), np.int64)
    flat_bins, node = bins + np.arange(num_features) * _NUM_BINS, np.ones(
        num_rows, np.int64
    )
    for level_size in 2 ** np.arange(depth):
        hist_indices = (
            flat_bins + (node - level_size)[:, None] * num_features * _NUM_BINS
        ).ravel()
        hist_size = level_size * num_features * _NUM_BINS
        hists = [
            np.bincount(hist_indices, w.repeat(num_features), hist_size)
            for w in grad_hess
        ]
        left = np.reshape(hists, (2, level_size, num_features, _NUM_BINS)).cumsum(
            axis=3
        )
        right = left[..., -1:] - left
        gains = sum(
            grad**2 / (hess + _L2_REGULARIZATION) for grad, hess in (left, right)
        )
        best = gains.reshape(level_size, -1).argmax(axis=1)
        (
            features[level_size : 2 * level_size],
            split_bins[level_size : 2 * level_size],
        ) = np.divmod(best, _NUM_BINS)
        node = 2 * node + (bins[np.arange(num_rows), features[node]] > split_bins[node])
    grad, hess = (np.bincount(node - 2**depth, w, 2**depth) for w in grad_hess)
    return features, split_bins, grad / (hess + _L2_REGULARIZATION)
