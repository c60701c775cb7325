"""Gradient-boosted oblivious trees for binary classification. All nodes on a tree level share the same split."""

from dataclasses import dataclass

import numpy as np

_DEPTH = 6
_BINS = 16
_EXAMPLES_PER_TREE = 6_000
_LEAF_L2_PENALTY = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Each tree has a split feature and threshold per level, and a log-odds value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each example in a matrix of shape (n_features, n_examples)."""
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum(
            leaves[_leaf_indices(feature_matrix, features, thresholds)]
            for features, thresholds, leaves in trees
        )

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 200,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble by histogram-based Newton boosting of the logistic loss.

        Each tree selects its splits from a random half of the features, using examples sampled in proportion
        to their absolute residuals. Its leaf values are then fitted on all examples.
        """
        bin_edges = np.quantile(
            feature_matrix, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [
                edges.searchsorted(values)
                for edges, values in zip(bin_edges, feature_matrix)
            ],
            np.uint8,
        )
        margins = np.zeros(len(labels))
        rng = np.random.default_rng(0)
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probs, probs * (1 - probs)
            sample_probs = np.minimum(
                1, np.abs(residuals) * _EXAMPLES_PER_TREE / np.abs(residuals).sum()
            )
            sample_ids = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            feature_ids = rng.permutation(len(feature_matrix))[
                : len(feature_matrix) // 2 + 1
            ]
            weighted_stats = (
                values[sample_ids] / sample_probs[sample_ids]
                for values in (residuals, hessians)
            )
            split_features, split_bins = _find_best_splits(
                bins[np.ix_(feature_ids, sample_ids)], *weighted_stats
            )
            features = feature_ids[split_features]
            thresholds = bin_edges[feature_ids[split_features], split_bins]
            leaf_ids = _leaf_indices(feature_matrix, features, thresholds)
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**_DEPTH)
                for values in (residuals, hessians)
            )
            trees.append(
                (
                    features,
                    thresholds,
                    learning_rate * residual_sums / (hessian_sums + _LEAF_L2_PENALTY),
                )
            )
            margins += trees[-1][2][leaf_ids]
        return cls(*map(np.array, zip(*trees)))


def _leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
    return leaf_ids


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Greedily select the feature and bin edge with the highest gain at each tree level."""
    leaf_ids, splits = np.zeros(len(residuals), int), []
    for level in range(_DEPTH):
        gains = [
            _split_gains(leaf_ids * _BINS + feature_bins, 2**level, residuals, hessians)
            for feature_bins in bins
        ]
        best_feature, best_bin = divmod(np.argmax(gains), _BINS - 1)
        splits.append((best_feature, best_bin))
        leaf_ids = 2 * leaf_ids + (bins[best_feature] > best_bin)
    return np.transpose(splits)


def _split_gains(
    histogram_indices: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the split gain at each bin edge of a feature, summed over all current leaves."""
    residual_sums, hessian_sums = (
        np.bincount(histogram_indices, values, n_leaves * _BINS)
        .reshape(n_leaves, _BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY)
    right_gain = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + _LEAF_L2_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
