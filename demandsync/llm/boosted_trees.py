"""Gradient-boosted trees with logistic loss, small enough to serialize in a task closure.

The trees are oblivious: all nodes at a level share the same split, so evaluating a tree takes a few
vectorized feature comparisons and one table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 24
_L2_PENALTY = 2.0
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's split feature and threshold per level, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class. `values` has one row per feature."""
        total = np.zeros(values.shape[1])
        for features, cuts, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            leaf = np.zeros(len(total), np.uint16)
            for feature, threshold in zip(features, cuts, strict=True):
                leaf = 2 * leaf + (values[feature] > threshold)
            total += leaves[leaf]
        return total


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.35,
    seed: int = 0,
) -> BoostedTrees:
    """Fit with histogram-based Newton boosting, sampling a random feature subset for each split."""
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, _BINS, endpoint=False)
    cuts = [np.unique(np.quantile(row, quantiles, method="lower")) for row in values]
    bins = [np.searchsorted(cut, row) for cut, row in zip(cuts, values, strict=True)]
    trees = BoostedTrees(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth), values.dtype),
        np.zeros((n_trees, 2**depth)),
    )
    log_odds = np.zeros(len(labels))
    for tree in range(n_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        neg_grad, hessian = labels - probability, probability * (1 - probability)
        # Skip well-fitted rows, which contribute almost nothing to the histograms.
        active_rows = np.flatnonzero(np.abs(neg_grad) > 2e-3)
        derivatives = neg_grad[active_rows], hessian[active_rows]
        leaf = np.zeros(len(labels), np.int64)
        for level in range(depth):
            candidates = rng.permutation(len(values))[
                : max(1, int(_FEATURE_FRACTION * len(values)))
            ]
            offsets = leaf[active_rows] * (_BINS + 1)
            _, cut, feature = max(
                (
                    *_find_best_split(
                        offsets + bins[i][active_rows],
                        level,
                        len(cuts[i]),
                        *derivatives,
                    ),
                    i,
                )
                for i in candidates
            )
            trees.features[tree, level], trees.thresholds[tree, level] = (
                feature,
                cuts[feature][cut],
            )
            leaf = 2 * leaf + (bins[feature] > cut)
        grad_sum, hess_sum = (
            np.bincount(leaf, deriv, 2**depth) for deriv in (neg_grad, hessian)
        )
        trees.leaves[tree] = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        log_odds += trees.leaves[tree, leaf]
    return trees


def _find_best_split(
    leaf_bins: np.ndarray,
    level: int,
    n_cuts: int,
    neg_grad: np.ndarray,
    hessian: np.ndarray,
) -> tuple[float, int]:
    """Return the best gain over all leaves and its cut index. `leaf_bins` flattens (leaf, bin)."""
    grad_sum, hess_sum = (
        np.bincount(leaf_bins, deriv, (_BINS + 1) << level)
        .reshape(-1, _BINS + 1)
        .cumsum(axis=1)
        for deriv in (neg_grad, hessian)
    )
    left_gain = grad_sum**2 / (hess_sum + _L2_PENALTY)
    right_gain = (grad_sum[:, -1:] - grad_sum) ** 2 / (
        hess_sum[:, -1:] - hess_sum + _L2_PENALTY
    )
    gains = (left_gain + right_gain).sum(axis=0)[:n_cuts]
    return gains.max(), gains.argmax()
