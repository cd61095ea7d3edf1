"""Gradient-boosted trees for binary classification, with probability calibration."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cabrank.llm.common.arrays import sigmoid

BINS = 32


class Tree(NamedTuple):
    """A complete binary tree. Node n has children 2n + 1 and, for values above its threshold, 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def values(self, feature_matrix: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(feature_matrix), np.int64)
        row_indices = np.arange(len(feature_matrix))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    feature_matrix[row_indices, self.features[nodes]]
                    > self.thresholds[nodes]
                )
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sum(tree.values(feature_matrix) for tree in self.trees)


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    *,
    count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2: float = 2.0
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing them level-wise from binned feature histograms."""
    bin_edges = [_compute_bin_edges(column) for column in feature_matrix.T]
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix.T, strict=True)
        ]
    )
    logits = np.zeros(len(feature_matrix))
    trees = []
    row_indices = np.arange(len(feature_matrix))
    for _ in range(count):
        probabilities = sigmoid(logits)
        gradient = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        nodes = np.zeros(len(feature_matrix), np.int64)
        features = []
        thresholds = []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, 1 << level, gradient, hessian, l2
            )
            features += split_features.tolist()
            thresholds += [
                bin_edges[column][bin_index]
                for column, bin_index in zip(split_features, split_bins, strict=True)
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_indices] > split_bins[nodes]
            )
        leaves = (
            learning_rate
            * np.bincount(nodes, gradient, 1 << depth)
            / (np.bincount(nodes, hessian, 1 << depth) + l2)
        )
        logits += leaves[nodes]
        trees.append(Tree(np.array(features), np.array(thresholds), leaves))
    return BoostedTrees(tuple(trees))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of `BINS` bins. The last bin and any unused bins have an infinite edge."""
    values = np.unique(column)
    if len(values) >= BINS:
        values = np.unique(
            np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
        )
    return np.pad(values, (0, BINS - len(values)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""
    histogram_indices = nodes * BINS + binned

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(column, values, num_nodes * BINS).reshape(num_nodes, BINS)
            for column in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = compute_left_sums(gradient)
    left_hess = compute_left_sums(hessian)
    gains = left_grad**2 / (left_hess + l2) + (
        left_grad[..., -1:] - left_grad
    ) ** 2 / (left_hess[..., -1:] - left_hess + l2)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), BINS)


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out logits and return the slope and intercept that map them to probabilities."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold that maximizes the F-beta score (beta = `recall_weight`), or the middle one if tied."""
    thresholds = np.arange(1, 20) / 20
    predictions = probabilities >= thresholds[:, None]
    scores = (predictions & labels).sum(axis=1) / np.maximum(
        recall_weight**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    best_thresholds = thresholds[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])
