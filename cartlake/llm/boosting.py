"""Gradient-boosted trees that are trained on a bounded sample and evaluated as a Spark SQL expression.

Spark ML's boosted trees score one row at a time. These can score the elements of an array in place, so
candidates do not need to be exploded and regrouped.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, lit

from cartlake.operators.constants import to_array_literal

_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree. Node i has left child 2i + 1 and right child 2i + 2 (values above its threshold)."""

    features: list[int]
    thresholds: list[float]
    leaves: list[float]


class BoostedTrees(NamedTuple):
    """A tree ensemble. The log-odds of the positive class are ``slope * sum(leaf values) + intercept``."""

    trees: list[Tree]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        features[rows, np.take(tree.features, node)]
                        > np.take(tree.thresholds, node)
                    )
                )
            total += np.take(tree.leaves, node - len(tree.features))
        return total

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the equivalent of ``predict`` as a column expression over an array of doubles."""

        def score_tree(tree: Column) -> Column:
            def descend(node: Column, level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (
                        features[tree["features"][node]] > tree["thresholds"][node]
                    ).cast("int")
                )

            leaf_node = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return tree["leaves"][leaf_node - (2**self.depth - 1)]

        schema = "features array<int>, thresholds array<double>, leaves array<double>"
        trees = to_array_literal((tree._asdict() for tree in self.trees), schema)
        margin = aggregate(trees, lit(0.0), lambda acc, tree: acc + score_tree(tree))
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling, fitted by Newton's method. Pass held-out rows."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
                2
            )
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return self._replace(slope=float(weights[0]), intercept=float(weights[1]))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss (Chen and Guestrin, 2016), with exact greedy split finding."""
    binned_features = [np.unique(column, return_inverse=True) for column in features.T]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node, split_features, thresholds = np.zeros(len(labels), int), [], []
        for level in range(depth):
            splits = [
                _find_best_splits(node, 2**level, *column, residuals, hessians)
                for column in binned_features
            ]
            gains, candidate_thresholds = map(np.array, zip(*splits))
            best_feature = gains.argmax(axis=0)
            best_threshold = candidate_thresholds[best_feature, np.arange(2**level)]
            node = 2 * node + (
                features[np.arange(len(labels)), best_feature[node]]
                > best_threshold[node]
            )
            split_features += best_feature.tolist()
            thresholds += best_threshold.tolist()
        residual_sum, hessian_sum = (
            np.bincount(node, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaves = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += leaves[node]
        trees.append(Tree(split_features, thresholds, leaves.tolist()))
    return BoostedTrees(trees, depth)


def _find_best_splits(
    node: np.ndarray,
    n_nodes: int,
    values: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's best split gain and threshold for each node in a tree level."""
    cum_resid, cum_hess = (
        np.bincount(node * len(values) + bins, weights, n_nodes * len(values))
        .reshape(n_nodes, -1)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + _L2_PENALTY) + (
        cum_resid[:, -1:] - cum_resid
    ) ** 2 / (cum_hess[:, -1:] - cum_hess + _L2_PENALTY)
    return gains.max(axis=1), values[gains.argmax(axis=1)]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
