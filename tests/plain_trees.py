"""Brute-force reference implementations of regression trees (all thresholds) and Shapley values (all subsets)."""

from itertools import combinations
from math import comb

import numpy as np


def find_best_split(rows, targets):
    """Return the best (gain, feature, threshold) split of a feature matrix, or None if all features are constant."""
    centred, candidates = targets - targets.mean(), []
    for feature, column in enumerate(rows.T):
        order = np.argsort(column)
        values = column[order]
        sums = np.cumsum(centred[order])
        n_left = np.flatnonzero(np.diff(values) > 1e-7) + 1
        gains = sums[n_left - 1] ** 2 / n_left + (sums[-1] - sums[n_left - 1]) ** 2 / (
            len(rows) - n_left
        )
        candidates += zip(
            gains.tolist(),
            [feature] * len(gains),
            ((values[n_left - 1] + values[n_left]) / 2).tolist(),
        )
    best_gain = max(candidates, default=[0])[0]
    return next(
        (split for split in candidates if split[0] >= best_gain * (1 - 1e-9)), None
    )


def fit_tree(rows, targets, max_depth=np.inf, min_gain=-1.0, node_id=1):
    """Fit a tree and return (feature, threshold, row count, mean) by node ID. Node k has children 2k and 2k+1."""
    split = find_best_split(rows, targets) if max_depth and np.ptp(targets) else None
    if not split or split[0] <= min_gain:
        return {node_id: (None, None, len(rows), targets.mean())}
    _, feature, threshold = split
    nodes = {node_id: (feature, threshold, len(rows), targets.mean())}
    is_right = rows[:, feature] > threshold + 1e-9
    for side in (0, 1):
        nodes |= fit_tree(
            rows[is_right == side],
            targets[is_right == side],
            max_depth - 1,
            min_gain,
            2 * node_id + side,
        )
    return nodes


def compute_expected_output(nodes, row, known_features, node_id=1):
    """Return the tree's output for a row, averaging branches by row count at splits outside ``known_features``."""
    feature, threshold, n_rows, value = nodes[node_id]
    if feature is None:
        return value
    if feature in known_features:
        return compute_expected_output(
            nodes,
            row,
            known_features,
            2 * node_id + int(row[feature] > threshold + 1e-9),
        )
    return (
        sum(
            nodes[child][2] * compute_expected_output(nodes, row, known_features, child)
            for child in (2 * node_id, 2 * node_id + 1)
        )
        / n_rows
    )


def predict(nodes, rows):
    return np.array(
        [compute_expected_output(nodes, row, range(len(row))) for row in rows]
    )


def fit_boosted_trees(rows, labels, n_stages, max_depth=3, learning_rate=0.1):
    residuals, trees = labels - labels.mean(), []
    for _ in range(n_stages):
        trees.append(fit_tree(rows, residuals, max_depth, 1e-12))
        residuals = residuals - learning_rate * predict(trees[-1], rows)
    return trees


def shapley_values(nodes, row):
    split_features = {node[0] for node in nodes.values()} - {None}
    values = np.zeros(len(row))
    for feature in split_features:
        for size in range(len(split_features)):
            for subset in combinations(split_features - {feature}, size):
                contribution = compute_expected_output(
                    nodes, row, {feature, *subset}
                ) - compute_expected_output(nodes, row, subset)
                values[feature] += (
                    contribution
                    / len(split_features)
                    / comb(len(split_features) - 1, size)
                )
    return values
