"""A regression tree stored as flat arrays, and the split rules shared by all tree builders."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Two values must differ by more than this for a threshold to be placed between them.
MIN_SPLIT_GAP = 1e-7

# Gains within this relative tolerance of the best gain are treated as ties.
TIE_TOLERANCE = 1e-9

# Gains at or below this value are treated as rounding noise.
MIN_GAIN = 1e-12

# Values up to this far above a threshold still go left, so floating-point error cannot change the branch taken.
TOLERANCE = 1e-9

LEAF = -1

# The top nodes hold so many rows that comparing whole columns is faster than gathering each row's value.
TOP_NODES = 7


class Node(NamedTuple):
    """A node's training row count, including duplicates, and mean target value."""

    n_rows: int
    value: float


class Split(NamedTuple):
    """The best split of a node, which reduces the node's sum of squared errors (``error``) by ``gain``."""

    feature: int
    threshold: float
    gain: float
    error: float
    left: Node
    right: Node


class Tree(NamedTuple):
    """Parallel arrays with one entry per node, root first. A node's right child is at index ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    n_rows: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(
        cls, n_rows: np.typing.ArrayLike, values: np.typing.ArrayLike
    ) -> "Tree":
        """Create unsplit leaf nodes. A single leaf is a valid tree."""
        leaf_markers = np.full(len(values), LEAF, np.int32)
        return cls(
            leaf_markers,
            np.zeros(len(values)),
            leaf_markers.copy(),
            np.asarray(n_rows, np.int64),
            np.asarray(values),
        )

    def node(self, index: int) -> Node:
        """Return the row count and value of the node at ``index``."""
        return Node(int(self.n_rows[index]), float(self.value[index]))

    def with_splits(self, splits: Mapping[int, Split]) -> "Tree":
        """Return the tree with the given leaves split and their children appended in order."""
        children = [
            child for split in splits.values() for child in (split.left, split.right)
        ]
        if not children:
            return self
        new_tree = Tree(
            *map(np.concatenate, zip(self, Tree.of_leaves(*zip(*children))))
        )
        for i, (index, split) in enumerate(splits.items()):
            new_tree.feature[index], new_tree.threshold[index] = (
                split.feature,
                split.threshold,
            )
            new_tree.left[index] = len(self.left) + 2 * i
        return new_tree

    def leaves_of(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given one array of values per feature."""
        is_internal = self.feature != LEAF
        index_type = np.min_scalar_type(self.left[:TOP_NODES].max() + 1).type
        nodes = np.zeros(columns.shape[1], index_type)
        for index in np.flatnonzero(is_internal[:TOP_NODES]).tolist():
            goes_right = (
                columns[self.feature[index]] > self.threshold[index] + TOLERANCE
            ).view(np.uint8)
            nodes += (nodes == index).view(np.uint8) * (
                goes_right + index_type(self.left[index] - index)
            )
        nodes = nodes.astype(np.int64)
        active_rows = (
            np.flatnonzero(is_internal[nodes]) if is_internal[TOP_NODES:].any() else ()
        )
        while len(active_rows):
            current = nodes[active_rows]
            nodes[active_rows] = current = self.left[current] + (
                columns[self.feature[current], active_rows]
                > self.threshold[current] + TOLERANCE
            )
            active_rows = active_rows[self.feature[current] != LEAF]
        return nodes

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value[self.leaves_of(columns)]
