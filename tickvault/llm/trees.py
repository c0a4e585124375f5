"""Binary tree ensembles stored as flat arrays, with traversal vectorized across rows and trees."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np


class TraversalStep(NamedTuple):
    """One traversal step, as (rows, trees) arrays: the current node, the feature value tested and the selected child."""

    nodes: np.ndarray
    tested: np.ndarray
    children: np.ndarray


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A row goes right if its ``feature`` exceeds the ``threshold``. A node that does not split has an infinite
    threshold, so every traversal ends on the last level, where ``value`` holds the prediction.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> Self:
        shape = num_trees, 2 ** (depth + 1) - 1
        return cls(np.zeros(shape, np.int32), np.full(shape, np.inf), np.zeros(shape))

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length() - 1

    def descend(self, features: np.ndarray) -> Iterator[TraversalStep]:
        """Traverse from the roots to the leaves. Nodes are given as indices into the flattened arrays."""
        num_trees, nodes_per_tree = self.feature.shape
        roots = np.arange(num_trees) * nodes_per_tree
        nodes = np.broadcast_to(roots, (len(features), num_trees))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                features, self.feature.take(nodes), axis=1
            )
            children = (
                2 * nodes - roots + 1 + (feature_values > self.threshold.take(nodes))
            )
            yield TraversalStep(nodes, feature_values, children)
            nodes = children

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each row."""
        *_, last_step = self.descend(features)
        return self.value.take(last_step.children)


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
