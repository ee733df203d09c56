"""Decision tree data structures and vectorized tree traversal.

Nodes use binary heap numbering: the root is 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import pickle
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

ROOT = 1

# A split condition, (feature index, is categorical, value). A row goes right if its categorical feature
# equals the value, or if its numeric feature is at least the value.
Test = tuple[int, bool, float]


class Tree(NamedTuple):
    """A decision tree: the split condition of each internal node, and the leaf values from left to right."""

    tests: dict[int, Test]
    values: tuple[float, ...]

    def pack(self) -> bytes:
        """Serialize the tree to bytes that can be sent to tasks repeatedly."""
        return pickle.dumps(tuple(self))

    @classmethod
    def unpack(cls, data: bytes) -> Tree:
        """Deserialize a tree from the output of ``pack``."""
        return cls(*pickle.loads(data))


def node_depth(node: int) -> int:
    """Return the depth of ``node``, where the root has depth 0."""
    return node.bit_length() - 1


def leaf_nodes(splits: Mapping[int, Test], node: int = ROOT) -> list[int]:
    """Return the node ids of a tree's leaves from left to right."""
    if node not in splits:
        return [node]
    return leaf_nodes(splits, 2 * node) + leaf_nodes(splits, 2 * node + 1)


class BatchRouter:
    """Routes one columnar batch of rows through any number of trees."""

    def __init__(self, columns: Sequence[np.ndarray]):
        self._columns = columns
        self._outcomes: dict[Test, np.ndarray] = {}

    def leaves(
        self, splits: Mapping[int, Test], leaf_ids: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return the left-to-right index of each row's leaf, or the matching entry of ``leaf_ids`` if given.

        Each split is evaluated on the whole batch and the results are combined as bitmasks, which is many
        times faster than traversing the tree row by row. A row is assigned to the leftmost leaf under its
        current node, so going right flips the bits that differ between the ids of the two leftmost leaves.
        """
        num_rows = len(self._columns[0])
        leaf_ids = leaf_ids or range(len(splits) + 1)
        bit_planes = list(
            np.zeros((max(leaf_ids).bit_length(), -(-num_rows // 8)), np.uint8)
        )
        stack = [(ROOT, np.uint8(0xFF), 0)]
        for leaf_id in leaf_ids:
            node, row_mask, prev_leaf_id = stack.pop()
            diff_bits = leaf_id ^ prev_leaf_id
            while diff_bits:
                bit = diff_bits.bit_length() - 1
                bit_planes[bit] ^= row_mask
                diff_bits ^= 1 << bit
            while node in splits:
                right_mask = row_mask & self._goes_right(splits[node])
                stack.append((2 * node + 1, right_mask, leaf_id))
                node *= 2
                if node in splits:
                    row_mask = row_mask ^ right_mask

        row_leaf_ids = np.zeros(num_rows, np.min_scalar_type(max(leaf_ids)))
        for bit_plane in reversed(bit_planes):
            row_leaf_ids += row_leaf_ids
            row_leaf_ids += np.unpackbits(bit_plane, count=num_rows)
        return row_leaf_ids

    def values(self, tree: Tree) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.array(tree.values).take(self.leaves(tree.tests), mode="wrap")

    def _goes_right(self, split: Test) -> np.ndarray:
        mask = self._outcomes.get(split)
        if mask is None:
            feature_idx, is_categorical, value = split
            compare = np.equal if is_categorical else np.greater_equal
            mask = self._outcomes[split] = np.packbits(
                compare(self._columns[feature_idx], value)
            )
        return mask
