"""Tests for routing rows through decision trees of arbitrary shape."""

import random

import numpy as np

from tabflow.boosting.trees import ROOT, BatchRouter, leaf_nodes


def test_router_matches_row_wise_traversal_and_bit_packs_split_outcomes():
    rng, num_rows, splits = random.Random(2), 1003, {}
    columns = np.random.default_rng(2).integers(9, size=(6, num_rows))
    while len(splits) < 70:
        splits[rng.choice(leaf_nodes(splits))] = (
            rng.randrange(6),
            rng.random() < 0.3,
            rng.randrange(1, 9),
        )

    def find_leaf(row, node=ROOT):
        while node in splits:
            feature_index, is_categorical, value = splits[node]
            node = 2 * node + (
                row[feature_index] == value
                if is_categorical
                else row[feature_index] >= value
            )
        return node

    router = BatchRouter(columns)
    leaves = leaf_nodes(splits)
    assert [leaves[leaf_index] for leaf_index in router.leaves(splits)] == [
        find_leaf(row) for row in columns.T.tolist()
    ]
    assert {outcome.nbytes for outcome in router._outcomes.values()} == {
        num_rows // 8 + 1
    }
