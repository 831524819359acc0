"""Batch inference for tree ensembles. Matrices have one row per feature and one column per data row.

A model's trees use few distinct thresholds, so each value is replaced by its rank among them, once for all trees.
A node's split rule then fits in one integer, and each traversal step takes two lookups that stay in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from foldsmith.learners.tree_growth import LEAF, Tree

# Number of rows and trees in each traversal batch.
ROWS_PER_WALK, TREES_PER_WALK = 2**12, 4


class _PackedNodes(NamedTuple):
    """Bit-packed nodes. From high to low bits: the left child, the complement of the threshold's rank, and the feature.

    Adding a higher rank carries into the child bits, which selects the right child. A leaf is its own left child.
    """

    packed: np.ndarray
    is_split: np.ndarray
    cuts: dict[int, np.ndarray]
    feature_bits: int
    rank_bits: int

    @classmethod
    def of(cls, trees: Sequence[Tree], roots: np.ndarray) -> _PackedNodes:
        feature, threshold, left_no = map(
            np.concatenate, zip(*(tree[:3] for tree in trees))
        )
        split_nodes = np.flatnonzero(is_split := feature != LEAF)
        split_features = feature.take(split_nodes).astype(
            np.min_scalar_type(feature.max(initial=0))
        )
        columns, counts = np.unique(split_features, return_counts=True)
        nodes_by_column = dict(
            zip(
                columns.tolist(),
                np.split(
                    split_nodes.take(split_features.argsort(kind="stable")),
                    counts.cumsum(),
                ),
            )
        )
        unique_thresholds = {
            column: np.unique(threshold.take(nodes))
            for column, nodes in nodes_by_column.items()
        }
        feature_bits = len(unique_thresholds).bit_length()
        rank_bits = max(map(len, unique_thresholds.values()), default=0).bit_length()
        left_no = left_no + roots.repeat([len(tree.feature) for tree in trees])
        packed = np.where(is_split, left_no, np.arange(len(feature))) << (
            rank_bits + feature_bits
        )
        for feature_index, (column, nodes) in enumerate(nodes_by_column.items()):
            ranks = unique_thresholds[column].searchsorted(threshold.take(nodes))
            packed[nodes] |= (2**rank_bits - 1 - ranks) << feature_bits | feature_index
        return cls(packed, is_split, unique_thresholds, feature_bits, rank_bits)

    def ranks(self, features: np.ndarray) -> np.ndarray:
        """Return, per data row, the number of thresholds each value exceeds, shifted into a packed node's rank bits."""
        ranks = np.zeros((features.shape[1], max(1, len(self.cuts))), np.int64)
        for feature_index, (column, thresholds) in enumerate(self.cuts.items()):
            ranks[:, feature_index] = (
                thresholds.searchsorted(np.fmax(features[column], -np.inf))
                << self.feature_bits
            )
        return ranks

    def leaves(self, ranks: np.ndarray, roots: np.ndarray, stride: int) -> np.ndarray:
        """Return the leaf that each row reaches from each root. Finished rows are dropped every ``stride`` levels."""
        row_offsets, node = np.tile(
            np.arange(0, ranks.size, ranks.shape[1]), len(roots)
        ), roots.repeat(len(ranks))
        mask = np.array(2**self.feature_bits - 1)
        shift = np.array(self.feature_bits + self.rank_bits)
        leaf_ids, active = np.empty_like(node), np.arange(len(node))
        while len(active):
            for _ in range(stride):
                node = self.packed.take(node, mode="wrap")
                indices = node & mask
                indices += row_offsets
                node += ranks.take(indices, mode="wrap")
                node >>= shift
            leaf_ids[active] = node
            unfinished = self.is_split.take(node, mode="wrap").nonzero()[0]
            active, row_offsets, node = (
                array.take(unfinished, mode="wrap")
                for array in (active, row_offsets, node)
            )
        return leaf_ids.reshape(len(roots), -1)


def sum_tree_predictions(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Sum the :meth:`Tree.predict` outputs of all trees, accumulating in tree order."""
    sizes = [len(tree.feature) for tree in trees]
    values = np.concatenate([tree.value for tree in trees])
    roots = np.cumsum([0, *sizes[:-1]])
    total = np.zeros((features.shape[1], values.shape[1]))
    packed_nodes = _PackedNodes.of(trees, roots)
    stride = 1 + max(sizes).bit_length() // 2
    for first_row in range(0, len(total), ROWS_PER_WALK):
        rows = slice(first_row, first_row + ROWS_PER_WALK)
        ranks = packed_nodes.ranks(features[:, rows])
        batch_total = total[rows]
        for first_tree in range(0, len(trees), TREES_PER_WALK):
            for leaves in packed_nodes.leaves(
                ranks, roots[first_tree : first_tree + TREES_PER_WALK], stride
            ):
                batch_total += values.take(leaves, axis=0, mode="wrap")
    return total
