"""Train many random forest models on partitioned data (Panda et al., 2009).

Large nodes of all trees are split in shared passes over the data. Near the leaves, each level would shuffle more
histogram cells than there are rows. Once a node is small, its rows are therefore shuffled to a single task that
grows the subtree locally, and a final stage merges the subtrees into their trees. Both strategies produce
the same splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from foldsmith.learners.base import Model
from foldsmith.learners.scoring import get_target_classes
from foldsmith.learners.tree_growth import (
    OPEN,
    SET_ASIDE,
    RowSamples,
    TreeGrower,
    GrowthSettings,
    Histograms,
    Nodes,
    join,
    take,
)
from foldsmith.learners.tree_passes import (
    ShuffleKey,
    TreeGroup,
    TreeSerialiser,
    combine_messages,
    grow_level,
    reduce_messages,
    emit_messages,
    derive_tree_seeds,
    draw_uniform,
)
from foldsmith.learners.tree_rows import BinnedRows, Block

TREES_PER_GROVE = 10

# Nodes with up to BRANCH_DRAWS samples are grown locally, in bundles of about BUNDLE_DRAWS samples in total.
BRANCH_DRAWS, BUNDLE_DRAWS = 2**17, 2**20

# CDF of Poisson(1), used to sample each row's bootstrap count independently of other rows.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


@dataclass
class BootstrapTreeGroup(TreeGroup):
    """A group of trees starting at ``first_tree``, each with its own bootstrap sample (Oza and Russell, 2001)."""

    first_tree: int
    targets: Sequence[int]

    def draw(self, train_block: Block) -> RowSamples:
        return join(
            [
                self.draw_tree(train_block, tree_index)
                for tree_index in range(self.grove.n_trees)
            ]
        )

    def draw_tree(self, train_block: Block, tree_index: int) -> RowSamples:
        uniform = draw_uniform(self.grove, train_block, tree_index)
        row_indices = np.flatnonzero(uniform >= _POISSON_CDF[0])
        uniform = uniform.take(row_indices)
        counts = np.zeros(len(row_indices), np.int8)
        for bound in _POISSON_CDF[_POISSON_CDF <= uniform.max(initial=0)]:
            counts += uniform >= bound
        stats = np.vstack(
            [
                counts
                * (
                    train_block.labels.take(row_indices)
                    == np.array(self.targets)[:, None]
                ),
                counts,
            ]
        )
        return RowSamples(
            row_indices, np.full(len(row_indices), tree_index), stats.astype(np.int64)
        )

    def histograms(self, block: Block) -> Histograms:
        """Compute histograms one tree at a time, skipping trees with no open nodes."""
        train_block = self.own_rows(block)
        grower = self.grove
        active_trees = np.unique(grower.roots()[grower.nodes_that_are(OPEN)])
        routed_samples = (
            grower.route(train_block.codes, self.draw_tree(train_block, tree_index))
            for tree_index in active_trees
        )
        return Histograms.total(
            [
                grower.histograms(train_block.codes, samples)
                for samples in routed_samples
            ]
        )

    def bundles(self) -> np.ndarray:
        """Return the bundle id of each deferred (``SET_ASIDE``) node, and -1 for all other nodes."""
        weights = np.where(
            self.grove.nodes.state == SET_ASIDE, self.grove.nodes.sums[-1], 0
        )
        return np.where(
            weights > 0, (weights.cumsum() - weights) // self.scaled(BUNDLE_DRAWS), -1
        )

    def scaled(self, n_samples: int) -> int:
        """Scale down a sample limit for wide rows to bound a bundle's size in bytes."""
        return math.ceil(n_samples / max(1, self.grove.growth.n_features / 32))


def grow_forests(
    rows: BinnedRows, models: Sequence[Model], as_rows: TreeSerialiser, schema: str
) -> DataFrame:
    """Train a forest for each model and return all trees, serialised with ``as_rows(model_no, tree_no, tree)``."""
    groups = [
        group
        for indexed_model in enumerate(models)
        for group in _build_bootstrap_groups(*indexed_model, rows.n_bins)
    ]
    while grow_level(rows, groups):
        for group in groups:
            group.grove.set_aside(group.scaled(BRANCH_DRAWS))

    def merge_subtrees(
        key: ShuffleKey, bundles: list[list[Nodes]]
    ) -> Iterator[pa.RecordBatch]:
        group = groups[key[0]]
        trees = enumerate(
            group.grove.grafted(chain.from_iterable(bundles)).trees(), group.first_tree
        )
        yield pa.concat_batches(
            as_rows(group.model_no, *indexed_tree) for indexed_tree in trees
        )

    subtrees_df = combine_messages(
        emit_messages(rows, partial(_route_rows_to_bundles, groups)),
        partial(_grow_bundle_subtrees, groups),
    )
    return reduce_messages(
        subtrees_df.withColumn("part", lit(0)), merge_subtrees, schema
    )


def _build_bootstrap_groups(
    model_no: int, model: Model, n_bins: int
) -> Iterator[BootstrapTreeGroup]:
    params = model.task.params
    n_features = len(model.task.columns)
    targets = get_target_classes(model.classes)
    features_per_split = (
        params["max_features"] * n_features
        if "max_features" in params
        else math.sqrt(n_features)
    )
    settings = GrowthSettings(
        n_features,
        n_bins,
        max_depth=int(params["max_depth"]),
        n_tried=min(n_features, max(1, int(features_per_split))),
        min_split=params["min_samples_split"],
        min_leaf=params["min_samples_leaf"],
    )
    tree_indices = range(int(params["n_estimators"]))
    for start in tree_indices[::TREES_PER_GROVE]:
        grower = TreeGrower.sow(
            settings,
            derive_tree_seeds(
                model.task, tree_indices[start : start + TREES_PER_GROVE]
            ),
            len(targets),
        )
        yield BootstrapTreeGroup(model_no, model.task, grower, start, targets)


def _route_rows_to_bundles(
    plantings: Sequence[BootstrapTreeGroup], blocks: Sequence[Block]
) -> Iterator[tuple[ShuffleKey, Block]]:
    """Emit each row once per bundle that needs it, even if several trees sampled it.

    Bundle 0 is emitted for every tree group, even when empty.
    """
    for group_index, group in enumerate(plantings):
        for train_block in map(group.own_rows, blocks):
            samples = group.grove.route(
                train_block.codes, group.draw(train_block), SET_ASIDE
            )
            bundle_ids = group.bundles()[samples.node]
            bundle_masks = np.zeros(
                (bundle_ids.max(initial=0) + 1, len(train_block.keys)), bool
            )
            bundle_masks[bundle_ids, samples.rows] = True
            for bundle_id in np.union1d([0], np.flatnonzero(bundle_masks.any(axis=1))):
                yield (group_index, bundle_id, 0), take(
                    train_block, np.flatnonzero(bundle_masks[bundle_id])
                )


def _grow_bundle_subtrees(
    plantings: Sequence[BootstrapTreeGroup], key: ShuffleKey, pieces: list[Block]
) -> list[Nodes]:
    """Grow a bundle's subtrees one tree at a time, sampling rows only for trees with nodes in the bundle."""
    group = plantings[key[0]]
    train_block = join(pieces)
    subtrees = []
    subtree_roots = np.flatnonzero(group.bundles() == key[1])
    tree_indices = group.grove.roots()[subtree_roots]
    for tree_index in np.unique(tree_indices):
        grower = group.grove.reopened(subtree_roots[tree_indices == tree_index])
        grower.finish(train_block.codes, group.draw_tree(train_block, tree_index))
        subtrees.append(grower.nodes)
    return subtrees
