"""Grow the trees of many models by one level in a single pass over partitioned rows.

Each task routes its rows through the current trees and builds histograms by tree, node, feature and bin.
Spark aggregates the histograms and chooses each node's split on the executors. Only the splits are collected,
so the data sent to the driver scales with the number of open nodes, not the number of rows.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from foldsmith.functions.draws import splitmix64_mix
from foldsmith.learners.base import TrainingTask
from foldsmith.learners.tree_growth import (
    OPEN,
    RowSamples,
    TreeGrower,
    GrowthSettings,
    Histograms,
    Splits,
    Tree,
    join,
    take,
)
from foldsmith.learners.tree_rows import BinnedRows, Block, unpack_blocks
from foldsmith.runtime import Batches, map_batches

# A tree group's histograms are shuffled in chunks of at most this many cells, unless a single node has more.
CELLS_PER_PART = 2**16

# Number of task outputs merged at once in each step of the histogram aggregation.
FAN_IN = 64

# Histograms guaranteed to fit in this size are collected directly to the driver, which avoids a shuffle stage.
MAX_FETCH_BYTES = 4 * 2**20

ShuffleKey = tuple[int, int, int]

# Converts (model number, tree number, tree) to the tree's rows in a node table.
TreeSerialiser = Callable[[int, int, Tree], pa.RecordBatch]

_KEY_COLUMNS = ("planting", "part", "branch")
_MESSAGE_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in _KEY_COLUMNS),
        StructField("packed", BinaryType()),
    ]
)


@dataclass
class TreeGroup(ABC):
    """Trees grown together for model ``model_no``, along with their row sampling strategy."""

    model_no: int
    task: TrainingTask
    grove: TreeGrower

    @abstractmethod
    def draw(self, train_block: Block) -> RowSamples:
        """Sample rows for the root of each tree. Sampling depends only on the row, not on the block containing it."""

    def own_rows(self, block: Block) -> Block:
        """Select the model's feature columns and training rows from a block."""
        projected = block._replace(
            codes=block.codes[list(self.task.columns)], folds=block.folds[:0]
        )
        if not self.task.holdout:
            return projected
        repeat, fold = self.task.holdout
        return take(projected, np.flatnonzero(block.folds[repeat] != fold))

    def histograms(self, block: Block) -> Histograms:
        train_block = self.own_rows(block)
        return self.grove.histograms(
            train_block.codes,
            self.grove.route(train_block.codes, self.draw(train_block)),
        )


def derive_tree_seeds(task: TrainingTask, tree_numbers: Sequence[int]) -> np.ndarray:
    seed = splitmix64_mix(
        np.array([int(task.params["random_state"]) % 2**63 + 1], np.uint64)
    )
    return splitmix64_mix(seed + np.array(tree_numbers, np.uint64))


def draw_uniform(
    grower: TreeGrower, train_block: Block, tree_no: int = 0
) -> np.ndarray:
    """Return a uniform random number in [0, 1) for each row, seeded by the tree and the row key."""
    return (
        splitmix64_mix(grower.nodes.key[tree_no] ^ train_block.keys) >> np.uint64(11)
    ).view(np.int64) * 2.0**-53


def grow_level(rows: BinnedRows, plantings: Sequence[TreeGroup]) -> bool:
    """Process the open nodes of all tree groups in one pass. Return whether any nodes were open."""
    active = {
        group_id: tree_group
        for group_id, tree_group in enumerate(plantings)
        if len(tree_group.grove.nodes_that_are(OPEN))
    }
    if not active:
        return False
    choose_splits = partial(
        _choose_splits,
        {group_id: tree_group.grove.growth for group_id, tree_group in active.items()},
    )
    histograms_df = emit_messages(rows, partial(_build_partition_histograms, active))
    if (
        rows.n_partitions
        * sum(
            _estimate_histogram_bytes(tree_group.grove)
            for tree_group in active.values()
        )
        <= MAX_FETCH_BYTES
    ):
        keyed_splits = [
            (key, choose_splits(key, group))
            for key, group in _group_messages_by_key(
                sorted(histograms_df.collect(), key=itemgetter(0, 1)), 2
            )
        ]
    else:
        n_branches = rows.n_partitions
        while (n_branches := math.ceil(n_branches / FAN_IN)) > 1:
            histograms_df = combine_messages(
                histograms_df.withColumn("branch", col("branch") % n_branches),
                _merge_histograms,
            )
        split_rows = combine_messages(
            histograms_df.withColumn("branch", lit(0)), choose_splits
        ).collect()
        keyed_splits = [
            (row[:3], pickle.loads(row.packed))
            for row in sorted(split_rows, key=itemgetter(0, 1))
        ]
    splits_by_group = defaultdict(list)
    for key, best_splits in keyed_splits:
        splits_by_group[key[0]].append(best_splits)
    for group_id, best_splits in splits_by_group.items():
        active[group_id].grove.split(join(best_splits))
    return True


def emit_messages(
    rows: BinnedRows,
    map_fn: Callable[[Sequence[Block]], Iterable[tuple[ShuffleKey, object]]],
) -> DataFrame:
    """Map each partition's blocks to messages, pickled in ``packed`` and keyed by ``planting``, ``part`` and ``branch``."""

    def map_partition(batches: Batches) -> Batches:
        if blocks := list(unpack_blocks(batches)):
            yield from _pack_messages(map_fn(blocks))

    return map_batches(rows.blocks, map_partition, _MESSAGE_SCHEMA)


def combine_messages(
    messages_df: DataFrame, merge_fn: Callable[[ShuffleKey, list], object]
) -> DataFrame:
    """Merge all messages that share a key into a single message."""
    return reduce_messages(
        messages_df,
        lambda key, group: _pack_messages([(key, merge_fn(key, group))]),
        _MESSAGE_SCHEMA,
    )


def reduce_messages(
    messages_df: DataFrame,
    reduce_fn: Callable[[ShuffleKey, list], Batches],
    schema: str | StructType,
    n_tasks: int | None = None,
) -> DataFrame:
    """Group messages by key and return the rows that ``reduce_fn`` produces for each group.

    Keys are assigned to partitions round-robin, because they are few and expensive to process relative to their data size.
    """

    def reduce_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, group in _group_messages_by_key(rows, len(_KEY_COLUMNS)):
            yield from reduce_fn(key, group)

    n_tasks = n_tasks or messages_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = messages_df.repartitionById(
        n_tasks, expr(f"int((planting + 7919 * part + 104729 * branch) % {n_tasks})")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*_KEY_COLUMNS), reduce_partition, schema
    )


def _pack_messages(messages: Iterable[tuple[ShuffleKey, object]]) -> Batches:
    for key, message in messages:
        yield pa.record_batch(
            [*([int(component)] for component in key), [pickle.dumps(message)]],
            names=_MESSAGE_SCHEMA.names,
        )


def _group_messages_by_key(
    rows: Iterable[tuple], key_length: int
) -> Iterator[tuple[tuple, list]]:
    for key, group in groupby(rows, lambda row: row[:key_length]):
        yield key, [pickle.loads(row[-1]) for row in group]


def _estimate_histogram_bytes(grower: TreeGrower) -> int:
    n_cells = (
        len(grower.nodes_that_are(OPEN)) * grower.growth.n_tried * grower.growth.n_bins
    )
    return 8 * (1 + len(grower.nodes.sums)) * n_cells


def _build_partition_histograms(
    plantings: Mapping[int, TreeGroup], blocks: Sequence[Block]
) -> Iterator[tuple[ShuffleKey, Histograms]]:
    for group_id, tree_group in plantings.items():
        cells, sums = Histograms.total(
            [tree_group.histograms(block) for block in blocks]
        )
        cells_per_node = (
            tree_group.grove.growth.n_tried * tree_group.grove.growth.n_bins
        )
        chunk_ids = cells // (cells_per_node * max(1, CELLS_PER_PART // cells_per_node))
        # A tree group with no samples still emits empty histograms so that its nodes get closed.
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(chunk_ids)]
        ):
            key = (
                group_id,
                chunk_ids[start] if end else 0,
                TaskContext.get().partitionId(),
            )
            yield key, Histograms(cells[start:end], sums[:, start:end])


def _merge_histograms(_: ShuffleKey, parts: list[Histograms]) -> Histograms:
    return Histograms.total(parts)


def _choose_splits(
    growths: Mapping[int, GrowthSettings], key: ShuffleKey, parts: list[Histograms]
) -> Splits:
    return growths[key[0]].best_splits(Histograms.total(parts))
