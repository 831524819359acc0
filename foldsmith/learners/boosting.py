"""Distributed training of gradient-boosted trees, with one ensemble per model and target class.

Each pass over the data grows one level of every ensemble's current tree. Margins are stored with the rows and
checkpointed periodically, so a task applies only the newer trees and recovering from executor loss costs one read.

A hyperparameter search can need thousands of sequential passes, which on small data are nearly all overhead.
In that case, and only below a size limit, the blocks are replicated to tasks that each train whole ensembles.
Both strategies produce identical trees.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.learners.base import Model, Params
from foldsmith.learners.scoring import get_target_classes
from foldsmith.learners.tree_growth import (
    OPEN,
    RowSamples,
    TreeGrower,
    GrowthSettings,
    PackedTrees,
    Tree,
    join,
)
from foldsmith.learners.tree_passes import (
    ShuffleKey,
    TreeGroup,
    TreeSerialiser,
    grow_level,
    reduce_messages,
    emit_messages,
    derive_tree_seeds,
    draw_uniform,
)
from foldsmith.learners.tree_rows import BinnedRows, Block, unpack_blocks
from foldsmith.runtime import (
    Batches,
    cached,
    map_batches,
    materialize,
    materialize_result,
)

# Gradients and Hessians are rounded to multiples of this value.
QUANTISATION_STEP = 2.0**-30

TREES_PER_CHECKPOINT = 25

# Ensemble-parallel training requires at most MAX_COPIED_VALUES binned values. With multiple partitions, it also
# requires multiple models that could need more passes than this session setting allows.
MAX_PASSES_SETTING = "spark.foldsmith.maxBoostingPasses"
DEFAULT_MAX_PASSES = 400
MAX_COPIED_VALUES = 2**25
TASKS_PER_CORE = 3


@dataclass
class Ensemble(TreeGroup):
    """A one-vs-rest ensemble for class ``target``. ``tree_numbers`` identifies the trees still to be trained.

    Its margins are row ``margin_no`` of a block's margins, which are initially empty and exclude the ``recent`` trees.
    """

    target: int
    tree_numbers: range
    margin_no: int
    recent: PackedTrees = field(default_factory=PackedTrees)

    def own_rows(self, block: Block) -> Block:
        return super().own_rows(
            block._replace(margins=block.margins[self.margin_no : self.margin_no + 1])
        )

    def margins(self, block: Block) -> np.ndarray:
        initial_margins = (
            block.margins[0]
            if len(block.margins)
            else np.full(len(block.keys), compute_base_margin(self.task.params))
        )
        return sum(self.recent.predict(block.codes)[..., 0], initial_margins)

    def draw(self, block: Block) -> RowSamples:
        rows = np.flatnonzero(
            draw_uniform(self.grove, block) < self.task.params["subsample"]
        )
        probs = (1 + np.tanh(self.margins(block)[rows] / 2)) / 2
        stats = np.array(
            [(block.labels[rows] == self.target) - probs, probs * (1 - probs)]
        )
        return RowSamples(rows, np.zeros_like(rows), np.rint(stats / QUANTISATION_STEP))

    def effort(self) -> float:
        """Estimate the training cost relative to other ensembles on the same rows."""
        settings = self.grove.growth
        return (
            len(self.tree_numbers)
            * settings.max_depth
            * settings.n_features
            * self.task.params["subsample"]
        )

    def harvest(self) -> tuple[int, int, Tree]:
        """Return ``(model_no, tree_no, tree)`` for the finished tree and initialise the next one, if any."""
        (tree,), tree_no = self.grove.trees(), self.tree_numbers[0]
        tree = tree._replace(value=self.task.params["learning_rate"] * tree.value)
        self.recent, self.tree_numbers = (
            self.recent.with_tree(tree),
            self.tree_numbers[1:],
        )
        self.grove = TreeGrower.sow(
            self.grove.growth,
            derive_tree_seeds(self.task, self.tree_numbers[:1]),
            n_targets=1,
        )
        return self.model_no, tree_no, tree


def compute_base_margin(params: Params) -> float:
    return math.log(params["base_score"] / (1 - params["base_score"]))


def grow_boosted(
    rows: BinnedRows, models: Sequence[Model], as_rows: TreeSerialiser, schema: str
) -> DataFrame:
    """Train all models and return their trees, each serialised by ``as_rows(model_no, tree_no, tree)``."""
    is_small = rows.n_rows * len(rows.cuts) <= MAX_COPIED_VALUES
    n_levels = max(
        int(model.task.params["n_estimators"]) * int(model.task.params["max_depth"])
        for model in models
    )
    exceeds_max_passes = n_levels > int(
        rows.blocks.sparkSession.conf.get(MAX_PASSES_SETTING, str(DEFAULT_MAX_PASSES))
    )
    train_args = rows, _build_ensembles(models, rows.n_bins), as_rows, schema
    if is_small and (
        rows.n_partitions == 1 or (exceeds_max_passes and len(models) > 1)
    ):
        return _train_ensemble_parallel(*train_args)
    return materialize_result(partial(_train_data_parallel, *train_args))


def _train_data_parallel(
    rows: BinnedRows,
    ensembles: Sequence[Ensemble],
    as_rows: TreeSerialiser,
    schema: str,
) -> DataFrame:
    """Train across partitions. Trees are materialised at each checkpoint, so the driver holds only recent ones."""
    spark, tree_dfs = rows.blocks.sparkSession, []
    while True:
        with cached(rows.blocks) if tree_dfs else nullcontext():
            nodes = pa.Table.from_batches(
                [
                    as_rows(*tree_record)
                    for tree_record in _grow_until_checkpoint(rows, ensembles)
                ]
            )
            tree_dfs.append(
                materialize(spark.createDataFrame(nodes.combine_chunks(), schema))
            )
            if not any(ensemble.tree_numbers for ensemble in ensembles):
                return reduce(DataFrame.unionByName, tree_dfs)
            updated_blocks = map_batches(
                rows.blocks, partial(_update_margins, ensembles), "packed binary"
            )
            rows = replace(rows, blocks=materialize(updated_blocks))
        for ensemble in ensembles:
            ensemble.recent = PackedTrees()


def _grow_until_checkpoint(
    rows: BinnedRows, ensembles: Sequence[Ensemble]
) -> Iterator[tuple[int, int, Tree]]:
    """Yield finished trees until training completes or a checkpoint is due. Ensembles advance independently."""
    while max(
        len(ensemble.recent) for ensemble in ensembles
    ) < TREES_PER_CHECKPOINT and grow_level(rows, ensembles):
        for ensemble in ensembles:
            if ensemble.tree_numbers and not len(ensemble.grove.nodes_that_are(OPEN)):
                yield ensemble.harvest()


def _train_ensemble_parallel(
    rows: BinnedRows,
    ensembles: Sequence[Ensemble],
    as_rows: TreeSerialiser,
    schema: str,
) -> DataFrame:
    n_tasks = min(
        len(ensembles),
        TASKS_PER_CORE * rows.blocks.sparkSession.sparkContext.defaultParallelism,
    )
    # Schedule the most expensive ensembles first to avoid stragglers.
    ensembles = sorted(ensembles, key=Ensemble.effort, reverse=True)

    def replicate_blocks(blocks: Sequence[Block]) -> Iterator[tuple[ShuffleKey, Block]]:
        return (
            ((task_no, 0, 0), block) for task_no in range(n_tasks) for block in blocks
        )

    def train_ensembles(key: ShuffleKey, blocks: list[Block]) -> Batches:
        for ensemble in ensembles[key[0] :: n_tasks]:
            yield pa.concat_batches(
                as_rows(*tree_record)
                for tree_record in _boost_locally(join(blocks), ensemble)
            )

    return reduce_messages(
        emit_messages(rows, replicate_blocks), train_ensembles, schema, n_tasks
    )


def _build_ensembles(models: Sequence[Model], n_bins: int) -> list[Ensemble]:
    ensembles = []
    for model_no, model in enumerate(models):
        params = model.task.params
        n_features = len(model.task.columns)
        targets = get_target_classes(model.classes)
        settings = GrowthSettings(
            n_features,
            n_bins,
            max_depth=int(params["max_depth"]),
            n_tried=n_features,
            min_leaf=params["min_child_weight"],
            min_gain=params["gamma"],
            ridge=params["reg_lambda"],
            max_value=params["max_delta_step"] or np.inf,
            unit=QUANTISATION_STEP,
        )
        for target_no, target in enumerate(targets):
            tree_numbers = range(
                target_no, int(params["n_estimators"]) * len(targets), len(targets)
            )
            grower = TreeGrower.sow(
                settings, derive_tree_seeds(model.task, tree_numbers[:1]), n_targets=1
            )
            ensembles.append(
                Ensemble(
                    model_no, model.task, grower, target, tree_numbers, len(ensembles)
                )
            )
    return ensembles


def _update_margins(ensembles: Sequence[Ensemble], batches: Batches) -> Batches:
    without_holdouts = [
        replace(ensemble, task=ensemble.task._replace(holdout=None))
        for ensemble in ensembles
    ]
    for block in unpack_blocks(batches):
        margins = np.array(
            [
                ensemble.margins(ensemble.own_rows(block))
                for ensemble in without_holdouts
            ]
        )
        yield pa.record_batch(
            {"packed": [pickle.dumps(block._replace(margins=margins))]}
        )


def _boost_locally(block: Block, ensemble: Ensemble) -> Iterator[tuple[int, int, Tree]]:
    train_block = ensemble.own_rows(block)
    while ensemble.tree_numbers:
        ensemble.grove.finish(train_block.codes, ensemble.draw(train_block))
        margins, (model_no, tree_no, tree) = (
            ensemble.margins(train_block),
            ensemble.harvest(),
        )
        train_block, ensemble.recent = (
            train_block._replace(margins=margins + tree.predict(train_block.codes).T),
            PackedTrees(),
        )
        yield model_no, tree_no, tree
