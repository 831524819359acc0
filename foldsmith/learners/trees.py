"""Random forest and gradient-boosted tree learners.

Spark bins up to ``max_fit_rows`` training rows and grows the trees of all models together without shuffling
the rows; see :mod:`~foldsmith.learners.bagging` and :mod:`~foldsmith.learners.boosting`.
The result is a node table whose size is bounded by that row limit. The limit does not apply to scoring.

Each tree has its own seed and all sums are exact, so no model depends on the cluster or on the other models.
"""

from __future__ import annotations

import pickle
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.errors import InvalidParametersError
from foldsmith.learners.bagging import grow_forests
from foldsmith.learners.base import Importance, Model, Params, ParamRange, TrainingTask
from foldsmith.learners.boosting import compute_base_margin, grow_boosted
from foldsmith.learners.scoring import (
    ArrayLearner,
    Predictor,
    compute_class_probabilities,
    standardised,
    get_target_classes,
)
from foldsmith.learners.training import TrainingSet
from foldsmith.learners.tree_growth import LEAF, Tree
from foldsmith.learners.tree_passes import TreeSerialiser
from foldsmith.learners.tree_rows import BinnedRows
from foldsmith.learners.tree_votes import sum_tree_predictions
from foldsmith.runtime import materialize
from foldsmith.sources.files import Location

NODE_SCHEMA = """tree_no int, node_no bigint, feature bigint, threshold double, left_no bigint, weight double, gain double,
           value array<double>"""

# Maximum number of training rows per model and of bins per feature.
DEFAULT_FIT_LIMITS = {"max_fit_rows": 200_000, "max_bins": 256}

# Approximate node count per batch of models during scoring. Larger models are scored one at a time.
NODES_PER_BATCH = 6_000_000

_COMPACT_TREE_SCHEMA = "model_no int, tree_no int, n_nodes bigint, packed binary"


class _CompactTree(NamedTuple):
    """The parts of a tree needed for scoring and feature importances, at a fifth of the full size.

    Stores ``threshold`` only for splits, ``value`` only for leaves and ``weight`` only for the root. ``gains`` is per feature.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, tree: Tree, n_features: int) -> _CompactTree:
        is_split = tree.feature != LEAF
        feature = tree.feature.astype(np.min_scalar_type(-n_features))
        gains = np.bincount(tree.feature[is_split], tree.gain[is_split], n_features)
        return cls(
            feature,
            tree.threshold[is_split],
            tree.value[~is_split],
            tree.weight[:1],
            gains,
        )

    def rules(self) -> Tree:
        """Rebuild a tree for scoring. Nodes are in breadth-first order, so sibling pairs follow the root consecutively."""
        splits = np.flatnonzero(self.feature != LEAF)
        leaves = np.flatnonzero(self.feature == LEAF)
        feature = self.feature.astype(np.int64)
        value = np.zeros((len(self.feature), self.value.shape[1]))
        threshold = np.zeros(len(feature))
        left_no = np.full(len(feature), LEAF)
        threshold[splits], left_no[splits], value[leaves] = (
            self.threshold,
            np.arange(1, len(feature), 2),
            self.value,
        )
        return Tree(feature, threshold, left_no, None, None, value)


class TreeLearner(ArrayLearner):
    """Base class for tree ensembles, where ``Model.fitted`` is a list of trees."""

    has_importances = True
    # Each tree's layout is rebuilt for every batch, which costs as much as scoring a few thousand rows.
    scoring_bytes = 12 * 2**20
    grow: Callable[[BinnedRows, Sequence[Model], TreeSerialiser, str], DataFrame]

    @abstractmethod
    def probabilities(self, model: Model, x: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per class."""

    def fit(self, training: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Model]:
        return _assemble_models(
            self._grown(
                training, tasks, _to_model_node_rows, f"{NODE_SCHEMA}, model_no int"
            ),
            training,
            tasks,
        )

    def evaluate(
        self, training: TrainingSet, tasks: Sequence[TrainingTask], df: DataFrame
    ) -> tuple[DataFrame, list[list[Importance]]]:
        """Fit and score the models, storing one tree per row and loading only one batch of models at a time."""
        if len(tasks) == 1:
            return super().evaluate(training, tasks, df)
        trees_df = materialize(
            self._grown(training, tasks, _to_compact_row, _COMPACT_TREE_SCHEMA)
        )
        node_counts = [
            count
            for _, count in sorted(
                trees_df.groupBy("model_no").sum("n_nodes").collect()
            )
        ]
        batch_bounds = [
            0,
            *(np.flatnonzero(np.diff(np.cumsum(node_counts) // NODES_PER_BATCH)) + 1),
            len(tasks),
        ]
        score_dfs, importances = [], []
        for start, end in pairwise(batch_bounds):
            models = [
                Model(task, training.classes, training.scaler(task.holdout), [])
                for task in tasks[start:end]
            ]
            for row in sorted(
                trees_df.filter(f"model_no >= {start} AND model_no < {end}").collect()
            ):
                models[row.model_no - start].fitted.append(pickle.loads(row.packed))
            scores_df = self.score(df, models)
            scores_df = scores_df.withColumn(
                "model_no", scores_df["model_no"] + int(start)
            )
            score_dfs.append(scores_df if end == len(tasks) else materialize(scores_df))
            importances += (
                _normalise_importances(
                    sum(tree.gains for tree in model.fitted), model.task
                )
                for model in models
            )
        return reduce(DataFrame.unionByName, score_dfs), importances

    def predictor(self, model: Model) -> Predictor:
        def predict(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            probs = self.probabilities(
                model, standardised(features, model.scaler, model.task.columns)
            )
            return probs, np.array(model.classes, np.int32)[probs.argmax(axis=0)]

        return predict

    def importances(self, model: Model) -> list[Importance]:
        """Return each feature's fraction of the total split gain."""
        gains = np.zeros(len(model.task.columns))
        for tree in model.fitted:
            np.add.at(
                gains,
                tree.feature[tree.feature != LEAF],
                tree.gain[tree.feature != LEAF],
            )
        return _normalise_importances(gains, model.task)

    def save(self, fitted: list[Tree], folder: Location) -> None:
        nodes = pa.Table.from_batches(
            _tree_to_rows(*indexed_tree) for indexed_tree in enumerate(fitted)
        )
        folder.spark.createDataFrame(nodes, NODE_SCHEMA).write.parquet(
            (folder / "nodes").path
        )

    def load(self, folder: Location) -> list[Tree]:
        return _rows_to_trees(
            read_saved_nodes(folder)
            .toArrow()
            .sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        )

    def check(self, params: Params) -> None:
        if (
            min(params["n_estimators"], params["max_fit_rows"], params["max_bins"] - 1)
            < 1
        ):
            raise InvalidParametersError(
                f"{self.name} needs at least one tree, one fit row and two bins"
            )

    def _grown(
        self,
        training: TrainingSet,
        tasks: Sequence[TrainingTask],
        as_rows: Callable,
        schema: str,
    ) -> DataFrame:
        """Grow all trees and return them as rows. Models with the same fit limits share binned data and training passes."""
        models_by_limits, tree_dfs = defaultdict(list), []
        for model_no, task in enumerate(tasks):
            model = Model(task, training.classes, training.scaler(task.holdout), None)
            models_by_limits[
                tuple(int(task.params[name]) for name in DEFAULT_FIT_LIMITS)
            ].append((model_no, model))
        for limits, indexed_models in models_by_limits.items():
            binned = BinnedRows.of(training, *limits)
            models = [model for _, model in indexed_models]
            tree_dfs.append(
                self.grow(
                    binned,
                    models,
                    partial(
                        _serialise_grown_tree, as_rows, indexed_models, binned.cuts
                    ),
                    schema,
                )
            )
        return reduce(DataFrame.unionByName, tree_dfs)


class RandomForest(TreeLearner):
    """Gini trees on Poisson bootstrap samples, with rows weighted by draw count. Scores are mean leaf class proportions.

    Each split considers a ``max_features`` fraction of the features (at least one), or sqrt(n_features) if unset.
    """

    name = "rf"
    grow = staticmethod(grow_forests)
    defaults = {
        "n_estimators": 100,
        "max_depth": 50,
        "min_samples_split": 50,
        "min_samples_leaf": 10,
        "random_state": 1,
        **DEFAULT_FIT_LIMITS,
    }
    space = (
        ParamRange("n_estimators", "int", 10, 300),
        ParamRange("max_features", "float", 0.0, 1.0),
        ParamRange("max_depth", "int", 10, 80),
        ParamRange("min_samples_split", "int", 1, 100),
        ParamRange("n_jobs", "fixed", -1, -1),
        ParamRange("min_samples_leaf", "int", 1, 10),
        ParamRange("random_state", "fixed", 1, 1),
    )

    def probabilities(self, model: Model, x: np.ndarray) -> np.ndarray:
        """Average the tree predictions, skipping trees with an empty bootstrap sample (possible on tiny datasets)."""
        nonempty_trees = [tree for tree in model.fitted if tree.weight[0] > 0]
        if not nonempty_trees:
            return np.full((len(model.classes), x.shape[1]), 1 / len(model.classes))
        probs = (_sum_predictions(nonempty_trees, x) / len(nonempty_trees)).T
        return probs if len(model.classes) > 2 else np.vstack([1 - probs, probs])


class BoostedTrees(TreeLearner):
    """One-vs-rest second-order gradient boosting with log loss.

    Scores start at ``base_score``. Each tree is trained on a ``subsample`` fraction of the rows. A split needs
    a minimum gain of ``gamma`` and a minimum Hessian sum of ``min_child_weight`` in each child. A nonzero
    ``max_delta_step`` clips leaf values before the learning rate is applied.
    """

    name = "xgb"
    grow = staticmethod(grow_boosted)
    defaults = {
        "n_estimators": 100,
        "max_depth": 3,
        "learning_rate": 0.1,
        "gamma": 0.0,
        "min_child_weight": 1,
        "max_delta_step": 0,
        "subsample": 1.0,
        "base_score": 0.5,
        "reg_lambda": 1.0,
        "random_state": 1,
        **DEFAULT_FIT_LIMITS,
    }
    space = (
        ParamRange("gamma", "float", 0.0, 5.0),
        ParamRange("max_depth", "int", 1, 20),
        ParamRange("min_child_weight", "int", 0, 4),
        ParamRange("max_delta_step", "int", 0, 9),
        ParamRange("subsample", "float", 0.0, 1.0),
        ParamRange("base_score", "float", 0.0, 1.0),
        ParamRange("n_estimators", "int", 10, 300),
    )

    def check(self, params: Params) -> None:
        super().check(params)
        if not (
            0 < params["subsample"] <= 1
            and 0 < params["base_score"] < 1
            and params["reg_lambda"] > 0
        ):
            raise InvalidParametersError(
                "xgb needs a subsample in (0, 1], a base_score in (0, 1) and a positive reg_lambda"
            )

    def probabilities(self, model: Model, x: np.ndarray) -> np.ndarray:
        n_targets = len(get_target_classes(model.classes))
        margins = [
            _sum_predictions(model.fitted[target_idx::n_targets], x)[:, 0]
            for target_idx in range(n_targets)
        ]
        return compute_class_probabilities(
            compute_base_margin(model.task.params) + np.array(margins)
        )


def read_saved_nodes(folder: Location) -> DataFrame:
    """Read the node table of a saved tree model. Features are stored as indices, and thresholds apply to scaled values."""
    return folder.spark.read.schema(NODE_SCHEMA).parquet((folder / "nodes").path)


def _sum_predictions(trees: Sequence[Tree | _CompactTree], x: np.ndarray) -> np.ndarray:
    return sum_tree_predictions(
        [tree.rules() if isinstance(tree, _CompactTree) else tree for tree in trees], x
    )


def _normalise_importances(gains: np.ndarray, task: TrainingTask) -> list[Importance]:
    return [
        Importance(None, column, float(fraction))
        for column, fraction in zip(task.columns, gains / (gains.sum() or 1))
    ]


def _serialise_grown_tree(
    as_rows: Callable,
    models: Sequence[tuple[int, Model]],
    cuts: np.ndarray,
    place: int,
    tree_no: int,
    tree: Tree,
) -> pa.RecordBatch:
    """Serialise a tree to rows, converting bin indices to thresholds in its model's scaled feature space."""
    model_no, model = models[place]
    column = np.take(model.task.columns, tree.feature)
    thresholds = (
        cuts[column, tree.threshold] - np.take(model.scaler.means, column)
    ) / np.take(model.scaler.scales, column)
    return as_rows(
        model_no,
        model.task,
        tree_no,
        tree._replace(threshold=np.where(tree.feature == LEAF, 0, thresholds)),
    )


def _to_model_node_rows(
    model_no: int, _: TrainingTask, tree_no: int, tree: Tree
) -> pa.RecordBatch:
    return _tree_to_rows(tree_no, tree).append_column(
        "model_no", pa.array(np.full(len(tree.feature), model_no, np.int32))
    )


def _to_compact_row(
    model_no: int, task: TrainingTask, tree_no: int, tree: Tree
) -> pa.RecordBatch:
    metadata = {
        "model_no": np.int32([model_no]),
        "tree_no": np.int32([tree_no]),
        "n_nodes": [len(tree.feature)],
    }
    return pa.record_batch(
        metadata | {"packed": [pickle.dumps(_CompactTree.of(tree, len(task.columns)))]}
    )


def _tree_to_rows(tree_no: int, tree: Tree) -> pa.RecordBatch:
    n_nodes, n_outputs = tree.value.shape
    values = pa.ListArray.from_arrays(
        np.arange(n_nodes + 1, dtype=np.int32) * n_outputs, tree.value.ravel()
    )
    key_columns = {
        "tree_no": np.full(n_nodes, tree_no, np.int32),
        "node_no": np.arange(n_nodes),
    }
    return pa.record_batch(key_columns | tree._replace(value=values)._asdict())


def _rows_to_trees(nodes: pa.Table) -> list[Tree]:
    """Rebuild trees from their sorted node rows; the inverse of :func:`_tree_to_rows`."""
    values = (
        nodes["value"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    columns = [
        values if name == "value" else nodes[name].to_numpy() for name in Tree._fields
    ]
    roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)
    return [
        Tree(*(column[start:end] for column in columns))
        for start, end in pairwise([*roots, len(nodes)])
    ]


def _assemble_models(
    nodes: DataFrame, training: TrainingSet, tasks: Sequence[TrainingTask]
) -> list[Model]:
    """Collect the node table and build the models in task order."""
    table = nodes.toArrow().sort_by(
        [(name, "ascending") for name in ("model_no", "tree_no", "node_no")]
    )
    model_nos, starts = np.unique(table["model_no"].to_numpy(), return_index=True)
    return [
        Model(
            tasks[model_no],
            training.classes,
            training.scaler(tasks[model_no].holdout),
            _rows_to_trees(table[start:end]),
        )
        for model_no, (start, end) in zip(model_nos, pairwise([*starts, len(table)]))
    ]
