"""The valid rows of a dataset, prepared once and shared by all models trained on them."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable
from contextlib import ExitStack, nullcontext
from copy import copy
from functools import cached_property, partial
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat, lit

from foldsmith.errors import InvalidParametersError, UnusableData
from foldsmith.functions.draws import random_key
from foldsmith.functions.sparse import is_sparse
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.order_statistics import value_at_rank
from foldsmith.operators.scaling import (
    Scaler,
    collect_statistics_arrays,
    compute_training_statistics,
)
from foldsmith.operators.splits import Splitter, StratifiedFolds
from foldsmith.runtime import (
    BATCH_BYTES,
    Batches,
    cached,
    local_frame,
    map_batches,
    materialize,
    scale_shuffle_partitions,
)
from foldsmith.sources.datasets import Dataset

T = TypeVar("T")
Holdout = tuple[int, int]

# Fit the scaler on each model's training rows, fit it on all rows, or skip standardisation.
SCALINGS = ("train", "all", "none")

# A target with more distinct values than this session setting is rejected as a likely error, unless classes are specified.
MAX_CLASSES_SETTING = "spark.foldsmith.maxClasses"
DEFAULT_MAX_CLASSES = 1000

BYTES_PER_TASK = 128 * 2**20
MIN_ROWS_PER_TASK = 2000

# Size of a row during a sort, excluding features and folds: its IDs, its class and Spark's internal overhead.
ROW_OVERHEAD_BYTES = 112


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list position."""
    return np.ascontiguousarray(lists.flatten().to_numpy().reshape(len(lists), -1).T)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column. This is the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix), matrix.T.ravel()
    )


def as_sparse_entries(
    listed: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row entry counts, flattened indices and flattened values of a sparse feature column."""
    indices, values = listed.flatten()
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


class TrainingSet:
    """Rows with their fold assignments, materialized to shared storage and cached. Use as a context manager.

    Rows are evenly partitioned and sorted by ``row_id``, so models do not depend on the input's physical
    layout. Recovering from a lost executor takes one partition read and no shuffle.

    Sparse rows stay sparse in ``stored``. They are densified on each read of ``rows``, and the result is never cached.
    """

    def __init__(
        self, data: Dataset, splitter: Splitter | None = None, scaling: str = "train"
    ):
        if scaling not in SCALINGS:
            raise InvalidParametersError(
                f"scaling must be one of {SCALINGS}, not {scaling!r}"
            )
        if not data.target_col:
            raise UnusableData(f"{data.name} has no target to train on")
        self.spark = data.spark
        self.scaling = scaling
        self.splitter = splitter
        self.feature_names = data.feature_names
        self._scanning = data.scanning
        self._lock = threading.RLock()
        self._resources = ExitStack()
        self._prepared: dict[Hashable, Any] = {}

        max_classes = len(data.classes or ()) or int(
            self.spark.conf.get(MAX_CLASSES_SETTING, str(DEFAULT_MAX_CLASSES))
        )
        valid_df = data.compact().select(
            "row_id", "sample_id", "true_class", "features"
        )
        # Cache because fold assignment reads keys and classes several times, and filtering valid rows scans every feature.
        with data.scanning(), cached(valid_df) if splitter else nullcontext():
            row_bytes = (
                "12 * size(features.values)"
                if is_sparse(valid_df)
                else 8 * len(self.feature_names)
            )
            class_sizes = aggregate(
                valid_df,
                ["true_class"],
                "count(*) AS n",
                f"sum({row_bytes}) AS n_bytes",
            ).take(max_classes + 1)
            self.class_counts = {row.true_class: row.n for row in class_sizes}
            if len(self.class_counts) < 2:
                raise UnusableData(
                    f"training needs at least 2 classes among the usable rows of {data.name}"
                )
            if len(self.class_counts) > max_classes:
                raise UnusableData(
                    f"{data.name} has over {max_classes} classes; name them or raise {MAX_CLASSES_SETTING}"
                )
            self.classes = tuple(data.classes or sorted(self.class_counts))
            self.n_rows = sum(self.class_counts.values())
            overhead_bytes = ROW_OVERHEAD_BYTES + (
                4 * splitter.n_repeats if splitter else 0
            )
            self._row_bytes = (
                overhead_bytes + sum(row.n_bytes for row in class_sizes) / self.n_rows
            )
            self.min_partitions = self._partitions_by_size(self.n_rows)
            self.n_partitions = self.partitions_for(self.n_rows)
            self._store(
                self._spread(splitter.assign(valid_df) if splitter else valid_df)
            )

    def __enter__(self) -> TrainingSet:
        self._resources.enter_context(self._scanning())
        if not is_sparse(self.stored):
            self.keep_cached(self.rows)
        return self

    def __exit__(self, *_) -> None:
        self._resources.close()

    def keep_cached(self, frame: DataFrame) -> DataFrame:
        """Cache a DataFrame until the training set's context exits."""
        return self._resources.enter_context(cached(frame))

    def prepared(self, key: Hashable, build: Callable[[], T]) -> T:
        """Return the result of ``build``, memoized by ``key`` so that all models share it."""
        with self._lock:
            if key not in self._prepared:
                self._prepared[key] = build()
            return self._prepared[key]

    def partitions_for(self, n_rows: int) -> int:
        """Return a partition count for ``n_rows`` rows that limits partition size and keeps the cores busy."""
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / MIN_ROWS_PER_TASK),
        )
        return max(self._partitions_by_size(n_rows), parallelism)

    def with_rows(self, df: DataFrame) -> TrainingSet:
        """Return a training set with the same rows and partitioning but different features or folds."""
        training_set = copy(self)
        training_set._resources, training_set._prepared = ExitStack(), {}
        training_set._store(df)
        return training_set

    def with_inner_folds(self, n_folds: int) -> TrainingSet:
        """Return a copy with an independent, stratified fold assignment appended to ``folds``."""
        folds_df = StratifiedFolds(n_folds, seed=-1).assign(
            self.rows.withColumnRenamed("folds", "outer_folds")
        )
        if self.splitter:
            folds_df = folds_df.withColumn(
                "folds", concat("outer_folds", "folds")
            ).drop("outer_folds")
        return self.with_rows(self._spread(folds_df))

    @property
    def all_columns(self) -> tuple[int, ...]:
        return tuple(range(len(self.feature_names)))

    def size_without(self, holdout: Holdout | None) -> float:
        """Estimate the number of training rows after excluding the holdout."""
        return self.n_rows * (1 - 1 / self.splitter.n_folds) if holdout else self.n_rows

    def fit_rows(self, max_rows: int) -> DataFrame:
        """Return all rows, or a seeded stratified sample of about ``max_rows`` with at least one row per class."""
        if self.n_rows <= max_rows:
            return self.rows
        keyed_df = self.rows.withColumn("draw", random_key("fit rows", 0, "row_id"))
        quota = f"greatest(1, size * {max_rows}BD DIV {self.n_rows})"
        cutoffs = value_at_rank(keyed_df, ["true_class"], "draw", quota).collect()
        cutoffs_df = broadcast(
            local_frame(self.spark, cutoffs, "true_class int, last_draw bigint")
        )
        sampled_df = (
            keyed_df.join(cutoffs_df, "true_class")
            .filter("draw <= last_draw")
            .select(*self.rows.columns)
        )
        return self.keep_cached(
            sampled_df.repartition(self.partitions_for(max_rows), "row_id")
        )

    def _partitions_by_size(self, n_rows: int) -> int:
        return math.ceil(n_rows * self._row_bytes / BYTES_PER_TASK)

    def _store(self, df: DataFrame) -> None:
        with scale_shuffle_partitions(self.spark, self.n_rows * self._row_bytes):
            self.stored = self.rows = materialize(df)
        if is_sparse(df):
            schema = self.stored.withColumn(
                "features", lit(None).cast("array<double>")
            ).schema
            self.rows = map_batches(
                self.stored, partial(_densify_features, len(self.feature_names)), schema
            )

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )

    @cached_property
    def overall_scaler(self) -> Scaler:
        return Scaler.fit_sized(self.stored, self.n_rows, len(self.feature_names))

    def scaler(self, holdout: Holdout | None) -> Scaler:
        """Return the feature scaler for a model that holds out the given (repeat, fold)."""
        if self.scaling == "none":
            return Scaler.identity(len(self.feature_names))
        with self._lock:
            use_fold_scaler = self.scaling == "train" and holdout is not None
            return (
                self._fold_scalers[holdout] if use_fold_scaler else self.overall_scaler
            )

    @cached_property
    def _fold_scalers(self) -> dict[Holdout, Scaler]:
        fold_stats_df = collect_statistics_arrays(
            compute_training_statistics(self.rows, self.splitter.n_folds),
            ["repeat_no", "fold"],
        )
        scalers = {
            (row.repeat_no, row.fold): Scaler(row.means, row.scales)
            for row in fold_stats_df.collect()
        }
        if len(scalers) < len(self.splitter.holdouts):
            raise UnusableData(
                "there are so few rows that some fold leaves none to train on"
            )
        return scalers


def _densify_features(width: int, batches: Batches) -> Batches:
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(1 + BATCH_BYTES // (8 * width))
    ):
        lengths, indices, values = as_sparse_entries(batch["features"])
        dense = np.zeros((len(batch), width))
        dense[np.arange(len(batch)).repeat(lengths), indices] = values
        yield batch.set_column(
            batch.schema.get_field_index("features"), "features", as_lists(dense.T)
        )
