"""Standardisation of the ``features`` array by mean and population standard deviation.

A constant feature gets a scale of 1 and its exact value as the mean, so it standardises to 0.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.sparse import is_sparse
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import Batches, map_batches

# Up to this many features are unrolled for code generation. Wider arrays use an interpreted loop.
MAX_WRITTEN_FEATURES = 64

_MEAN_AND_SCALE = (
    "IF(lowest = highest, lowest, mean) AS mean",
    "IF(lowest = highest OR variance = 0, 1D, sqrt(variance)) AS scale",
)

_FOLD_MOMENTS = """repeat_no int, own_fold int, position int, n_rows bigint,
                   mean double, variance double, lowest double, highest double"""


@dataclass(frozen=True)
class Scaler:
    """A mean and a scale for each position of the ``features`` array."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def identity(cls, n_features: int) -> Scaler:
        return cls([0.0] * n_features, [1.0] * n_features)

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler | None:
        """Fit a scaler to ``df``, or return None if it is empty."""
        means, scales = collect_statistics_arrays(
            compute_feature_statistics(df), []
        ).collect()[0]
        return cls(means, scales) if means else None

    @classmethod
    def fit_sized(cls, df: DataFrame, n_rows: int, n_features: int) -> Scaler:
        """Like :meth:`fit`, but uses known row and feature counts to also support sparse features."""
        if not is_sparse(df):
            return cls.fit(df)
        entries = df.selectExpr(
            "features.values", "posexplode(features.indices) AS (entry, position)"
        )
        density = f"(n_rows / {n_rows})"
        implicit_zero = f"IF(n_rows < {n_rows}, 0D, NULL)"
        dense_moments = _value_moments(
            entries.selectExpr("position", "values[entry] AS value"), []
        ).selectExpr(
            "position",
            f"{density} * mean AS mean",
            f"{density} * (variance + ({n_rows} - n_rows) / {n_rows} * mean * mean) AS variance",
            f"least(lowest, {implicit_zero}) AS lowest",
            f"greatest(highest, {implicit_zero}) AS highest",
        )
        means = [0.0] * n_features
        scales = [1.0] * n_features
        for position, mean, scale in dense_moments.selectExpr(
            "position", *_MEAN_AND_SCALE
        ).collect():
            means[position], scales[position] = mean, scale
        return cls(means, scales)

    def standardised(self, positions: Sequence[int] | None = None) -> Column:
        """Return an array column of standardised features, optionally restricted to ``positions``."""
        positions = range(len(self.means)) if positions is None else positions
        if 0 < len(positions) <= MAX_WRITTEN_FEATURES:
            terms = (
                f"(features[{i}] - double('{self.means[i]}')) / double('{self.scales[i]}')"
                for i in positions
            )
            return expr(f"array({', '.join(terms)})")
        stats_json = json.dumps(
            [
                {"at": i, "mean": self.means[i], "scale": self.scales[i]}
                for i in positions
            ]
        )
        stats_sql = f"from_json('{stats_json}', 'array<struct<at: int, mean: double, scale: double>>')"
        return expr(
            f"transform({stats_sql}, entry -> (features[entry.at] - entry.mean) / entry.scale)"
        )


def compute_feature_statistics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and ``scale`` for each group and feature ``position``."""
    return _moments(df, keys).selectExpr(*keys, "position", "n_rows", *_MEAN_AND_SCALE)


def compute_training_statistics(df: DataFrame, n_folds: int) -> DataFrame:
    """Like :func:`compute_feature_statistics`, for the training rows outside each ``fold`` of each ``repeat_no``.

    A single scan computes partial moments per task and fold. The moments of the training folds are then
    pooled around their common mean, which is numerically stable for large values with low variance.
    """
    keys = ["repeat_no", "fold", "position"]
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    training_moments = (
        map_batches(df.select("folds", "features"), _fold_moments, _FOLD_MOMENTS)
        .selectExpr(
            "*", f"explode(array_remove(sequence(0, {n_folds - 1}), own_fold)) AS fold"
        )
        .selectExpr(
            "*", f"sum(n_rows * mean) {window} / sum(n_rows) {window} AS pooled"
        )
    )
    pooled_moments = aggregate(
        training_moments,
        keys,
        "sum(n_rows) AS n_rows",
        "first(pooled) AS mean",
        "sum(n_rows * (variance + pow(mean - pooled, 2))) / sum(n_rows) AS variance",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )
    return pooled_moments.selectExpr(*keys, "n_rows", *_MEAN_AND_SCALE)


def collect_statistics_arrays(
    feature_statistics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per group, with ``means`` and ``scales`` arrays in feature order."""
    entries = aggregate(
        feature_statistics,
        keys,
        "sort_array(collect_list(struct(position, mean, scale))) AS entries",
    )
    return entries.selectExpr(*keys, "entries.mean AS means", "entries.scale AS scales")


def standardise_within(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Standardise the ``features`` column within each group, such as a file."""
    if not keys:
        scaler = Scaler.fit(df)
        return df.withColumn("features", scaler.standardised()) if scaler else df
    joined_df = join_lookup(
        df,
        collect_statistics_arrays(compute_feature_statistics(df, keys), keys),
        keys,
        spread_by=["row_id"],
    )
    standardised = expr(
        "transform(features, (value, at) -> (value - means[at]) / scales[at])"
    )
    return joined_df.withColumn("features", standardised).select(*df.columns)


def _fold_moments(batches: Batches) -> Batches:
    """Compute per-fold moments on NumPy matrices. Using Spark rows would look up every value once per repeat."""
    moments = {}
    for batch in filter(len, batches):
        folds, features = (
            column.flatten().to_numpy().reshape(len(batch), -1).T.copy()
            for column in batch.columns
        )
        for repeat_no, fold_ids in enumerate(folds):
            for fold in np.flatnonzero(np.bincount(fold_ids)):
                key, values = (repeat_no, fold), features.compress(
                    fold_ids == fold, axis=1
                )
                batch_moments = (
                    values.shape[1],
                    values.mean(axis=1),
                    values.var(axis=1),
                    values.min(axis=1),
                    values.max(axis=1),
                )
                moments[key] = (
                    _merge_moments(moments[key], batch_moments)
                    if key in moments
                    else batch_moments
                )
    for key, (n_rows, *feature_stats) in moments.items():
        positions = np.arange(len(feature_stats[0]), dtype=np.int32)
        columns = {
            name: np.full_like(positions, value)
            for name, value in zip(("repeat_no", "own_fold"), key)
        }
        columns |= {"position": positions, "n_rows": np.full(len(positions), n_rows)}
        yield pa.record_batch(
            columns
            | dict(
                zip(
                    ("mean", "variance", "lowest", "highest"), np.float64(feature_stats)
                )
            )
        )


def _merge_moments(*partials: tuple) -> tuple:
    """Merge the row count, mean, variance, minimum and maximum of two partial aggregates (Chan et al., 1979)."""
    counts, means, variances, minima, maxima = zip(*partials)
    weight = counts[1] / sum(counts)
    delta = means[1] - means[0]
    variance = (1 - weight) * (variances[0] + weight * delta**2) + weight * variances[1]
    return (
        sum(counts),
        means[0] + weight * delta,
        variance,
        np.minimum(*minima),
        np.maximum(*maxima),
    )


def _moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _value_moments(
        df.selectExpr(*keys, "posexplode_outer(features) AS (position, value)"), keys
    )


def _value_moments(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        values_df,
        [*keys, "position"],
        "count(*) AS n_rows",
        "avg(value) AS mean",
        "var_pop(value) AS variance",
        "min(value) AS lowest",
        "max(value) AS highest",
    )
