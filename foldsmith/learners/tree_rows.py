"""Training rows for tree learners, binned by Spark and cached in blocks on the executors.

Matrices have one row per feature and one column per data row.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.functions.draws import splitmix64_mix
from foldsmith.learners.training import TrainingSet, as_matrix
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.ordering import with_running_aggregates
from foldsmith.runtime import Batches, cached, map_batches


class Block(NamedTuple):
    """A batch of rows. ``keys`` seed all random sampling of each row, and ``codes`` holds the feature bin indices.

    ``margins`` has one row per boosted ensemble being trained.
    """

    keys: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    margins: np.ndarray


def unpack_blocks(batches: Batches) -> Iterator[Block]:
    return (
        pickle.loads(packed)
        for batch in batches
        for packed in batch["packed"].to_pylist()
    )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data. Each row of ``blocks`` holds one pickled :class:`Block` in its ``packed`` column.

    A value's bin index is the number of its feature's bin edges (``cuts``) below it. Unused edges are infinite.
    """

    blocks: DataFrame
    cuts: np.ndarray
    n_rows: int
    n_partitions: int

    @classmethod
    def of(cls, training_set: TrainingSet, max_rows: int, max_bins: int) -> BinnedRows:
        """Bin a training set. Binning does not use labels, so all folds and candidates share the result."""

        def build() -> BinnedRows:
            df = training_set.fit_rows(max_rows)
            n_rows = min(training_set.n_rows, max_rows)
            bin_edges = find_bin_edges(df, max_bins)
            blocks_df = map_batches(
                df.drop("sample_id"), partial(_pack_blocks, bin_edges), "packed binary"
            )
            return cls(
                training_set.keep_cached(blocks_df),
                bin_edges,
                n_rows,
                training_set.partitions_for(n_rows),
            )

        return training_set.prepared((cls, max_rows, max_bins), build)

    @property
    def n_bins(self) -> int:
        return self.cuts.shape[1]


def find_bin_edges(df: DataFrame, max_bins: int) -> np.ndarray:
    """Return bin edges midway between each feature's distinct values, or at exact quantiles if there are over ``max_bins``."""
    values_df = df.selectExpr("posexplode_outer(features) AS (feature, value)")
    with cached(
        aggregate(values_df, ["feature", "value"], "count(*) AS n")
    ) as counts_df:
        sums = {"place": "1", "through": "n"}
        totals = {"n_values": "1", "n_rows": "n"}
        binned_df = with_running_aggregates(
            counts_df, ["feature"], ["value"], sums=sums, totals=totals
        ).selectExpr(
            "feature",
            "value",
            f"IF(n_values <= {max_bins}, place, (through - n) * {max_bins} DIV n_rows) AS bin",
        )
        bin_ranges = aggregate(
            binned_df,
            ["feature", "bin"],
            "min(value) AS lowest",
            "max(value) AS highest",
        ).toArrow()
    bin_ranges = bin_ranges.sort_by([("feature", "ascending"), ("bin", "ascending")])
    feature, bin_min, bin_max = (
        bin_ranges[name].to_numpy() for name in ("feature", "lowest", "highest")
    )
    bin_index = np.arange(len(feature)) - feature.searchsorted(feature)
    lower_bins = np.flatnonzero(np.diff(feature) == 0)
    bin_edges = np.full((feature[-1] + 1, bin_index.max() + 1), np.inf)
    bin_edges[feature[lower_bins], bin_index[lower_bins]] = (
        bin_max[lower_bins] / 2 + bin_min[lower_bins + 1] / 2
    )
    return bin_edges


def _pack_blocks(cuts: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        codes = [
            edges.searchsorted(values)
            for edges, values in zip(cuts, as_matrix(batch["features"]))
        ]
        folds = (
            as_matrix(batch["folds"])
            if "folds" in batch.schema.names
            else np.zeros((0, len(batch)), int)
        )
        block = Block(
            splitmix64_mix(batch["row_id"].to_numpy().view(np.uint64)),
            np.array(codes, np.min_scalar_type(cuts.shape[1] - 1)),
            batch["true_class"].to_numpy(),
            folds.astype(np.min_scalar_type(folds.max(initial=0))),
            np.zeros((0, len(batch))),
        )
        yield pa.record_batch({"packed": [pickle.dumps(block)]})
