"""Count pairs of frequency ranks by direct addressing.

The co-occurrence matrix is split into tiles. Ranks are ordered by frequency, so most occurrences fall into the
few tiles near the origin, which are counted in dense arrays without sorting or hashing pairs. The remaining
tiles are sparse and are counted as sorted coordinate lists.

Tiles are hashed into buckets (the ``lane`` column). A task emits one packed row of counts per bucket, and each
bucket's rows are summed by tree aggregation, so frequent pairs cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldsmith.functions.draws import splitmix64_mix
from foldsmith.llm.arrays import unflatten_bytes
from foldsmith.runtime import Batches, map_batches, shuffle_partitions

TILE_SIZE = 512
CELLS_PER_TILE = TILE_SIZE * TILE_SIZE

# A tile is counted in a dense array if it has at least one entry per this many cells.
CELLS_PER_ENTRY = 8

# Target number of pairs that a task counts at a time, and target total per bucket.
PAIRS_PER_STEP = 2**20
PAIRS_PER_LANE = 2**21

# Approximate number of partial counts merged at each node of the aggregation tree.
FAN_IN = 1024

_PACKED_SCHEMA = "lane long, branch long, tiles binary, cells binary, counts binary"
_PACKED_DTYPES = {"tiles": np.int64, "cells": np.int32, "counts": np.int64}

Pairs = tuple[np.ndarray, np.ndarray]


class TileCounts(NamedTuple):
    """Counts per distinct pair. A tile id packs its row into the high 32 bits and its column into the low 32."""

    tiles: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_pairs(cls, left: np.ndarray, right: np.ndarray) -> TileCounts:
        tiles = (left // TILE_SIZE).astype(np.int64) << 32 | right // TILE_SIZE
        return cls._tally(
            tiles,
            (left % TILE_SIZE).astype(np.int32) * TILE_SIZE + right % TILE_SIZE,
            None,
        )

    @classmethod
    def total(cls, partials: Iterable[TileCounts]) -> TileCounts:
        """Sum any number of partial counts, using memory bounded by a small multiple of the result size."""
        buffer, n_merged, n_pending = [], 0, 0
        for partial_counts in partials:
            buffer.append(partial_counts)
            if (n_pending := n_pending + len(partial_counts.cells)) > max(
                PAIRS_PER_STEP, n_merged
            ):
                buffer = [cls._tally(*map(np.concatenate, zip(*buffer)))]
                n_merged, n_pending = len(buffer[0].cells), 0
        return (
            buffer[0]
            if len(buffer) == 1
            else cls._tally(*map(np.concatenate, zip(*buffer)))
        )

    @classmethod
    def _tally(
        cls, tiles: np.ndarray, cells: np.ndarray, weights: np.ndarray | None
    ) -> TileCounts:
        tile_idx, tiles = pd.factorize(tiles)
        is_dense = (
            np.bincount(tile_idx, minlength=len(tiles)) * CELLS_PER_ENTRY
            >= CELLS_PER_TILE
        )
        dense_first = np.argsort(~is_dense, kind="stable")
        addresses = np.argsort(dense_first)[tile_idx] * CELLS_PER_TILE + cells
        in_dense = is_dense[tile_idx]

        dense_counts = np.bincount(
            addresses[in_dense], None if weights is None else weights[in_dense]
        )
        dense_addresses = np.flatnonzero(dense_counts)
        if weights is None:
            sparse_addresses, sparse_counts = np.unique(
                addresses[~in_dense], return_counts=True
            )
        else:
            sparse_addresses, inverse = np.unique(
                addresses[~in_dense], return_inverse=True
            )
            sparse_counts = np.bincount(inverse, weights[~in_dense])

        slot, cells = np.divmod(
            np.concatenate([dense_addresses, sparse_addresses]), CELLS_PER_TILE
        )
        counts = np.concatenate([dense_counts[dense_addresses], sparse_counts]).astype(
            np.int64
        )
        return cls(tiles[dense_first][slot], cells.astype(np.int32), counts)

    def take(self, indices: np.ndarray) -> TileCounts:
        return TileCounts(*(column[indices] for column in self))

    def pairs(self) -> Pairs:
        row, column = np.divmod(self.cells, TILE_SIZE)
        return (self.tiles >> 32) * TILE_SIZE + row, (
            self.tiles & 0xFFFFFFFF
        ) * TILE_SIZE + column


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> pa.Array:
    """Encode each pair as a 16-byte key. Keys are little-endian because Arrow hashes big-endian integers poorly."""
    return unflatten_bytes(
        np.column_stack([left, right]).astype("<i8").ravel().view(np.uint8),
        16 * np.arange(len(left) + 1),
    )


def count_frequent_pairs(
    df: DataFrame,
    pairs_of: Callable[[pa.RecordBatch], Pairs],
    max_pairs: int,
    min_count: int,
) -> DataFrame:
    """Return ``left``, ``right``, ``key`` and the count ``a`` for pairs that occur at least ``min_count`` times.

    ``max_pairs`` is an upper bound on the total number of occurrences; it only affects partitioning.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    n_lanes = n_partitions * max(
        1, math.ceil(max_pairs / PAIRS_PER_LANE / n_partitions)
    )

    def repartition_counts(counts: DataFrame, n_branches: int) -> DataFrame:
        counts = counts.withColumn("branch", col("branch") % n_branches)
        partition_id = expr(f"int((lane + branch) % {n_partitions})")
        return counts.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "lane", "branch"
        )

    counts = map_batches(
        df, partial(_count_partition, pairs_of, n_lanes), _PACKED_SCHEMA
    )
    n_branches = math.ceil(max_pairs / PAIRS_PER_STEP)
    while (n_branches := math.ceil(n_branches / FAN_IN)) > 1:
        counts = map_batches(
            repartition_counts(counts, n_branches),
            partial(_merge_partial_counts, n_lanes),
            _PACKED_SCHEMA,
        )
    filter_frequent = partial(_filter_frequent_pairs, min_count)
    return map_batches(
        repartition_counts(counts, 1),
        filter_frequent,
        "left long, right long, key binary, a long",
    )


def _count_partition(
    pairs_of: Callable[[pa.RecordBatch], Pairs], n_lanes: int, batches: Batches
) -> Batches:
    for left, right in map(pairs_of, batches):
        n_chunks = max(1, round(len(left) / PAIRS_PER_STEP))
        for chunk in zip(
            np.array_split(left, n_chunks), np.array_split(right, n_chunks)
        ):
            yield _pack_by_bucket(
                TileCounts.of_pairs(*chunk), n_lanes, TaskContext.get().partitionId()
            )


def _pack_by_bucket(counts: TileCounts, n_lanes: int, branch: int) -> pa.RecordBatch:
    bucket = (splitmix64_mix(counts.tiles.view(np.uint64)) % np.uint64(n_lanes)).astype(
        np.min_scalar_type(n_lanes)
    )
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = np.append(starts, len(bucket))
    packed = {
        name: unflatten_bytes(values.view(np.uint8), offsets * values.itemsize).cast(
            pa.binary()
        )
        for name, values in counts.take(order)._asdict().items()
    }
    return pa.record_batch(
        {"lane": bucket[starts], "branch": np.full(len(starts), branch), **packed}
    )


def _totals(batches: Batches) -> Iterator[tuple[int, TileCounts]]:
    """Yield the branch and summed counts for each run of rows with the same ``lane`` and ``branch``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, branch), run in groupby(rows, itemgetter("lane", "branch")):
        partials = (
            TileCounts(
                *(
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _PACKED_DTYPES.items()
                )
            )
            for row in run
        )
        yield branch, TileCounts.total(partials)


def _merge_partial_counts(n_lanes: int, batches: Batches) -> Batches:
    return (
        _pack_by_bucket(total, n_lanes, branch) for branch, total in _totals(batches)
    )


def _filter_frequent_pairs(min_count: int, batches: Batches) -> Batches:
    for _, total in _totals(batches):
        frequent = total.take(total.counts >= min_count)
        left, right = frequent.pairs()
        keys = encode_pair_keys(left, right).cast(pa.binary())
        yield pa.record_batch(
            {"left": left, "right": right, "key": keys, "a": frequent.counts}
        )
