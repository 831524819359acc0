"""Ranks and running aggregates within groups of any size.

A window partitioned by a group's keys sorts the whole group in one task. This module samples the data
to detect oversized groups and splits them by sort key into range buckets of roughly equal size.
Each bucket is a separate window partition, and the aggregates of the group's preceding buckets are
merged in afterwards. Sampling only affects load balancing; the result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, from_json, lit, sort_array

from foldsmith.operators.grouping import aggregate
from foldsmith.runtime import shuffle_partitions

BUCKET_COL = "_slice"
BUCKETS_PER_PARTITION = 4
MIN_ROWS_PER_SLICE = 2000

# Sampled points per boundary; higher values give more evenly sized buckets.
OVERSAMPLING = 8

# The n-th row of an input partition is sampled with probability min(1, this / n) and weighted by the inverse.
SAMPLES_PER_PARTITION = 512


def count_bounds_below(
    frame: DataFrame, value: str, bounds: str, max_bounds: int, name: str
) -> DataFrame:
    """Add column ``name`` with the number of entries in the sorted array ``bounds`` that are <= ``value``.

    The binary search is unrolled into one projection per step so that it stays in generated code.
    """
    frame = frame.withColumn(name, lit(0))
    for power in reversed(range(max_bounds.bit_length())):
        step = 2**power
        should_advance = f"get({bounds}, {name} + {step - 1}) <= {value}"
        frame = frame.withColumn(
            name, expr(f"{name} + IF({should_advance}, {step}, 0)")
        )
    return frame


class RangeBoundary(NamedTuple):
    """The lower bound of a bucket: a sampled point as JSON, and the hash of its group keys."""

    point: str
    group: int


@dataclass(frozen=True)
class RangeBuckets:
    """Range boundaries that split groups too large for one task into buckets by sort key.

    There are at most a few boundaries per shuffle partition, regardless of the number of rows and groups.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[RangeBoundary] = ()

    @classmethod
    def sample(
        cls, frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> RangeBuckets:
        """Estimate the boundaries in one pass, collecting a bounded sample without a prior row count.

        Sampled rows are assigned to random bins, and each bin yields its total weight and one point chosen by weight.
        """
        unsplit = cls(keys, order_by)
        max_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(frame.sparkSession)
        row_number = f"monotonically_increasing_id() % {2**33} + 1"
        weighted_df = frame.selectExpr(
            unsplit._point,
            f"greatest(1D, ({row_number}) / {SAMPLES_PER_PARTITION}) AS weight",
        )
        sampled_df = weighted_df.filter("rand(1) * weight < 1").selectExpr(
            "*",
            f"int(rand({2**32}) * {OVERSAMPLING * max_buckets}) AS lot",
            f"ln(1 - rand({2**33})) / weight AS draw",
        )
        bins_df = aggregate(
            sampled_df,
            ["lot"],
            "max_by(_point, draw) AS _point",
            "sum(weight) AS weight",
        )
        # The limit drops no rows; it only lets Spark sort without a shuffle.
        sorted_df = bins_df.orderBy("_point").limit(OVERSAMPLING * max_buckets)
        points = sorted_df.selectExpr(
            "to_json(_point) AS point", "_point._group AS group", "weight"
        ).collect()
        group_sizes: Counter[int] = Counter()
        for point in points:
            group_sizes[point.group] += point.weight
        bucket_size = max(MIN_ROWS_PER_SLICE, group_sizes.total() / max_buckets)
        bucket_ids = [
            n_rows // bucket_size
            for n_rows in accumulate((point.weight for point in points), initial=0)
        ]
        bounds = (
            point
            for point, prev_id, next_id in zip(points[1:], bucket_ids, bucket_ids[1:])
            if prev_id < next_id
        )
        return cls(
            keys,
            order_by,
            [
                RangeBoundary(bound.point, bound.group)
                for bound in bounds
                if group_sizes[bound.group] > bucket_size
            ],
        )

    def number(self, frame: DataFrame) -> DataFrame:
        """Add the bucket ID, from 0 to the number of boundaries. It is non-decreasing in a group's sort order."""
        if not self.cuts:
            return frame.withColumn(BUCKET_COL, lit(0))
        frame = frame.selectExpr("*", self._point)
        point_type = frame.schema["_point"].dataType.simpleString()
        # One JSON literal is far cheaper to build than thousands of struct literals.
        bounds = from_json(
            lit(f"[{','.join(bound.point for bound in self.cuts)}]"),
            f"array<{point_type}>",
        )
        frame = frame.withColumns(
            {"_point": col("_point").cast(point_type), "_cuts": sort_array(bounds)}
        )
        return count_bounds_below(
            frame, "_point", "_cuts", len(self.cuts), BUCKET_COL
        ).drop("_point", "_cuts")

    def cut_groups(self, frame: DataFrame) -> DataFrame:
        """Filter to the groups that contain a bucket boundary."""
        group_hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({bound.group for bound in self.cuts})
        )
        return frame.filter(f"xxhash64({', '.join(self.keys)}) IN ({group_hashes})")

    @property
    def _point(self) -> str:
        return f"struct(xxhash64({', '.join(self.keys)}) AS _group, {', '.join(self.order)}) AS _point"


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    sample_from: DataFrame | None = None,
    carry_from: DataFrame | None = None,
) -> DataFrame:
    """Add per-group window aggregates, sorted ascending by ``order_by``, which must be unique within a group.

    Each mapping goes from an output column name to a SQL expression. ``sums`` and ``maxima``
    cover the rows up to and including the current one; ``totals`` sum over the whole group.
    Summed values must not be null. ``sample_from`` is a cheaper DataFrame to sample, with roughly the same
    distribution of group and sort keys. ``carry_from`` is a cheaper DataFrame with exactly the same aggregates
    for each group and sort key, such as the rows that ``frame`` was aggregated from.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    buckets = RangeBuckets.sample(
        frame if sample_from is None else sample_from, keys, order_by
    )
    bucket_keys = ", ".join([*keys, BUCKET_COL])
    bucket_aggs = {name: f"sum({value})" for name, value in {**sums, **totals}.items()}
    bucket_aggs |= {name: f"max({value})" for name, value in maxima.items()}

    def build_window_exprs(
        aggs: Mapping[str, str], partition_by: str, window_frame: str
    ) -> list[str]:
        window_frames = {name: "" if name in totals else window_frame for name in aggs}
        return [
            f"{agg} OVER (PARTITION BY {partition_by} {window_frames[name]}) AS {name}"
            for name, agg in aggs.items()
        ]

    running_window = f"ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    result = buckets.number(frame).selectExpr(
        "*", *build_window_exprs(bucket_aggs, bucket_keys, running_window)
    )
    if not buckets.cuts:
        return result.drop(BUCKET_COL)

    merge_aggs = {
        name: f"max({name})" if name in maxima else f"sum({name})"
        for name in bucket_aggs
    }
    preceding_window = (
        f"ORDER BY {BUCKET_COL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # Only split groups need carry-over values, so the broadcast has at most two rows per boundary.
    split_groups_df = buckets.number(
        buckets.cut_groups(frame if carry_from is None else carry_from)
    )
    carry_df = (
        aggregate(
            split_groups_df,
            [*keys, BUCKET_COL],
            *(f"{agg} AS {name}" for name, agg in bucket_aggs.items()),
        )
        .selectExpr(
            f"struct({bucket_keys}) AS _part",
            *build_window_exprs(merge_aggs, ", ".join(keys), preceding_window),
        )
        .selectExpr("_part", f"struct({', '.join(bucket_aggs)}) AS _carry")
    )
    return (
        result.selectExpr("*", f"struct({bucket_keys}) AS _part")
        .join(broadcast(carry_df), "_part", "left")
        .selectExpr(
            *(f"`{column}`" for column in frame.columns),
            *(f"{name} + coalesce(_carry.{name}, 0) AS {name}" for name in sums),
            *(f"coalesce(_carry.{name}, {name}) AS {name}" for name in totals),
            *(f"greatest({name}, _carry.{name}) AS {name}" for name in maxima),
        )
    )
