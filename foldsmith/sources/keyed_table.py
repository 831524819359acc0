"""A Parquet table with one row per key, designed for long-term incremental loads by independent writers.

Rows are stored in immutable segments. A numbered manifest lists the segments of each version, and a change
is committed when its manifest is published. Commits are atomic, so an interrupted job loses no committed data.
Writes use optimistic concurrency control: only one writer can commit a given version, and the others
deduplicate their rows against the new segments and retry with the next version.

Compaction merges segments into one that is hash-bucketed by key, so a lookup reads only the buckets of its
keys. Replaced segments are retained for readers that still use them. A retention policy may delete
directories that the latest manifest does not reference.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from foldsmith.sources.files import Location

# A load that pushes the segment count above this limit triggers compaction of the small segments.
MAX_SEGMENTS = 16

BYTES_PER_BUCKET = 64 * 2**20


class Segment(NamedTuple):
    """Segment metadata. ``n_buckets`` is a power of two; ``buckets`` lists the non-empty ones (None if uncompacted)."""

    name: str
    n_bytes: int
    n_buckets: int = 1
    buckets: Sequence[int] | None = None


class Version(NamedTuple):
    number: int
    segments: list[Segment]


@dataclass(frozen=True)
class KeyedTable:
    """An insert-only table with one row per key. Key comparisons are null-safe."""

    location: Location
    schema: StructType
    keys: Sequence[str]

    def latest(self) -> Version:
        """Find the latest version by exponential search. Manifests are consecutive from 1, so no listing is needed."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._manifest(n).exists(),
            )
            - 1
        )
        manifest_entries = (
            json.loads((self._manifest(number) / "segments.json").read_text())
            if number
            else []
        )
        return Version(number, [Segment(**segment) for segment in manifest_entries])

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version, unaffected by later loads and compactions."""
        return self._scan(self.latest().segments)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``."""
        return self._joined(
            self._scan(self.latest().segments, keys_df), keys_df, "left_semi"
        )

    def insert_new(self, df: DataFrame) -> bool:
        """Insert rows with new keys and return whether a segment was committed. Keys must be unique within ``df``."""
        pending_segment, checked_segments = None, []
        while True:
            version = self.latest()
            unchecked_segments = [
                segment
                for segment in version.segments
                if segment not in checked_segments
            ]
            if unchecked_segments:
                df = self._joined(df, self._scan(unchecked_segments, df), "left_anti")
            stale_segment, pending_segment, checked_segments = (
                pending_segment,
                self._write_load(df),
                version.segments,
            )
            if stale_segment:
                self._discard(stale_segment)
            df = self._scan([pending_segment])
            if unchecked_segments and df.isEmpty():
                self._discard(pending_segment)
                return False
            if self._commit(version, [*version.segments, pending_segment]):
                break
        if len(version.segments) >= MAX_SEGMENTS:
            self._merge(
                _select_segments_to_compact([*version.segments, pending_segment])
            )
        return True

    def compact(self) -> None:
        """Merge all segments into one. Safe to run concurrently with loads and lookups."""
        segments = self.latest().segments
        if len(segments) > 1 or any(segment.buckets is None for segment in segments):
            self._merge(segments)

    def _write_load(self, df: DataFrame) -> Segment:
        name = f"load-{uuid.uuid4().hex}"
        df.select(*self._typed(self.schema.names)).write.parquet(
            (self.location / name).path
        )
        return Segment(name, (self.location / name).size())

    def _merge(self, source_segments: Sequence[Segment]) -> None:
        n_buckets = (
            2
            ** (
                sum(source.n_bytes for source in source_segments) // BYTES_PER_BUCKET
            ).bit_length()
        )
        name = f"merged-{uuid.uuid4().hex}"
        df = (
            self._scan(source_segments)
            .withColumn("_bucket", self._bucket(n_buckets))
            .repartitionById(n_buckets, "_bucket")
        )
        segment_dir = self.location / name
        df.sortWithinPartitions("_bucket", *self.keys).write.partitionBy(
            "_bucket"
        ).parquet(segment_dir.path)
        bucket_ids = [
            int(entry.removeprefix("_bucket="))
            for entry in segment_dir.names()
            if entry.startswith("_bucket=")
        ]
        merged_segment = Segment(name, segment_dir.size(), n_buckets, bucket_ids)
        while True:
            version = self.latest()
            remaining_segments = [
                segment
                for segment in version.segments
                if segment not in source_segments
            ]
            if len(remaining_segments) + len(source_segments) != len(version.segments):
                # A concurrent compaction has already replaced at least one source segment.
                self._discard(merged_segment)
                return
            if self._commit(version, [merged_segment, *remaining_segments]):
                return

    def _commit(self, base: Version, segments: Sequence[Segment]) -> bool:
        """Commit ``segments`` as the version after ``base``. Return False if another writer committed it first."""
        payload = json.dumps([segment._asdict() for segment in segments])
        return self._manifest(base.number + 1).publish(
            lambda staging: (staging / "segments.json").write_text(payload)
        )

    def _discard(self, segment: Segment) -> None:
        """Delete an uncommitted segment created by this writer."""
        (self.location / segment.name).discard()

    def _scan(
        self, segments: Sequence[Segment], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read ``segments``. If ``keys_df`` is given, prune the buckets that cannot contain any of its keys."""
        max_buckets = max((segment.n_buckets for segment in segments), default=1)
        required_buckets, paths = range(max_buckets), []
        if keys_df is not None and max_buckets > 1:
            required_buckets = [
                bucket
                for (bucket,) in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        for name, _, n_buckets, buckets in segments:
            if buckets is None:
                paths.append((self.location / name).path)
            else:
                matching_buckets = {
                    bucket % n_buckets for bucket in required_buckets
                }.intersection(buckets)
                paths += [
                    (self.location / name / f"_bucket={bucket}").path
                    for bucket in sorted(matching_buckets)
                ]
        if not paths:
            return self.location.spark.createDataFrame([], self.schema).limit(0)
        return self.location.spark.read.schema(self.schema).parquet(*paths)

    def _joined(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        keys_df = right_df.select(struct(*self._typed(self.keys)).alias("_key"))
        return left_df.join(
            keys_df, struct(*self._typed(self.keys)) == col("_key"), how
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._typed(self.keys)), lit(n_buckets)).cast("int")

    def _typed(self, names: Sequence[str]) -> list[Column]:
        return [
            col(name).cast(self.schema[name].dataType.simpleString()).alias(name)
            for name in names
        ]

    def _manifest(self, number: int) -> Location:
        return self.location / "_versions" / f"{number:012d}"


def _select_segments_to_compact(segments: Sequence[Segment]) -> list[Segment]:
    """Select the two smallest segments, then any no larger than the running total, to limit write amplification."""
    first, second, *larger = sorted(segments, key=lambda segment: segment.n_bytes)
    selected_segments = [first, second]
    for segment in larger:
        if segment.n_bytes <= sum(selected.n_bytes for selected in selected_segments):
            selected_segments.append(segment)
    return selected_segments
