"""Parquet tables that are written in incremental batches and support concurrent reads.

Each batch is an immutable directory that is published atomically, so write cost is proportional to
batch size and replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from foldsmith.sources.files import Location

_PREFIX = "batch="

# Number of upsert batches between full snapshots, which bounds how many batches a reader must merge.
# Batches before the latest snapshot are no longer read, and a retention policy may delete them.
SNAPSHOT_INTERVAL = 64


@dataclass(frozen=True)
class _BatchTable:
    location: Location
    schema: StructType

    def batches(self) -> list[str]:
        return [
            name.removeprefix(_PREFIX)
            for name in self.location.names()
            if name.startswith(_PREFIX)
        ]

    def _write(
        self, df: DataFrame, batch_id: int | str, partition_by: Sequence[str] = ()
    ) -> bool:
        writer = df.select(*self.schema.names).write.partitionBy(*partition_by)
        return (self.location / f"{_PREFIX}{batch_id}").publish(
            lambda staging: writer.parquet(staging.path)
        )

    def _empty(self) -> DataFrame:
        return self.location.spark.createDataFrame([], self.schema).limit(0)


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        if not self.batches():
            return self._empty()
        return (
            self.location.spark.read.schema(self.schema)
            .parquet(self.location.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame, batch_id: int | str) -> bool:
        """Append a batch unless ``batch_id`` already exists. Return whether it was written."""
        return self._write(df, batch_id, self.partition_by)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose keys are not already in the table."""
        if self.batches():
            existing_keys = self.read().select(*keys).distinct()
            if df.select(*keys).subtract(existing_keys).isEmpty():
                return
            df = df.join(existing_keys, list(keys), "left_anti")
        self.append(df, f"load-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class UpsertTable(_BatchTable):
    """A merge-on-read table that upserts rows by ``keys``. Supports only a single writer."""

    keys: Sequence[str]

    def read(self) -> DataFrame:
        batch_ids = sorted(map(int, self.batches()))
        if not batch_ids:
            return self._empty()
        snapshot_id = batch_ids[-1] - batch_ids[-1] % SNAPSHOT_INTERVAL
        paths = [
            (self.location / f"{_PREFIX}{batch_id}").path
            for batch_id in batch_ids
            if batch_id >= snapshot_id
        ]
        reader = self.location.spark.read.schema(
            StructType([*self.schema, StructField("batch", LongType())])
        )
        versions_df = reader.option("basePath", self.location.path).parquet(*paths)
        return (self._latest(versions_df) if len(paths) > 1 else versions_df).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert ``df`` as ``batch_id`` (by default the next ID), unless that batch already exists."""
        if batch_id is None:
            batch_id = 1 + max(map(int, self.batches()), default=-1)
        if batch_id > 0 and batch_id % SNAPSHOT_INTERVAL == 0:
            existing_df = self.read().withColumn("batch", lit(0))
            df = self._latest(
                df.withColumn("batch", lit(batch_id)).unionByName(existing_df)
            )
        return self._write(df, batch_id)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC) AS age"
        return versions_df.selectExpr("*", row_number_expr).filter("age = 1")
