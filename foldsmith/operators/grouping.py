"""Aggregation and join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foldsmith.runtime import materialize, shuffle_partitions, write_scratch

# Maximum Parquet size at which a lookup table is broadcast.
BROADCAST_BYTES = 8 * 2**20


def aggregate(frame: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Group by ``keys`` and apply the SQL aggregate ``expressions``."""
    return frame.groupBy(*keys).agg(*map(expr, expressions))


@dataclass(frozen=True)
class LookupTable:
    """A table with one or a few rows per key, materialized so that its size is known."""

    frame: DataFrame
    is_small: bool

    @classmethod
    def store(cls, frame: DataFrame, broadcast_bytes: int | None = None) -> LookupTable:
        scratch = write_scratch(frame)
        broadcast_threshold = (
            BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        )
        return cls(
            frame.sparkSession.read.schema(frame.schema).parquet(scratch.path),
            scratch.size() <= broadcast_threshold,
        )

    def select(self, *expressions: str) -> LookupTable:
        """Select or rename columns using SQL expressions."""
        return LookupTable(self.frame.selectExpr(*expressions), self.is_small)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join a large ``df`` to this table (inner, left, semi or anti).

        A small table is broadcast to avoid shuffling ``df``. A large one uses a shuffle join, salted
        by the ``spread_by`` columns to distribute each hot key across several tasks.
        Omit ``spread_by`` if the join keys are unique in ``df``.
        """
        if self.is_small:
            return df.join(broadcast(self.frame), list(keys), how)
        if not spread_by:
            return df.join(self.frame, list(keys), how)
        return _salted_join(df, self.frame, list(keys), spread_by, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable` built from ``lookup_df``."""
    return LookupTable.store(lookup_df, broadcast_bytes).join(df, keys, spread_by, how)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    rows_per_partition = df.count() // shuffle_partitions(df.sparkSession) + 1
    salt_counts = aggregate(
        df, keys, f"ceil(count(*) / {rows_per_partition}) AS _salts"
    )
    # Safe to broadcast: a hot key exceeds the average partition size, so there are fewer hot keys than partitions.
    hot_keys = broadcast(materialize(salt_counts.filter("_salts > 1")))
    n_salts = coalesce("_salts", lit(1))
    df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), n_salts)
    )
    salted_lookup_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        df.drop("_salts")
        .join(salted_lookup_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
