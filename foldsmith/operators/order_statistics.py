"""Exact per-group order statistics, computed without sorting any group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from foldsmith.operators.grouping import LookupTable, aggregate

# Number of bits of the target values resolved in each pass.
DIGIT_BITS = 10

# Once no group has more candidates than this, a final pass resolves all remaining bits.
MAX_SORTED = 2**14


def value_at_rank(
    frame: DataFrame, keys: Sequence[str], value: str, rank: str
) -> DataFrame:
    """Return each group's ``keys`` and its ``rank``-th smallest ``value``, which must be a non-null long column.

    ``rank`` is a 1-based SQL expression that may reference the group's ``size``; groups for which it is out of
    range are omitted. Null keys form their own group.

    Uses radix selection: each pass counts the candidates of all groups by their next digit and keeps only the
    bucket containing the target rank. Only counts are shuffled. Hashed values take two passes for up to
    16 million rows per group, plus one pass for each further factor of a thousand.
    """
    values_df = frame.selectExpr(
        f"struct({', '.join(keys)}) AS group", f"{value} AS value"
    )

    def count_by_prefix(candidates: DataFrame, shift: int) -> DataFrame:
        prefixes = candidates.withColumn("prefix", shiftright("value", shift)).drop(
            "value"
        )
        counts = aggregate(prefixes, prefixes.columns, "count(*) AS n")
        return counts.selectExpr(
            "*", "sum(n) OVER (PARTITION BY group ORDER BY prefix) - n AS n_below"
        )

    shift = 64 - DIGIT_BITS
    counts = count_by_prefix(values_df, shift).selectExpr(
        "*", "sum(n) OVER (PARTITION BY group) AS size"
    )
    counts = counts.selectExpr("*", f"bigint({rank}) AS rank")
    while True:
        target_buckets = counts.filter("n_below < rank AND rank <= n_below + n")
        if shift == 0:
            return target_buckets.selectExpr("group.*", f"prefix AS {value}")
        target_lookup = LookupTable.store(
            target_buckets.selectExpr("group", "prefix", "rank - n_below AS rank", "n")
        )
        prefixed_df = values_df.withColumn("prefix", shiftright("value", shift))
        candidates = target_lookup.select("group", "prefix", "rank").join(
            prefixed_df, ["group", "prefix"], ["value"]
        )
        shift = (
            0
            if target_lookup.frame.filter(f"n > {MAX_SORTED}").isEmpty()
            else max(0, shift - DIGIT_BITS)
        )
        counts = count_by_prefix(candidates, shift)
