"""Cross-validation folds, stratified splits and exact-size sampling.

The splitters take rows with a unique ``row_id`` and a ``true_class``. They add ``folds``, an array
with the row's fold in each repeat, so that repeats need no extra shuffles or duplicated rows.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    expr,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    transform,
    xxhash64,
)

from foldsmith.errors import InvalidParametersError
from foldsmith.functions.draws import random_key, random_uniform_per_row
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.operators.order_statistics import value_at_rank
from foldsmith.operators.ordering import with_running_aggregates


@dataclass(frozen=True)
class Splitter(ABC):
    n_folds: int = 5
    n_repeats: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_folds < 2:
            raise InvalidParametersError(
                f"rows must be split into at least 2 groups, not {self.n_folds}"
            )
        if self.n_repeats < 1:
            raise InvalidParametersError(
                f"there must be at least 1 repeat, not {self.n_repeats}"
            )

    @property
    def holdouts(self) -> list[tuple[int, int]]:
        """All (repeat, fold) pairs, ordered by repeat and then by fold."""
        return [
            (repeat, fold)
            for repeat in range(self.n_repeats)
            for fold in range(self.n_folds)
        ]

    @abstractmethod
    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``folds`` column."""

    def _shuffled_places(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_draw", random_key("split", self.seed, "row_id"))
        return _rank_within_class(keyed_df, ["_draw", "row_id"])

    def _deal(self, df: DataFrame, hand: str, seat: str, seats: str) -> DataFrame:
        """Assign folds by block randomisation: each block gives one row to each of the first ``seats`` folds.

        ``hand``, ``seat`` and ``seats`` are SQL expressions for a row's block, its index in the block and the
        block size. Every repeat applies a new affine permutation, index -> a * index + b, to every block. Fold
        sizes are thus exact, and each row's fold is independent between repeats, although rows are ranked once.
        """
        coprimes = [
            factor
            for factor in range(1, self.n_folds)
            if math.gcd(factor, self.n_folds) == 1
        ]
        multiplier = (
            f"array({', '.join(map(str, coprimes))})[int(pmod(draw, {len(coprimes)}))]"
        )
        fold_sql = f"int((IF(_seats = {self.n_folds}, {multiplier}, 1) * _seat + shiftrightunsigned(draw, 32)) % _seats)"
        # Compute the block hash outside the lambda, or Spark would recompute it for every repeat.
        hashes_sql = f"transform(array_repeat(_hand, {self.n_repeats}), (hand, repeat_no) -> xxhash64(hand, repeat_no))"
        folds_sql = f"transform({hashes_sql}, draw -> {fold_sql}) AS folds"
        blocks_df = self._shuffled_places(df).withColumns(
            {
                "_hand": random_key("deal", self.seed, "true_class", expr(hand)),
                "_seat": expr(f"int({seat})"),
                "_seats": expr(seats),
            }
        )
        return blocks_df.select(*df.columns, expr(folds_sql))


@dataclass(frozen=True)
class StratifiedFolds(Splitter):
    """Random folds whose sizes differ by at most one within each class."""

    def assign(self, df: DataFrame) -> DataFrame:
        k = self.n_folds
        return self._deal(
            df, hand=f"_place div {k}", seat=f"_place % {k}", seats=str(k)
        )


FIVE_BY_TWO = StratifiedFolds(n_folds=2, n_repeats=5)


@dataclass(frozen=True)
class StratifiedGroupSplitter(Splitter):
    """Random stratified groups, filled in order with equal chunks of each class; later groups may get fewer rows.

    With a ``ratio`` there are two groups and group 0 gets that fraction of each class; the row count
    of the larger group is rounded up.
    """

    ratio: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.ratio is not None and not 0 < self.ratio < 1:
            raise InvalidParametersError(
                f"the ratio must lie strictly between 0 and 1, not {self.ratio}"
            )
        if self.ratio is not None and self.n_folds != 2:
            raise InvalidParametersError("a ratio divides rows into exactly 2 groups")

    def assign(self, df: DataFrame) -> DataFrame:
        if len(df.select("row_id").take(self.n_folds + 1)) <= self.n_folds:
            raise InvalidParametersError(
                f"{self.n_folds} groups need more than {self.n_folds} rows"
            )
        if self.ratio is not None:
            return self._assign_by_ratio(df)
        chunk_size = f"((_class_size + {self.n_folds - 1}) div {self.n_folds})"
        block_size = (
            f"(_class_size - _place % {chunk_size} + {chunk_size} - 1) div {chunk_size}"
        )
        return self._deal(
            df,
            hand=f"_place % {chunk_size}",
            seat=f"_place div {chunk_size}",
            seats=block_size,
        )

    def _assign_by_ratio(self, df: DataFrame) -> DataFrame:
        """Generate a random key per row and repeat, and assign each class's lowest keys to the larger group.

        The keys are unique, so only the larger group's cutoff key is needed. The cutoffs of all classes
        and repeats are found in the same few passes, without ranking or shuffling any rows.
        """
        ratio = Decimal(str(self.ratio))
        larger_group = int(ratio < Decimal("0.5"))
        larger_size = f"ceil(size * {max(ratio, 1 - ratio)}BD)"
        repeats = sequence(lit(0), lit(self.n_repeats - 1))
        random_keys = transform(
            repeats,
            lambda repeat_no: random_key("ratio", self.seed, repeat_no, "row_id"),
        )
        keyed_df = df.select(
            "true_class", posexplode_outer(random_keys).alias("repeat_no", "draw")
        )
        cutoffs = value_at_rank(
            keyed_df, ["true_class", "repeat_no"], "draw", larger_size
        )
        class_cutoffs = aggregate(
            cutoffs,
            ["true_class"],
            "sort_array(collect_list(struct(repeat_no, draw))).draw AS _cuts",
        )
        lookup_df = class_cutoffs.selectExpr("struct(true_class) AS _class", "_cuts")
        joined_df = join_lookup(
            df.selectExpr("*", "struct(true_class) AS _class"),
            lookup_df,
            ["_class"],
            ["row_id"],
        )
        groups_sql = f"zip_with(_draws, _cuts, (draw, cut) -> IF(draw <= cut, {larger_group}, {1 - larger_group}))"
        return joined_df.withColumn("_draws", random_keys).select(
            *df.columns, expr(groups_sql).alias("folds")
        )


@dataclass(frozen=True)
class OrderedFolds(Splitter):
    """Contiguous, near-equal folds of each class in ``row_id`` order, with the larger folds first."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_repeats != 1:
            raise InvalidParametersError(
                "folds in row order are always the same and cannot be repeated"
            )

    def assign(self, df: DataFrame) -> DataFrame:
        base_size = f"(_class_size div {self.n_folds})"
        n_large_folds = f"(_class_size % {self.n_folds})"
        fold_sql = f"""IF(_place < {n_large_folds} * ({base_size} + 1),
                      _place div ({base_size} + 1),
                      (_place - {n_large_folds}) div {base_size})"""
        return _rank_within_class(df, ["row_id"]).select(
            *df.columns, expr(f"array(int({fold_sql})) AS folds")
        )


@dataclass(frozen=True)
class HashedFolds(Splitter):
    """Approximately balanced folds without a shuffle. Assignments are stable when rows are added or removed."""

    def assign(self, df: DataFrame) -> DataFrame:
        keys = array_repeat(
            random_key("hashed folds", self.seed, "row_id"), self.n_repeats
        )
        folds = transform(
            keys,
            lambda key, repeat: pmod(xxhash64(key, repeat), self.n_folds).cast("int"),
        )
        return df.withColumn("folds", folds)


def sample_exactly(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement by taking the lowest random keys.

    Keys well below the expected cutoff are accepted by a filter. Only the roughly 20 sqrt(size)
    rows near the cutoff are sorted to fill the rest of the sample (Meng 2013).
    """
    n_rows = df.count()
    if not 0 <= size <= n_rows:
        raise InvalidParametersError(f"cannot draw {size} of {n_rows} rows")
    keyed_df = df.withColumn("_draw", n_rows * random_uniform_per_row("sample", seed))
    margin = 10 * math.sqrt(size) + 100
    while True:
        is_accepted = f"_draw < {size - margin}D"
        is_candidate = f"_draw < {size + margin}D"
        n_accepted, n_candidates = keyed_df.selectExpr(
            f"count_if({is_accepted})", f"count_if({is_candidate})"
        ).collect()[0]
        if n_accepted <= size <= n_candidates:
            break
        margin *= 2
    remainder_df = (
        keyed_df.filter(f"{is_candidate} AND NOT {is_accepted}")
        .orderBy("_draw", "row_id")
        .limit(size - n_accepted)
    )
    return keyed_df.filter(is_accepted).unionByName(remainder_df).drop("_draw")


def _rank_within_class(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``_place``, each row's 0-based rank within its class, and ``_class_size``."""
    ranked_df = with_running_aggregates(
        df, ["true_class"], order_by, sums={"_rank": "1"}, totals={"_class_size": "1"}
    )
    return ranked_df.selectExpr("*", "_rank - 1 AS _place")
