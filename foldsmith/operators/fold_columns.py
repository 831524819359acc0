"""Pivot per-fold values to wide format for runs with differing repeats and folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldsmith.functions.names import FOLD_SUFFIX
from foldsmith.operators.grouping import aggregate, join_lookup

# Pack (repeat, fold) into one bigint that sorts by repeat, then fold. It is a cheaper lookup key than a struct.
_FOLD_KEY = "shiftleft(bigint(repeat_no), 32) + fold"


def ordered_folds_sql(holdouts: Sequence[tuple[int, int]]) -> str:
    """Build a SQL aggregate that lists each row's ``fold``, in the order of the given (repeat, fold) pairs.

    Using only counts lets Spark use hash aggregation, whereas collecting lists would sort all rows.
    """
    array_exprs = (
        f"array_repeat({fold}, int(count_if(repeat_no = {repeat} AND fold = {fold})))"
        for repeat, fold in holdouts
    )
    return f"concat({', '.join(array_exprs)})"


def get_fold_columns(df: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return each run's sorted ``fold_keys`` and the matching column name suffixes, ``fold_suffixes``."""
    folds = df.select(*run_keys, "repeat_no", "fold").distinct()
    fold_struct = f"struct({_FOLD_KEY} AS key, format_string('{FOLD_SUFFIX}', fold, repeat_no) AS suffix)"
    folds_by_run = aggregate(
        folds, run_keys, f"sort_array(collect_list({fold_struct})) AS folds"
    )
    return folds_by_run.selectExpr(
        *run_keys, "folds.key AS fold_keys", "folds.suffix AS fold_suffixes"
    )


def pivot_by_fold(
    df: DataFrame,
    fold_columns: DataFrame,
    run_keys: Sequence[str],
    item_keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return one row per run and item, with the mean of ``value_col`` for each of the run's ``fold_columns``.

    ``by_fold`` has a null entry for each fold with no value, ``mean`` averages the ``n_values``
    non-null entries, and ``complete`` indicates whether the item has a row in every fold.
    """
    fold_means = aggregate(
        df, [*run_keys, *item_keys, "repeat_no", "fold"], f"avg({value_col}) AS cell"
    )
    item_stats = aggregate(
        fold_means,
        [*run_keys, *item_keys],
        f"map_from_entries(collect_list(struct({_FOLD_KEY}, cell))) AS cells",
        "count(cell) AS n_values",
        "avg(cell) AS mean",
    )
    return join_lookup(
        item_stats,
        fold_columns.select(*run_keys, "fold_keys"),
        run_keys,
        spread_by=item_keys,
    ).selectExpr(
        *run_keys,
        *item_keys,
        "transform(fold_keys, key -> cells[key]) AS by_fold",
        "n_values",
        "mean",
        "size(cells) = size(fold_keys) AS complete",
    )
