"""Score validation and per-sample averaging across cross-validation repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr

from foldsmith.functions.numbers import TIE_DECIMALS, array_argmax
from foldsmith.operators.fold_columns import pivot_by_fold
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.ordering import with_running_aggregates

RUN_KEYS = ("dataset", "learner")
FOLD_KEYS = (*RUN_KEYS, "repeat_no", "fold")
SAMPLE_KEYS = ("sample_id", "true_class")
SCORE_FILE_KEYS = ("folder", "file_name")


def labelled_scores(scores: DataFrame, score_col: str = "prob_1") -> DataFrame:
    """Keep class 0 or 1 rows with a numeric ``score_col``; add ``score`` and ``positive`` for curves and sweeps."""
    valid_df = scores.filter(
        f"true_class IN (0, 1) AND {score_col} IS NOT NULL AND NOT isnan({score_col})"
    )
    return valid_df.selectExpr(
        "*", f"{score_col} AS score", "true_class = 1 AS positive"
    )


def two_class_scores(fold_scores: DataFrame) -> DataFrame:
    """Keep class 0 or 1 rows with a sample ID and exactly two valid probabilities; add the second as ``prob_1``."""
    valid_df = fold_scores.filter(
        """sample_id IS NOT NULL AND true_class IN (0, 1) AND size(probs) = 2
           AND get(probs, 0) BETWEEN 0 AND 1 AND get(probs, 1) BETWEEN 0 AND 1"""
    )
    return valid_df.selectExpr("*", "probs[1] AS prob_1")


def valid_scores(fold_scores: DataFrame, min_classes: int) -> DataFrame:
    """Keep rows with a sample ID, a label and at least ``min_classes`` probabilities, all within [0, 1]."""
    return fold_scores.filter(
        f"""sample_id IS NOT NULL AND true_class IS NOT NULL AND size(probs) >= {min_classes}
            AND forall(probs, p -> p >= 0 AND p <= 1)"""
    )


def mean_two_class_scores(fold_scores: DataFrame) -> DataFrame:
    """Compute each sample's mean probability of class 1, for use in curves and threshold sweeps."""
    mean_sql = f"round(avg(prob_1), {TIE_DECIMALS}) AS prob_mean"
    return labelled_scores(
        aggregate(two_class_scores(fold_scores), [*RUN_KEYS, *SAMPLE_KEYS], mean_sql),
        "prob_mean",
    )


def mean_scores(
    scores: DataFrame, keys: Sequence[str], n_classes: int | None = None
) -> DataFrame:
    """Compute ``n_scores``, the element-wise ``prob_means`` and their argmax ``best_class`` for each group.

    Each position is averaged over the rows that have it. Unless ``n_classes`` is given, an extra scan
    finds the maximum array length first, so that a single aggregation can average all positions.
    """
    if n_classes is None:
        n_classes = scores.selectExpr("max(size(probs))").collect()[0][0] or 1
    means_sql = ", ".join(
        f"avg(get(probs, {position}))" for position in range(n_classes)
    )
    return (
        aggregate(
            scores, keys, "count(*) AS n_scores", f"array({means_sql}) AS prob_means"
        )
        .withColumn("prob_means", array_compact("prob_means"))
        .withColumn(
            "best_class", expr(f"transform(prob_means, p -> round(p, {TIE_DECIMALS}))")
        )
        .withColumn("best_class", array_argmax("best_class"))
    )


def wide_scores(binary_scores: DataFrame, fold_columns: DataFrame) -> DataFrame:
    """Pivot to one row per sample, with its ``scores`` for each of the run's ``fold_columns`` and their mean."""
    pivoted_df = pivot_by_fold(
        binary_scores, fold_columns, RUN_KEYS, SAMPLE_KEYS, "prob_1"
    )
    return pivoted_df.selectExpr(
        *RUN_KEYS, *SAMPLE_KEYS, "by_fold AS scores", "mean AS prob_mean"
    )


def number_samples(samples: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each run, ordered by sample ID as a string and then by class."""
    return with_running_aggregates(samples, RUN_KEYS, SAMPLE_KEYS, sums={"row_no": "1"})
