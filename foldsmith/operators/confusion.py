"""Confusion matrices and derived classification metrics.

The input must have ``true_class`` and ``pred_class``; rows where either is null are ignored. The first
aggregation yields one row per group and class pair, so later steps are cheap regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldsmith.operators.grouping import aggregate

RATES = ("precision", "recall", "f1")


def class_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return counts, precision, recall and F1 for each true or predicted class, treating 0/0 as 0."""
    return _per_class_metrics(predictions, keys).drop("predicted_as")


def group_report(
    predictions: DataFrame, keys: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    """Return one row per group with ``n_rows``, ``accuracy``, precision, recall and F1.

    For binary groups (all classes are 0 or 1), ``precision``, ``recall`` and ``f1`` refer to class 1.
    Otherwise they equal the support-weighted averages in the ``_weighted`` columns. ``classes``
    holds the class report sorted by class; Spark prunes that aggregation if it is not selected.
    ``count_expr`` is the SQL aggregate that counts predictions, e.g. a sum for pre-aggregated input.
    """
    class_struct = "struct(class_no, support, n_predicted, n_correct, precision, recall, f1, predicted_as)"
    group_metrics = aggregate(
        _per_class_metrics(predictions, keys, count_expr),
        keys,
        "sum(support) AS n_rows",
        "sum(n_correct) / sum(support) AS accuracy",
        "every(class_no IN (0, 1)) AS is_binary",
        *(
            f"sum(support * {metric}) / sum(support) AS {metric}_weighted"
            for metric in RATES
        ),
        *(
            f"max(IF(class_no = 1, {metric}, 0D)) AS {metric}_of_one"
            for metric in RATES
        ),
        f"array_sort(collect_list({class_struct}), (a, b) -> int(sign(bigint(a.class_no) - b.class_no))) AS classes",
    )
    return group_metrics.selectExpr(
        *keys,
        "n_rows",
        "accuracy",
        *(
            f"IF(is_binary, {metric}_of_one, {metric}_weighted) AS {metric}"
            for metric in RATES
        ),
        *(f"{metric}_weighted" for metric in RATES),
        "classes",
    )


def confusion_matrix(
    predictions: DataFrame, keys: Sequence[str], classes: Sequence[int] | None = None
) -> DataFrame:
    """Return the count ``n`` for every (true, predicted) class pair, including zero counts.

    The matrix covers ``classes`` if given, otherwise the classes observed in each group.
    """
    matrices = aggregate(
        _confusion_counts(predictions, keys),
        keys,
        "map_from_entries(collect_list(struct(struct(true_class, pred_class), n))) AS cells",
        "array_union(collect_set(true_class), collect_set(pred_class)) AS seen",
    )
    classes_expr = (
        "seen" if classes is None else f"array({', '.join(map(str, classes))})"
    )
    return (
        matrices.selectExpr("*", f"explode({classes_expr}) AS true_class")
        .selectExpr("*", f"explode({classes_expr}) AS pred_class")
        .selectExpr(
            *keys,
            "true_class",
            "pred_class",
            "coalesce(cells[struct(true_class, pred_class)], 0) AS n",
        )
    )


def _confusion_counts(
    predictions: DataFrame, keys: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    valid_predictions = predictions.filter(
        "true_class IS NOT NULL AND pred_class IS NOT NULL"
    )
    return aggregate(
        valid_predictions, [*keys, "true_class", "pred_class"], f"{count_expr} AS n"
    )


def _per_class_metrics(
    predictions: DataFrame, keys: Sequence[str], count_expr: str = "count(*)"
) -> DataFrame:
    pair_counts = _confusion_counts(predictions, keys, count_expr)
    # Each group has few rows, so repartition once for this and any later per-group aggregation.
    pair_counts = pair_counts.repartition(*keys) if keys else pair_counts
    class_counts = aggregate(
        pair_counts.selectExpr(
            "*", "explode(array_distinct(array(true_class, pred_class))) AS class_no"
        ),
        [*keys, "class_no"],
        "sum(IF(true_class = class_no, n, 0)) AS support",
        "sum(IF(pred_class = class_no, n, 0)) AS n_predicted",
        "sum(IF(true_class = pred_class, n, 0)) AS n_correct",
        "map_from_entries(collect_list(IF(true_class = class_no, struct(pred_class, n), NULL))) AS predicted_as",
    )
    return class_counts.selectExpr(
        "*",
        "n_correct / greatest(n_predicted, 1) AS precision",
        "n_correct / greatest(support, 1) AS recall",
        "2 * n_correct / (support + n_predicted) AS f1",
    )
