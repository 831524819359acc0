"""Evaluation metrics, their averages across folds, and comparisons between runs.

Metrics are stored as a map from report column name to value, so runs with different numbers of
classes can share a schema and still be aligned by metric name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.names import SEARCHED_SUFFIX
from foldsmith.functions.numbers import TIE_DECIMALS
from foldsmith.operators.class_curves import class_curve_areas
from foldsmith.operators.confusion import RATES, class_report, group_report
from foldsmith.operators.curves import curve_areas, explode_one_vs_rest
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.scores import FOLD_KEYS, RUN_KEYS

# Column names in metric reports; %d is a placeholder for the class label.
HEADLINE_NAMES = {
    "accuracy": "Accuracy",
    "precision": "Precision_ave_binary",
    "recall": "Recall_ave_binary",
    "f1": "F1measure_ave_binary",
}
AREA_NAMES = {"auc_pr": "AUC_PR_%d", "auc_roc": "AUC_ROC_%d"}
CLASS_NAMES = {
    "precision": "Precision_%d",
    "recall": "Recall_%d",
    "f1": "F1measure_%d",
    "support": "Support_%d",
}
CELL_NAME = "CM_true%d_pred%d"


def metric_names(classes: Sequence[int], include_auc: bool = True) -> list[str]:
    """Return the metric column names for ``classes``, in report order."""
    auc_names = [name % label for label in classes for name in AREA_NAMES.values()]
    return [
        *HEADLINE_NAMES.values(),
        *(auc_names if include_auc else []),
        *(name % label for name in CLASS_NAMES.values() for label in classes),
        *(
            CELL_NAME % (actual, predicted)
            for actual in classes
            for predicted in classes
        ),
    ]


def with_metric_map(report: DataFrame) -> DataFrame:
    """Add a ``metrics`` map to a group report: overall metrics, per-class metrics and confusion matrix counts."""
    overall_sql = ", ".join(
        _metric_entry_sql(f"'{name}'", column)
        for column, name in HEADLINE_NAMES.items()
    )
    class_sql = ", ".join(
        _metric_entry_sql(f"format_string('{name}', c.class_no)", f"c.{column}")
        for column, name in CLASS_NAMES.items()
    )
    cell_sql = _metric_entry_sql(
        f"format_string('{CELL_NAME}', c.class_no, p)", "coalesce(c.predicted_as[p], 0)"
    )
    all_classes_sql = f"flatten(transform(classes, c -> concat(array({class_sql}), transform(classes.class_no, p -> {cell_sql}))))"
    return report.selectExpr(
        "*",
        f"map_from_entries(concat(array({overall_sql}), {all_classes_sql})) AS metrics",
    )


def full_metrics(
    scores: DataFrame, keys: Sequence[str], classes: Sequence[int]
) -> DataFrame:
    """Compute ``n_rows`` and the ``metrics`` map, including AUCs, for each group of scored rows."""
    entries_sql = ", ".join(
        _metric_entry_sql(f"format_string('{name}', class_no)", column)
        for column, name in AREA_NAMES.items()
    )
    class_auc_df = class_curve_areas(scores, keys, dict(enumerate(classes)))
    auc_df = aggregate(
        class_auc_df,
        keys,
        f"map_from_entries(flatten(collect_list(array({entries_sql})))) AS areas",
    )
    metrics_df = with_metric_map(group_report(scores, keys))
    return metrics_df.join(auc_df, list(keys)).selectExpr(
        *keys, "n_rows", "map_concat(metrics, areas) AS metrics"
    )


def mean_metrics(fold_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average each entry of ``metrics`` over the folds in which it is defined."""
    entries = fold_metrics.selectExpr(*keys, "explode(metrics) AS (metric, value)")
    means = aggregate(entries, [*keys, "metric"], "avg(value) AS value")
    return aggregate(
        means, keys, "map_from_entries(collect_list(struct(metric, value))) AS metrics"
    )


def run_summaries(fold_reports: DataFrame) -> DataFrame:
    """Build one cumulative summary row per run from its per-fold group reports."""
    summary_names = aggregate(
        fold_reports,
        RUN_KEYS,
        "concat(dataset, '_mean_cv', count(DISTINCT fold)) AS summary_name",
        "count(*) AS n_folds",
    )
    return summary_names.join(
        mean_metrics(with_metric_map(fold_reports), RUN_KEYS), list(RUN_KEYS)
    )


def class_metric_means(fold_scores: DataFrame) -> DataFrame:
    """Average each run's per-class metrics over the folds where the class is present and the metric is defined."""
    valid_df = fold_scores.filter("true_class IS NOT NULL AND pred_class IS NOT NULL")
    keys = [*FOLD_KEYS, "class_no"]
    fold_metrics = class_report(valid_df, FOLD_KEYS).join(
        curve_areas(explode_one_vs_rest(valid_df, FOLD_KEYS), keys), keys, "left"
    )
    mean_exprs = (
        f"avg({column}) AS {column}" for column in ("support", *RATES, "auc_roc")
    )
    return aggregate(
        fold_metrics, [*RUN_KEYS, "class_no"], "count(*) AS n_folds", *mean_exprs
    )


def leaderboard(fold_scores: DataFrame) -> DataFrame:
    """Rank the learners of each dataset by mean F1 across folds; ties share a rank."""
    runs = aggregate(
        group_report(fold_scores, FOLD_KEYS),
        RUN_KEYS,
        "count(*) AS n_folds",
        f"round(avg(f1), {TIE_DECIMALS}) AS f1_mean",
        f"round(stddev_pop(f1), {TIE_DECIMALS}) AS f1_deviation",
        "avg(accuracy) AS accuracy_mean",
    )
    return runs.selectExpr(
        "*", "rank() OVER (PARTITION BY dataset ORDER BY f1_mean DESC) AS place"
    )


def compare_search_to_baseline(fold_scores: DataFrame) -> DataFrame:
    """Compare the mean F1 of each baseline run with the matching run on the features selected by the search.

    The latter is also emitted under its baseline's dataset name, so the scores are scanned only once.
    """
    runs = aggregate(group_report(fold_scores, FOLD_KEYS), RUN_KEYS, "avg(f1) AS f1")
    suffix = f"concat('{SEARCHED_SUFFIX}', learner)"
    baseline_name = f"IF(endswith(dataset, {suffix}), left(dataset, length(dataset) - length({suffix})), NULL)"
    stacked_df = runs.selectExpr(
        "learner",
        f"stack(2, dataset, f1, NULL, {baseline_name}, NULL, f1) AS (dataset, before, after)",
    )
    paired_df = aggregate(
        stacked_df.filter("dataset IS NOT NULL"),
        RUN_KEYS,
        "max(before) AS f1_before",
        "max(after) AS f1_after",
    )
    return paired_df.dropna().withColumn(
        "gain", expr(f"round(f1_after - f1_before, {TIE_DECIMALS})")
    )


def _metric_entry_sql(name: str, value: str) -> str:
    return f"named_struct('name', {name}, 'value', double({value}))"
