"""Reports on the stored scores and feature importances of cross-validation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from foldsmith.functions.names import fold_suffix
from foldsmith.operators import (
    confusion,
    curves,
    importance,
    metrics,
    scores,
    thresholds,
)
from foldsmith.operators.fold_columns import get_fold_columns
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.scores import FOLD_KEYS, RUN_KEYS, SAMPLE_KEYS
from foldsmith.plans import score_reports, summary
from foldsmith.queries import tables
from foldsmith.queries.tables import Out
from foldsmith.runtime import materialize

# Runs completed before this timestamp belong to the initial load of the summary table.
FIRST_LOAD_CUTOFF = "2024-03-15 00:00:00Z"


def fold_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each fold."""
    return confusion.confusion_matrix(_read_fold_scores(spark, data_dir), FOLD_KEYS)


def fold_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class support, precision, recall and F1 for each fold."""
    return confusion.class_report(_read_fold_scores(spark, data_dir), FOLD_KEYS).drop(
        "n_correct"
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise accuracy, precision, recall and F1 for each fold."""
    fold_name = concat("dataset", fold_suffix()).alias("fold_name")
    report = confusion.group_report(_read_fold_scores(spark, data_dir), FOLD_KEYS)
    return report.select(*FOLD_KEYS, fold_name, "n_rows", "accuracy", *confusion.RATES)


def fold_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-rest ROC and precision-recall AUC for each class and fold."""
    return curves.curve_areas(
        curves.explode_one_vs_rest(_read_fold_scores(spark, data_dir), FOLD_KEYS),
        [*FOLD_KEYS, "class_no"],
    )


def cv_class_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-class metrics across the folds of each run."""
    return metrics.class_metric_means(_read_fold_scores(spark, data_dir))


def cv_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's mean out-of-fold probabilities and most probable class."""
    return scores.mean_scores(
        scores.valid_scores(_read_fold_scores(spark, data_dir), min_classes=2),
        [*RUN_KEYS, *SAMPLE_KEYS],
    )


def rescore_multiclass_summary(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Recompute each multiclass run's metrics, using the argmax of each sample's mean scores as its prediction."""
    mean_scores = scores.mean_scores(
        scores.valid_scores(_read_fold_scores(spark, data_dir), min_classes=3),
        [*RUN_KEYS, *SAMPLE_KEYS],
    )
    return score_reports.rescore(
        mean_scores.withColumnRenamed("best_class", "pred_class"),
        RUN_KEYS,
        tables.output(spark, out),
    )


def threshold_sweep_cv(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Write and return a threshold sweep over the per-sample mean scores of each binary run."""
    mean_scores = scores.mean_two_class_scores(_read_fold_scores(spark, data_dir))
    return score_reports.write_group_sweeps(
        mean_scores, RUN_KEYS, tables.output(spark, out)
    )


def cv_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F-measure for each binary run, without using test data."""
    mean_scores = scores.mean_two_class_scores(_read_fold_scores(spark, data_dir))
    return thresholds.best_threshold(
        thresholds.threshold_sweep(thresholds.bin_counts(mean_scores, RUN_KEYS)),
        RUN_KEYS,
    )


def score_histogram_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of per-sample mean scores by class for each binary run."""
    mean_scores = scores.mean_two_class_scores(_read_fold_scores(spark, data_dir))
    return thresholds.score_histogram(thresholds.bin_counts(mean_scores, RUN_KEYS))


def cv_scores_wide_export(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Export each binary run in wide format, with one row per sample and one score column per fold."""
    wide_scores = score_reports.export_wide_scores(
        _read_fold_scores(spark, data_dir), tables.output(spark, out)
    )
    return wide_scores.select(*RUN_KEYS, *SAMPLE_KEYS, "row_no", "scores", "prob_mean")


def summary_table_append(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Append two loads to the summary table, replaying the second to exercise idempotency, and return the table."""
    folder = tables.output(spark, out)
    valid_predictions = _read_fold_scores(spark, data_dir).filter(
        "true_class IS NOT NULL AND pred_class IS NOT NULL"
    )
    load_assignments = aggregate(
        valid_predictions,
        RUN_KEYS,
        f"IF(max(written_at) < TIMESTAMP '{FIRST_LOAD_CUTOFF}', 1, 2) AS due_in",
    )
    run_summaries = materialize(
        metrics.run_summaries(
            materialize(confusion.group_report(valid_predictions, FOLD_KEYS))
        ).join(load_assignments, list(RUN_KEYS))
    )
    for load_no in (1, 2, 2):
        summary.append_summaries(
            run_summaries.filter(f"due_in = {load_no}"), folder, "cv", load_no
        )
    metric_exprs = (
        f"metrics['{name}'] AS {column}"
        for column, name in metrics.HEADLINE_NAMES.items()
    )
    return (
        summary.summary_table(folder)
        .read()
        .selectExpr(*RUN_KEYS, "load_no", "summary_name", "n_folds", *metric_exprs)
    )


def learner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the learners evaluated on each dataset by mean F1."""
    return metrics.leaderboard(_read_fold_scores(spark, data_dir))


def search_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's F1 gain over its baseline when using only the features selected by the search."""
    return metrics.compare_search_to_baseline(_read_fold_scores(spark, data_dir))


def importance_means(spark: SparkSession, data_dir: str, out: Out = None) -> DataFrame:
    """Export and return the mean importance of each feature reported by every fold of its run."""
    fold_importances = tables.read(spark, data_dir, "fold_importances")
    mean_importances = score_reports.export_importances(
        fold_importances, tables.output(spark, out)
    )
    return mean_importances.select(*RUN_KEYS, "feature", "n_values", "importance_mean")


def prune_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features each run retains at the two pruning thresholds."""
    fold_importances = tables.read(spark, data_dir, "fold_importances")
    return importance.select_features_by_importance(
        importance.mean_importances(
            fold_importances, get_fold_columns(fold_importances, RUN_KEYS)
        )
    )


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "fold_scores")
