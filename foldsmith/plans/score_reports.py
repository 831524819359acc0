"""Batch reports on the scores and feature importances saved by any number of previous runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    map_keys,
    map_values,
    transform,
)

from foldsmith.functions.csv_text import quote_cell
from foldsmith.functions.names import folder_label
from foldsmith.operators.confusion import RATES, group_report
from foldsmith.operators.fold_columns import get_fold_columns
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.importance import mean_importances
from foldsmith.operators.metrics import with_metric_map
from foldsmith.operators.scores import (
    RUN_KEYS,
    SAMPLE_KEYS,
    number_samples,
    two_class_scores,
    wide_scores,
)
from foldsmith.operators.thresholds import bin_counts, threshold_sweep
from foldsmith.runtime import materialize
from foldsmith.sources.csv_files import REPORT_NAME_COL, write_small_reports
from foldsmith.sources.outputs import OutputFolder

# Maps threshold sweep columns to their report headers.
SWEEP_NAMES = {
    "threshold": "threshold",
    "accuracy": "Accuracy",
    "precision": "precision",
    "recall": "recall",
    "specificity": "specificity",
    "f_measure": "F-measure",
    "tp": "CM_true1_pred1",
    "fn": "CM_true1_pred0",
    "fp": "CM_true0_pred1",
    "tn": "CM_true0_pred0",
}

SCORE_FILE_ENDING = "prob.csv"


def format_sweep_report(
    sweep: DataFrame, file_name: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the sweep columns under their report headers and add a ``file_name`` column."""
    alias_exprs = (f"{column} AS `{header}`" for column, header in SWEEP_NAMES.items())
    return sweep.withColumn("file_name", file_name).selectExpr(
        *keys, "file_name", *alias_exprs
    )


def write_group_sweeps(
    scores: DataFrame, keys: Sequence[str], out: OutputFolder
) -> DataFrame:
    """Run a threshold sweep for each group of labelled scores and write one report per group."""
    return _write_sweeps(bin_counts(scores, keys), keys, concat_ws("/", *keys), out)


def write_pooled_sweeps(
    scores: DataFrame, keys: Sequence[str], out: OutputFolder
) -> DataFrame:
    """Like :func:`write_group_sweeps`, but for multi-file groups, whose file stems are concatenated into ``merged_name``."""
    stems_sql = f"transform(sort_array(collect_set(file_name)), name -> substring_index(name, '{SCORE_FILE_ENDING}', 1))"
    merged_names = aggregate(
        scores.select(*keys, "file_name").distinct(),
        keys,
        f"array_join({stems_sql}, '_') AS merged_name",
    )
    return _write_sweeps(
        merged_names.join(bin_counts(scores, keys), list(keys)),
        keys,
        col("merged_name"),
        out,
    )


def rescore(
    predictions: DataFrame, keys: Sequence[str], out: OutputFolder
) -> DataFrame:
    """Write one row of metrics per group of predictions and return the per-class metrics."""
    out.begin("rescore", {"by": keys})
    report = out.table(
        "rescored", lambda: with_metric_map(group_report(predictions, keys))
    )
    weighted_cols = [f"{rate}_weighted" for rate in RATES]
    values = concat(map_values("metrics"), array(*weighted_cols))
    lines = report.select(
        *keys, "n_rows", _format_csv_line(concat_ws("_", *keys), values)
    )
    headers = report.select(
        *keys,
        concat(lit(["index"]), map_keys("metrics"), lit(weighted_cols)).alias("names"),
    )
    out.ragged_csv("eva_rescored", lines, headers, keys, ["n_rows"])
    return report.selectExpr(*keys, "inline(classes)", "accuracy", "f1_weighted").drop(
        "predicted_as"
    )


def export_wide_scores(fold_scores: DataFrame, out: OutputFolder) -> DataFrame:
    """Write each binary classification run with one row per sample, sorted by ID, and one column per fold."""
    out.begin("wide_scores", {"by": RUN_KEYS})
    binary_scores = two_class_scores(fold_scores)
    fold_columns = materialize(get_fold_columns(binary_scores, RUN_KEYS))
    samples = materialize(wide_scores(binary_scores, fold_columns))
    values = expr(
        "array_prepend(CAST(array_append(scores, prob_mean) AS array<string>), string(true_class))"
    )
    lines = samples.select(
        *RUN_KEYS, *SAMPLE_KEYS, _format_csv_line(col("sample_id"), values)
    )
    headers = _fold_headers(fold_columns, SAMPLE_KEYS, "prob_1", "prob_mean")
    out.ragged_csv("prob_mean", lines, headers, RUN_KEYS, SAMPLE_KEYS)
    return number_samples(samples)


def export_importances(fold_importances: DataFrame, out: OutputFolder) -> DataFrame:
    """Write and return each run's per-fold and mean importances, excluding features with incomplete results."""
    out.begin("importances", {"by": RUN_KEYS})
    fold_columns = materialize(get_fold_columns(fold_importances, RUN_KEYS))
    means = out.table(
        "importance_means",
        lambda: mean_importances(fold_importances, fold_columns).filter("complete"),
    )
    lines = means.select(
        *RUN_KEYS,
        "feature",
        _format_csv_line(
            col("feature"), array_append("by_fold", col("importance_mean"))
        ),
    )
    headers = _fold_headers(fold_columns, ["variable"], "importance", "importance_mean")
    out.ragged_csv("imp_mean", lines, headers, RUN_KEYS, ["feature"])
    return means


def _write_sweeps(
    counts: DataFrame, keys: Sequence[str], file_name: Column, out: OutputFolder
) -> DataFrame:
    out.begin("sweep", {"by": keys})
    sweep = threshold_sweep(out.table("bin_counts", lambda: counts))
    report = format_sweep_report(
        sweep.withColumn(REPORT_NAME_COL, folder_label(*keys)),
        file_name,
        [REPORT_NAME_COL],
    )
    (out / "confusion_matrix").publish(
        lambda staging_dir: write_small_reports(report, staging_dir.path, ["threshold"])
    )
    return sweep


def _format_csv_line(row_name: Column, values: Column) -> Column:
    """Build a CSV ``line`` from a row name followed by numeric values, which need no quoting."""
    return concat_ws(
        ",", quote_cell(row_name), array_join(values.cast("array<string>"), ",", "")
    ).alias("line")


def _fold_headers(
    fold_columns: DataFrame, key_cols: Sequence[str], prefix: str, mean_col: str
) -> DataFrame:
    fold_names = transform("fold_suffixes", lambda suffix: concat(lit(prefix), suffix))
    return fold_columns.select(
        *RUN_KEYS,
        concat(lit(list(key_cols)), fold_names, lit([mean_col])).alias("names"),
    )
