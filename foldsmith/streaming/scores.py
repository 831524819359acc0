"""Streaming inference and score aggregation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from foldsmith.learners.store import SavedModel
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.scores import (
    RUN_KEYS,
    SAMPLE_KEYS,
    SCORE_FILE_KEYS,
    labelled_scores,
    two_class_scores,
)
from foldsmith.operators.thresholds import bin_counts, threshold_sweep
from foldsmith.sources.datasets import Dataset
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.stored import AppendTable
from foldsmith.streaming.sinks import LiveTable, computed, start_upsert_stream, start

_LAST_WRITTEN_EXPR = "max(written_at) AS last_written_at"


def predict_stream(
    dataset: Dataset,
    saved_model: SavedModel,
    out: OutputFolder,
    interval: str | None = None,
) -> LiveTable:
    """Deduplicate a streaming dataset by ``row_id`` and score it using the training data's scaling."""
    dataset = dataset.unlabelled().restricted(saved_model.feature_names)

    def score_rows(input_dataset: Dataset) -> DataFrame:
        return saved_model.learner.score(
            input_dataset.usable(), [saved_model.model]
        ).drop("model_no")

    scores_table = AppendTable(out / "scores", score_rows(dataset).schema)
    quarantine_table = AppendTable(out / "quarantine", dataset.rejected().schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df):
            batch_dataset = replace(dataset, cells=batch_df)
            scores_table.append(score_rows(batch_dataset), batch_id)
            quarantine_table.append(batch_dataset.rejected(), batch_id)

    return LiveTable(
        start(dataset.cells.dropDuplicates(["row_id"]), out, write_batch, interval),
        scores_table.read,
    )


def stream_threshold_sweeps(
    holdout_scores_df: DataFrame, out: OutputFolder, interval: str | None = None
) -> LiveTable:
    """Incrementally update each score file's threshold sweep. The state holds 40 counts per file."""
    sweeps_df = threshold_sweep(
        bin_counts(
            labelled_scores(holdout_scores_df), SCORE_FILE_KEYS, _LAST_WRITTEN_EXPR
        )
    )
    return start_upsert_stream(
        sweeps_df, out, "threshold_sweeps", [*SCORE_FILE_KEYS, "step"], interval
    )


def stream_mean_scores(
    fold_scores_df: DataFrame, out: OutputFolder, interval: str | None = None
) -> LiveTable:
    """Update the mean binary classification score per run and sample as folds complete."""
    keys = [*RUN_KEYS, *SAMPLE_KEYS]
    binary_scores_df = two_class_scores(fold_scores_df)
    means_df = aggregate(
        binary_scores_df,
        keys,
        "count(*) AS n_scores",
        "avg(prob_1) AS prob_mean",
        _LAST_WRITTEN_EXPR,
    )
    return start_upsert_stream(means_df, out, "mean_scores", keys, interval)
