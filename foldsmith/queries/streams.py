"""Streaming jobs that process all available data in their source table and then stop.

Rerunning a job with the same ``out`` folder processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.learners.store import SavedModel
from foldsmith.operators.scores import SCORE_FILE_KEYS
from foldsmith.plans.prediction import train_model
from foldsmith.queries import tables
from foldsmith.queries.tables import Out
from foldsmith.streaming.files import ingest_stream
from foldsmith.streaming.scores import (
    stream_mean_scores,
    stream_threshold_sweeps,
    predict_stream,
)
from foldsmith.streaming.searches import stream_best_results, follow_progress


def stream_predict(spark: SparkSession, data_dir: str, out: Out = None) -> DataFrame:
    """Score each incoming row exactly once with a saved logistic regression model."""
    folder = tables.output(spark, out, resume=True)
    model = SavedModel.load(
        train_model(tables.binary_train(spark, data_dir), "logistic", folder)
    )
    features_ddl = ", ".join(f"`{name}` double" for name in model.feature_names)
    schema = f"row_id bigint, sample_id string, sent_at timestamp, {features_ddl}"
    stream_df = tables.read_stream(spark, data_dir, "unlabelled_rows", schema)
    scores_df = predict_stream(
        tables.to_dataset(stream_df, "unlabelled_rows", extras=["sent_at"]),
        model,
        folder,
    ).final()
    return scores_df.selectExpr(
        "row_id", "sample_id", "sent_at", "probs[1] AS prob_1", "pred_class"
    )


def stream_best_search_result(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return the best logged result for each running search."""
    return stream_best_results(
        tables.read_stream(spark, data_dir, "search_log"), tables.output(spark, out)
    ).final()


def stream_search_progress(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return hourly trial counts and fitness for each running search."""
    return follow_progress(
        tables.read_stream(spark, data_dir, "search_log"), tables.output(spark, out)
    ).final()


def stream_threshold_sweep(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Compute the threshold sweep for each score file incrementally as it is written."""
    sweeps = stream_threshold_sweeps(
        tables.read_stream(spark, data_dir, "holdout_scores"), tables.output(spark, out)
    )
    return sweeps.final().select(
        *SCORE_FILE_KEYS, "step", "tp", "fn", "fp", "tn", "f_measure", "last_written_at"
    )


def stream_cv_mean_scores(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return each sample's mean score across completed folds."""
    return stream_mean_scores(
        tables.read_stream(spark, data_dir, "fold_scores"), tables.output(spark, out)
    ).final()


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Ingest incoming CSV files and count files, records and malformed lines per dataset and day."""
    return ingest_stream(
        tables.read_stream(spark, data_dir, "csv_files"), tables.output(spark, out)
    ).final()
