"""Reports on the stored score files of binary holdout runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators import curves, thresholds
from foldsmith.operators.scores import SCORE_FILE_KEYS, labelled_scores
from foldsmith.plans import score_reports
from foldsmith.queries import tables
from foldsmith.queries.tables import Out
from foldsmith.sources.score_files import read_legacy_scores, write_legacy_scores

QUANTILE_PERCENTS = (5, 25, 50, 75, 95)

_IS_PROBABILITY = "score >= 0 AND score <= 1"


def threshold_sweep_holdout(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Write and return the confusion counts and rates at every threshold for each score file."""
    return score_reports.write_group_sweeps(
        _read_holdout_scores(spark, data_dir),
        SCORE_FILE_KEYS,
        tables.output(spark, out),
    )


def threshold_sweep_merged(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Write and return one threshold sweep per folder, pooling all of its score files."""
    return score_reports.write_pooled_sweeps(
        _read_holdout_scores(spark, data_dir), ["folder"], tables.output(spark, out)
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F-measure for each score file."""
    sweep = thresholds.threshold_sweep(
        thresholds.bin_counts(_read_holdout_scores(spark, data_dir), SCORE_FILE_KEYS)
    )
    return thresholds.best_threshold(sweep, SCORE_FILE_KEYS)


def score_histogram_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of scores by class for each score file."""
    probabilities = _read_holdout_scores(spark, data_dir).filter(_IS_PROBABILITY)
    return thresholds.score_histogram(
        thresholds.bin_counts(probabilities, SCORE_FILE_KEYS)
    )


def holdout_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin calibration curve (predicted probability vs. observed positive rate) for each score file."""
    return thresholds.reliability(
        _read_holdout_scores(spark, data_dir).filter(_IS_PROBABILITY), SCORE_FILE_KEYS
    )


def holdout_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall AUC for each score file."""
    return curves.curve_areas(_read_holdout_scores(spark, data_dir), SCORE_FILE_KEYS)


def holdout_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the ROC and precision-recall curves of each score file."""
    return curves.curve_points(_read_holdout_scores(spark, data_dir), SCORE_FILE_KEYS)


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC and precision-recall AUC for each score file, accepting a small error to avoid a sort."""
    return curves.approximate_curve_areas(
        _read_holdout_scores(spark, data_dir), SCORE_FILE_KEYS
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate score quantiles for each file and class."""
    probabilities = _read_holdout_scores(spark, data_dir).filter(_IS_PROBABILITY)
    return curves.score_quantiles(
        probabilities, [*SCORE_FILE_KEYS, "true_class"], QUANTILE_PERCENTS
    )


def legacy_encoding_round_trip(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Write the score files in Windows code page 932 and read them back."""
    folder = tables.output(spark, out)
    write_legacy_scores(tables.read(spark, data_dir, "holdout_scores"), folder)
    return read_legacy_scores(folder)


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(tables.read(spark, data_dir, "holdout_scores"))
