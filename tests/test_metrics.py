"""Tests for metrics against hand-computed values, and for the error bounds of approximate metrics."""

import numpy as np
import pandas as pd
import pytest

from foldsmith.operators import class_curves, curves, thresholds
from foldsmith.operators.metrics import full_metrics
from foldsmith.operators.scaling import Scaler, compute_training_statistics
from foldsmith.operators.scores import mean_scores
from foldsmith.queries import holdout_reports
from foldsmith.runtime import local_frame
from tests.support import to_pandas


def scored(spark, pairs):
    rows = [("run", score, bool(label)) for score, label in pairs]
    return local_frame(spark, rows, "run string, score double, positive boolean")


def test_tied_scores_form_single_curve_point(spark):
    areas = curves.curve_areas(
        scored(spark, [(0.9, 0), (0.9, 1), (0.7, 1), (0.6, 0), (0.5, 1)]), ["run"]
    ).first()
    assert areas.auc_pr == pytest.approx(0.627778, abs=1e-6)
    assert areas.auc_roc == pytest.approx(2.5 / 6)


def test_threshold_sweep_with_no_predicted_positives(spark):
    last = thresholds.threshold_sweep(
        thresholds.bin_counts(scored(spark, [(0.1, 0), (0.2, 1)]), ["run"])
    ).tail(1)[0]
    assert (last.threshold, last.precision, last.recall, last.f_measure) == (
        0.95,
        None,
        0,
        None,
    )


def test_mean_scores_breaks_ties_by_lowest_class(spark):
    df = local_frame(
        spark,
        [(1, [0.1, 0.3, 0.2]), (1, [0.5, 0.3, 0.4])],
        "id int, probs array<double>",
    )
    assert mean_scores(df, ["id"]).first().best_class == 0


def test_metric_names_use_class_labels(spark):
    rows = [(0, 3, 3, [0.8, 0.2]), (0, 3, 7, [0.4, 0.6]), (0, 7, 7, [0.5, 0.5])]
    scores = local_frame(
        spark, rows, "fold int, true_class int, pred_class int, probs array<double>"
    )
    metrics = full_metrics(scores, ["fold"], [3, 7]).first().metrics
    assert (
        metrics["CM_true3_pred7"],
        metrics["CM_true7_pred3"],
        metrics["Support_3"],
    ) == (1, 0, 2)
    assert (metrics["AUC_ROC_7"], metrics["Precision_7"]) == (0.5, 0.5)
    assert metrics["Precision_ave_binary"] == pytest.approx((2 * 1 + 1 * 0.5) / 3)


def test_scale_is_population_stddev_regardless_of_offset(spark):
    values = [(0, 9.0), (1, 1.0), (1, 2.0), (2, 4.0)]
    rows = [([fold], [value, 1e12 + value, 0.1]) for fold, value in values]
    df = local_frame(spark, rows, "folds array<int>, features array<double>")
    train_stats = to_pandas(
        compute_training_statistics(df, 3).where("fold = 0")
    ).sort_values("position")
    assert list(train_stats.scale) == pytest.approx([1.247219, 1.247219, 1], abs=1e-6)
    assert df.select(Scaler.fit(df).standardised([2])).first()[0] == [0.0]


def assert_within_stated_error(approximate, exact, keys):
    approximate, exact = (
        to_pandas(df).set_index(keys).sort_index() for df in (approximate, exact)
    )
    pd.testing.assert_frame_equal(
        approximate[["n_positive", "n_negative"]], exact[["n_positive", "n_negative"]]
    )
    np.testing.assert_allclose(approximate.auc_roc, exact.auc_roc, atol=0.001)
    np.testing.assert_allclose(approximate.auc_pr, exact.auc_pr, atol=0.01)


def test_approximate_auc_on_edge_case_files(spark, made_dir):
    jobs = holdout_reports.approx_curve_areas, holdout_reports.holdout_curve_areas
    assert_within_stated_error(
        *(job(spark, made_dir) for job in jobs), ["folder", "file_name"]
    )


def test_approximate_auc_on_extreme_distributions(spark):
    samples = spark.range(40_000).selectExpr(
        "id", "pmod(xxhash64(id), 1000003) / 1000003 AS u", "id % 3 = 0 AS y"
    )
    scores = samples.selectExpr(
        """stack(4, 'narrow', 0.5 + 1e-9 * (u + 0.3 * int(y)), y,
                    'rare', u + 0.5 * int(id % 400 = 0), id % 400 = 0,
                    'half tied', IF(u < 0.5, 0.7D, u + 0.1 * int(y)), y,
                    'huge', exp(300 * (u + 0.2 * int(y))), y) AS (file, score, positive)"""
    )
    results = curves.approximate_curve_areas(scores, ["file"]), curves.curve_areas(
        scores, ["file"]
    )
    assert_within_stated_error(*results, ["file"])


def test_approximate_quantiles_are_observed_scores_within_rank_error(spark, made_dir):
    scores = pd.read_parquet(f"{made_dir}/holdout_scores.parquet").query(
        "true_class in (0, 1) and 0 <= prob_1 <= 1"
    )
    groups = dict(list(scores.groupby(["folder", "file_name", "true_class"]).prob_1))
    quantiles = holdout_reports.approx_score_quantiles(spark, made_dir).collect()
    assert len(quantiles) == 5 * len(groups)
    for *key, percent, n_rows, score in quantiles:
        values = groups[tuple(key)]
        assert n_rows == len(values) and score in set(values)
        assert (
            100 * (values < score).mean() <= percent + 1
            and 100 * (values <= score).mean() >= percent - 1
        )


@pytest.mark.parametrize("slice_size", [70, 2**20])
def test_packed_auc_matches_row_based_auc(spark, monkeypatch, slice_size):
    """Cover groups with distinct scores, ties, a constant score, a single class and no valid scores."""
    monkeypatch.setattr(class_curves, "SCORES_PER_SLICE", slice_size)
    score = "array(abs(sin(id)), round(abs(sin(id)), 1), 0.5D, abs(cos(id)), double('NaN'))[int(id % 5)]"
    scores = spark.range(0, 1500, 1, 3).selectExpr(
        "nullif(string(id % 5), '1') AS run",
        "IF(id % 97 = 0, NULL, IF(id % 5 = 3 OR hash(id) % 3 = 0, 3, 7)) AS true_class",
        f"IF(id % 89 = 0, array(1.5D), array({score}, IF(id % 2 = 0, 1, -1) * (1 - {score}))) AS probs",
    )
    packed = class_curves.class_curve_areas(scores, ["run"], {0: 3, 1: 7})
    row_based = curves.curve_areas(
        curves.explode_one_vs_rest(scores, ["run"], [3, 7]), ["run", "class_no"]
    )
    results = (
        to_pandas(areas).sort_values(["run", "class_no"], ignore_index=True)
        for areas in (packed, row_based)
    )
    pd.testing.assert_frame_equal(*results, rtol=1e-12, atol=0)


def test_standardising_few_features_uses_codegen(spark, capsys):
    df = spark.range(3).selectExpr("array(double(id), 1e9D + id, -id) AS features")
    scaled = df.select(Scaler([1.0, 1e9, -2.0], [2.0, 0.25, 4.0]).standardised([2, 1]))
    scaled.explain()
    assert "lambda" not in capsys.readouterr().out
    assert [row[0] for row in scaled.collect()] == [[0.5, 0], [0.25, 4], [0, 8]]
