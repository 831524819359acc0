"""Test the built-in evaluation jobs and their reports against brute-force references or holdout accuracy."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from foldsmith.errors import OutputExistsError, UnusableData
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.metrics import metric_names
from foldsmith.plans.evaluation import evaluate_holdout
from foldsmith.plans.summary import summary_table
from foldsmith.queries import evaluations, get_jobs, tables
from foldsmith.sources.outputs import OutputFolder
from tests.brute_force import (
    feature_names,
    fit_linear,
    fit_sigmoid,
    forest_probs,
    predict_holdout_probs,
    predict_linear_probs,
    compute_roc_auc,
    sigmoid,
    standardised,
    usable,
)
from tests.support import JobResults, get_file_mtimes, read_report, to_pandas


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("evaluations")


@pytest.fixture(scope="module")
def results(spark, made_dir, folder):
    return JobResults(spark, made_dir, folder, ahead=get_jobs("evaluations"))


@pytest.fixture(scope="module")
def train(made_dir):
    return usable(made_dir, "binary_train", 2)


@pytest.fixture(scope="module")
def held_out(made_dir):
    return usable(made_dir, "binary_test", 2)


def test_binary_logistic_holdout_matches_reference(results, train, held_out):
    scores = results["holdout_evaluate_binary"]
    assert list(scores.row_id) == list(held_out.row_id) and list(
        scores.sample_id
    ) == list(held_out.sample_id)
    np.testing.assert_allclose(
        scores.prob_1, predict_holdout_probs(train, held_out)[:, 1], atol=1e-8
    )
    assert (scores.pred_class == (scores.prob_1 > 0.5)).all()


def test_holdout_reports(results, folder, made_dir, train, held_out):
    scores = results["holdout_evaluate_binary"]
    prefix = f"{folder}/holdout_evaluate_binary/binary_test_LOGISTIC"
    metrics = read_report(f"{prefix}eva.csv")
    assert list(metrics) == ["index", *metric_names([0, 1])] and list(
        metrics["index"]
    ) == ["binary_test"]
    assert metrics.Accuracy[0] == pytest.approx(
        (scores.pred_class == scores.true_class).mean()
    )
    assert metrics.AUC_ROC_1[0] == pytest.approx(
        compute_roc_auc(scores.true_class, scores.prob_1)
    )
    assert set(read_report(f"{prefix}imp.csv").variable) == {
        *feature_names(train),
        "intercept",
    }
    assert sorted(read_report(f"{prefix}prob.csv").prob_1) == pytest.approx(
        sorted(scores.prob_1)
    )
    sweep = read_report(f"{prefix}confusion_matrix.csv").set_index("threshold")
    assert len(sweep) == 19 and sweep.CM_true1_pred1[0.5] == metrics.CM_true1_pred1[0]
    assert (
        read_report(f"{prefix}score_histogram.csv").n_class_1.sum()
        == held_out.true_class.sum()
    )

    quarantine = pd.read_parquet(f"{prefix}_holdout/quarantine")
    n_input = sum(
        len(pd.read_parquet(f"{made_dir}/{name}.parquet"))
        for name in ("binary_train", "binary_test")
    )
    assert len(quarantine) == n_input - len(train) - len(held_out)
    assert set(quarantine.reason) == {"bad_target", "bad_feature"}
    assert set(
        map(tuple, quarantine.bad_features[quarantine.reason == "bad_feature"])
    ) == {("f_x2",)}


@pytest.mark.parametrize(
    ("job", "table", "k"),
    [("binary", "binary_train", 2), ("multiclass", "multi_rows", 5)],
)
def test_cross_validation_matches_per_fold_refit(
    results, folder, made_dir, job, table, k
):
    rows = usable(made_dir, table, k)
    mean_scores = results[f"cv_evaluate_{job}"]
    scores = pd.read_parquet(folder / f"cv_evaluate_{job}/{table}_LOGISTIC_cv/scores")
    expected = np.zeros((len(rows), k))
    for _, fold in scores.groupby(["repeat_no", "fold"]):
        test_mask = rows.row_id.isin(fold.row_id)
        expected[test_mask] += (
            predict_holdout_probs(rows[~test_mask], rows[test_mask], k) / 20
        )
    assert (
        list(mean_scores.row_id) == list(rows.row_id)
        and (mean_scores.n_scores == 20).all()
    )
    if k == 2:
        np.testing.assert_allclose(mean_scores.prob_mean, expected[:, 1], atol=1e-7)
    else:
        np.testing.assert_allclose(
            np.stack(mean_scores.prob_means), expected, atol=1e-7
        )
        assert list(mean_scores.pred_class) == list(expected.argmax(axis=1))


def test_cross_validation_reports(results, folder, train):
    prefix = f"{folder}/cv_evaluate_binary/binary_train_LOGISTIC"
    wide = read_report(f"{prefix}prob_mean.csv", dtype={"sample_id": str})
    per_fold = wide.filter(like="_seed")
    assert list(per_fold)[4:6] == [
        "prob_1_cv4_seed0",
        "prob_1_cv0_seed1",
    ] and per_fold.shape == (len(train), 100)
    assert (per_fold.count(axis=1) == 20).all() and np.allclose(
        per_fold.mean(axis=1), wide.prob_mean
    )
    assert wide.sample_id.dropna().is_monotonic_increasing
    coefficients = read_report(f"{prefix}imp_mean.csv")
    assert np.allclose(
        coefficients.filter(like="_seed").mean(axis=1), coefficients.importance_mean
    )
    metrics = read_report(f"{prefix}eva_mean.csv").iloc[0]
    assert metrics["index"] == "binary_train_mean_cv5"
    assert metrics.Support_1 == pytest.approx(train.true_class.sum() / 5)

    predictions = results["cv_evaluate_multiclass"]
    rescored = read_report(
        folder / "cv_evaluate_multiclass/multi_rows_LOGISTICeva_rescored.csv"
    )
    assert rescored.Accuracy[0] == pytest.approx(
        (predictions.pred_class == predictions.true_class).mean()
    )


def test_two_fold_split_swaps_train_and_test(results, folder, train):
    fold_metrics = results["cv_evaluate_divided"].set_index(["repeat_no", "group_no"])
    scores = pd.read_parquet(
        folder / "cv_evaluate_divided/binary_train_LOGISTIC_cv/scores"
    )
    assert len(fold_metrics) == 10 and fold_metrics.auc_roc.nunique() > 2
    for key, group in scores.groupby(["repeat_no", "fold"]):
        test_mask = train.row_id.isin(group.row_id)
        metrics = fold_metrics.loc[key]
        probs = predict_holdout_probs(train[~test_mask], train[test_mask])[:, 1]
        assert (metrics.n_train, metrics.n_test) == (
            (~test_mask).sum(),
            test_mask.sum(),
        )
        assert metrics.n_positive == (train.true_class.sum() + 1 - key[1]) // 2
        assert metrics.auc_roc == pytest.approx(
            compute_roc_auc(train.true_class[test_mask], probs)
        )


@pytest.mark.parametrize(
    "job",
    ["forest_holdout_binary", "boosting_holdout_binary", "kernel_svm_holdout_binary"],
)
def test_binary_learners_generalise(results, held_out, job):
    scores = results[job]
    assert (
        list(scores.row_id) == list(held_out.row_id)
        and scores.prob_1.between(0, 1).all()
    )
    assert compute_roc_auc(scores.true_class, scores.prob_1) > 0.82
    assert abs(scores.prob_1.mean() - scores.true_class.mean()) < 0.08
    assert (scores.prob_1.groupby(held_out.f_noise).nunique() == 1).all()


@pytest.mark.parametrize(
    "job", ["holdout_evaluate", "boosting_holdout", "kernel_svm_holdout"]
)
def test_multiclass_learners_generalise(results, made_dir, job):
    scores = results[f"{job}_multiclass"]
    probs = np.stack(scores.probs)
    assert list(scores.row_id) == list(usable(made_dir, "multi_rows", 5, "test").row_id)
    assert (
        probs.shape[1] == 5 and probs.min() >= 0 and np.allclose(probs.sum(axis=1), 1)
    )
    assert (scores.pred_class == scores.true_class).mean() > 0.75


def test_accuracy_on_larger_dataset(spark, larger_dir, tmp_path):
    min_aucs = {
        "forest_holdout_binary": 0.83,
        "boosting_holdout_binary": 0.87,
        "kernel_svm_holdout_binary": 0.84,
    }
    min_accuracies = {
        "holdout_evaluate_multiclass": 0.75,
        "boosting_holdout_multiclass": 0.78,
        "kernel_svm_holdout_multiclass": 0.70,
    }
    job_results = JobResults(
        spark, larger_dir, tmp_path, ahead=min_aucs | min_accuracies
    )
    for job, threshold in min_aucs.items():
        assert (
            compute_roc_auc(job_results[job].true_class, job_results[job].prob_1)
            >= threshold
        )
        assert (
            abs(job_results[job].prob_1.mean() - job_results[job].true_class.mean())
            <= 0.08
        )
    for job, threshold in min_accuracies.items():
        assert (
            job_results[job].pred_class == job_results[job].true_class
        ).mean() >= threshold


def test_random_forest_correlates_with_exact_reference(results, made_dir, train):
    x, x_test = (
        rows[feature_names(train)].to_numpy(float)
        for rows in (train, usable(made_dir, "unlabelled_rows"))
    )
    expected = forest_probs(x, train.true_class.to_numpy(), x_test)
    assert np.corrcoef(results["score_unlabelled_test"].prob_1, expected)[0, 1] > 0.98


def test_unlabelled_rows_are_ranked_by_true_odds(results, folder, made_dir):
    rows = usable(made_dir, "unlabelled_rows")
    scores = results["score_unlabelled_test"]
    assert list(scores.row_id) == list(rows.row_id) and list(scores.file_name) == list(
        rows.file_name
    )
    assert (
        scores.prob_1.rank().corr((2.2 * rows.f_x2 + 1.6 * rows.f_x10**2).rank()) > 0.8
    )
    report_files = {
        path.name for path in (folder / "score_unlabelled_test").glob("*.csv")
    }
    assert report_files == {"unlabelled_rows_RFimp.csv", "unlabelled_rows_RFprob.csv"}
    assert not (folder / "score_unlabelled_test/evamean_summary").exists()


def test_learners_are_compared_on_the_same_folds(results, folder, train):
    comparison = results["compare_learners_cv"].set_index("learner")
    assert (
        set(comparison.index) == {"logistic", "rf", "xgb", "svm"}
        and comparison.auc_roc.between(0.75, 0.97).all()
    )
    assert (comparison.n_folds == 10).all() and (
        comparison.n_scores == 5 * len(train)
    ).all()
    columns = ["row_id", "repeat_no", "fold"]
    folds = pd.concat(
        pd.read_parquet(path, columns=columns)
        for path in folder.glob("compare_learners_cv/*/scores")
    )
    assert (folds.value_counts() == 4).all()


def test_low_importance_features_are_pruned(results, folder, made_dir):
    ranking = results["importance_prefilter"].set_index("feature")
    assert (
        ranking.n_models == 10
    ).all() and ranking.importance_mean.sum() == pytest.approx(1)
    assert set(ranking.importance_mean.nlargest(3).index) == {
        "f_x2",
        "f_x10",
        "f_twice",
    }
    assert list(ranking.index[~ranking.kept]) == ["f_flat"]
    pruned = read_report(folder / "importance_prefilter/binary_train_imp.csv")
    assert list(pruned) == [
        "sample_id",
        "f_x2",
        "f_x10",
        "f_noise",
        "f_twice",
        "f_month",
        "true_class",
    ]
    assert len(pruned) == len(pd.read_parquet(f"{made_dir}/binary_train.parquet"))
    assert list(
        read_report(folder / "importance_prefilter/binary_test_imp.csv")
    ) == list(pruned)
    assert (
        list(
            read_report(folder / "importance_prefilter/strict/unlabelled_rows_imp.csv")
        )
        == list(pruned)[:-1]
    )


def test_saved_model_contains_weights_and_scaling(results, train):
    saved = results["train_and_save_model"].set_index("feature")
    names = feature_names(train)
    weights = fit_linear(standardised(train, train), train.true_class)
    np.testing.assert_allclose(
        saved.coefficient[[*names, "intercept"]], weights, atol=1e-7
    )
    np.testing.assert_allclose(saved["mean"][names], train[names].mean())
    assert (
        list(saved.feature_no[names]) == list(range(len(names)))
        and (saved.n_train == len(train)).all()
    )
    assert (saved.scale["f_flat"], saved.coefficient["f_flat"]) == (1, 0)


def test_multiclass_coefficients(results, made_dir):
    rows = usable(made_dir, "multi_rows", 5, "train")
    weights = (
        results["logistic_coefficients_multiclass"]
        .pivot(index="class_no", columns="feature")
        .coefficient
    )
    expected = [
        fit_linear(standardised(rows, rows), rows.true_class == label)
        for label in range(5)
    ]
    np.testing.assert_allclose(
        weights[[*feature_names(rows), "intercept"]], expected, atol=1e-7
    )


def test_prediction_standardises_each_file_separately(results, folder, made_dir, train):
    rows = usable(made_dir, "unlabelled_rows")
    scores = results["load_model_and_predict"]
    assert list(scores.row_id) == list(rows.row_id)
    for _, group in rows.groupby("file_name"):
        expected = predict_linear_probs(
            standardised(train, train), train.true_class, standardised(group, group)
        )
        np.testing.assert_allclose(
            scores.prob_1[group.index], expected[:, 1], atol=1e-8
        )
    report = read_report(
        folder
        / "load_model_and_predict/unlabelled_rows_LOGISTIC_predict.csv/name=big.csv"
    )
    assert sorted(report.predict) == sorted(
        scores.pred_class[scores.file_name == "big.csv"]
    )


def test_saved_multiclass_model_ignores_target_column(results, made_dir):
    rows = usable(made_dir, "multi_rows", 5, "train")
    test_rows = usable(made_dir, "multi_rows", role="test")
    expected = predict_linear_probs(
        standardised(rows, rows), rows.true_class, standardised(test_rows, test_rows), 5
    )
    scores = results["load_model_predict_multiclass"]
    np.testing.assert_allclose(scores.filter(like="prob_"), expected, atol=1e-8)
    assert list(scores.pred_class) == list(expected.argmax(axis=1))


def test_batch_tolerates_invalid_runs_and_is_idempotent(
    spark, results, folder, made_dir
):
    runs = results["batch_evaluate_datasets"].sort_values("run_id", ignore_index=True)
    assert (
        list(runs.status)
        == ["done"] * 3 + ["bad_params"] * 2 + ["bad_learner"] * 2 + ["no_data"] * 3
    )
    assert (runs.accuracy[:3] > 0.9).all() and runs.accuracy[3:].isna().all()
    assert (
        runs.n_train[0] == runs.n_test[2] > 100
        and list(runs.n_train[8:]) == [2, 0]
        and runs.n_test[7] == 0
    )

    out = OutputFolder(spark, str(folder / "batch_evaluate_datasets"))
    mtimes_before = get_file_mtimes(out.path)
    rerun = to_pandas(evaluations.batch_evaluate_datasets(spark, made_dir, out.path))
    pd.testing.assert_frame_equal(rerun.sort_values("run_id", ignore_index=True), runs)
    assert (
        get_file_mtimes(out.path) == mtimes_before
        and summary_table(out).read().count() == 3
    )


def test_uneven_splits_match_per_group_refit(results, train):
    scores = results["cv_evaluate_uneven_split"]
    groups = np.stack(scores.group_nos)
    expected = np.zeros(len(train))
    assert list(scores.row_id) == list(train.row_id) and set(scores.n_scores) == {20}
    for test_mask in (
        groups[:, repeat] == group for repeat in range(20) for group in (0, 1)
    ):
        expected[test_mask] += (
            predict_holdout_probs(train[~test_mask], train[test_mask])[:, 1] / 20
        )
    np.testing.assert_allclose(scores.prob_mean, expected, atol=1e-7)
    for class_groups in (groups[train.true_class == label] for label in (0, 1)):
        assert set((class_groups == 0).sum(axis=0)) == {-(-7 * len(class_groups) // 10)}


def test_calibration_fits_sigmoid_on_out_of_fold_margins(
    results, folder, train, held_out
):
    rows = results["calibrate_on_held_out_margins"]
    oof, test = (rows[rows.file_role == role] for role in ("train", "test"))
    assert (list(oof.row_id), list(test.row_id)) == (
        list(train.row_id),
        list(held_out.row_id),
    )
    sizes = pd.crosstab(oof.true_class, oof.fold)
    assert (
        list(sizes) == list(range(5))
        and np.ptp(sizes.to_numpy(), axis=1).max() <= 1
        and test.fold.isna().all()
    )
    assert (
        compute_roc_auc(oof.true_class, oof.margin)
        < compute_roc_auc(test.true_class, test.margin) + 0.04
    )

    slope, intercept = fit_sigmoid(oof.margin, oof.true_class == 1)
    np.testing.assert_allclose(
        rows.prob_1, sigmoid(slope * rows.margin + intercept), atol=1e-6
    )
    np.testing.assert_allclose(
        results["kernel_svm_holdout_binary"].prob_1, test.prob_1, atol=1e-9
    )
    report_dir = folder / "calibrate_on_held_out_margins/binary_test_SVM_calibration"
    assert len(read_report(report_dir / "prob.csv")) == len(test)
    assert read_report(report_dir / "reliability.csv").n_rows.sum() == len(rows)


def test_saved_workflow_imputes_training_means_and_scores_all_rows(results, made_dir):
    train, test = (
        pd.read_parquet(f"{made_dir}/binary_{role}.parquet")
        for role in ("train", "test")
    )
    features, train = feature_names(train), train[train.true_class.isin([0, 1])]
    x, x_test = (
        rows[features].replace([np.inf, -np.inf], np.nan)
        for rows in (train, test.sort_values("row_id"))
    )
    expected = predict_holdout_probs(
        x.fillna(x.mean()).assign(true_class=train.true_class), x_test.fillna(x.mean())
    )
    np.testing.assert_allclose(
        results["predict_with_filled_gaps"].prob_1, expected[:, 1], atol=1e-7
    )


def test_existing_output_folder_is_rejected(spark, results, folder, made_dir):
    path = str(folder / "holdout_evaluate_binary")
    datasets = tables.load_binary_train_test(spark, made_dir)
    with pytest.raises(OutputExistsError, match="resume"):
        evaluate_holdout(*datasets, "logistic", OutputFolder(spark, path))
    with pytest.raises(OutputExistsError, match="other settings"):
        evaluate_holdout(
            *datasets, "logistic", OutputFolder(spark, path, resume=True), {"C": 2}
        )


@pytest.mark.parametrize(
    "job",
    [
        "search_holdout_evaluate_binary",
        "prefilter_search_evaluate",
        "compare_learners_cv",
        "stream_predict",
    ],
)
def test_resume_rejects_changed_input_path_or_table(
    spark, made_dir, tmp_path, monkeypatch, job
):
    def interrupt(*_, **__):
        raise InterruptedError("stopped by the test")

    data_dir = shutil.copytree(made_dir, tmp_path / "data")
    out = str(tmp_path / "out")
    monkeypatch.setattr(TrainingSet, "__init__", interrupt)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            get_jobs()[job](spark, str(data_dir), out)
    with pytest.raises(OutputExistsError, match="other settings or data"):
        get_jobs()[job](spark, made_dir, out)

    rows = pd.read_parquet(data_dir / "binary_train.parquet")
    rows.loc[3, "f_noise"] += 1
    rows.to_parquet(
        data_dir / "binary_train.parquet",
        schema=pq.read_schema(f"{made_dir}/binary_train.parquet"),
    )
    with pytest.raises(OutputExistsError, match="other settings or data"):
        get_jobs()[job](spark, str(data_dir), out)


def test_fingerprint_depends_on_values_not_partitioning(spark, made_dir):
    source_df = tables.read(spark, made_dir, "binary_train")
    changed_df = source_df.withColumn(
        "f_noise", expr("IF(row_id = 1003, NULL, f_noise)")
    )
    variants = (source_df, source_df.repartition(3), changed_df)
    original, shuffled, changed = (
        tables.to_dataset(df, "rows", tables.TWO_CLASSES).fingerprint()
        for df in variants
    )
    assert original == shuffled != changed


def test_holdout_rejects_missing_feature_column(spark, made_dir, out):
    test_set = tables.to_dataset(
        tables.read(spark, made_dir, "binary_test").drop("f_x10"),
        "later",
        tables.TWO_CLASSES,
    )
    with pytest.raises(UnusableData, match="later lacks.*f_x10"):
        evaluate_holdout(
            tables.binary_train(spark, made_dir), test_set, "logistic", out
        )
