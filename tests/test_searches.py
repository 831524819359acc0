"""Tests for the built-in search jobs: fitness against brute-force references, and persisted outputs."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from foldsmith.errors import OutputExistsError
from foldsmith.learners import get_learner
from foldsmith.operators.grouping import aggregate
from foldsmith.queries import get_jobs, searches, tables
from foldsmith.search import genetic
from foldsmith.search.genetic import SearchSettings, run_search
from tests import brute_force
from tests.brute_force import (
    feature_names,
    compute_mean_cv_metrics,
    predict_holdout_probs,
    predict_linear_probs,
    compute_binary_metrics,
    usable,
)
from tests.support import JobResults, get_file_mtimes, read_report, to_pandas


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("searches")


@pytest.fixture(scope="module")
def results(spark, made_dir, folder):
    slow_jobs = [
        "boosting_search",
        "search_with_custom_learner",
        "search_with_evaluator",
    ]
    overrides = dict.fromkeys(slow_jobs, {"population": 4, "generations": 2})
    return JobResults(
        spark, made_dir, folder, ahead=get_jobs("searches"), options=overrides
    )


@pytest.fixture(scope="module")
def train(made_dir):
    return usable(made_dir, "binary_train", 2)


@pytest.fixture(scope="module")
def held_out(made_dir):
    return usable(made_dir, "binary_test", 2)


def test_candidate_fitness(results, train):
    candidates = results["candidate_fitness"]
    assert len(candidates) == 3 * (1 + len(feature_names(train)))
    for row in candidates.itertuples():
        features = [name for name in feature_names(train) if name != row.left_out]
        expected = compute_mean_cv_metrics(train, features, c=(0.1, 1, 10)[row.c_no])
        assert row.n_features == len(features)
        assert [row.fitness, row.accuracy, row.auc_roc] == pytest.approx(
            list(expected[["f1", "accuracy", "roc_auc"]])
        )


def test_multistart_search_trace(results, train):
    trace = results["feature_search_multistart"]
    assert (
        len(trace) == len(trace.groupby(["restart", "generation", "slot"])) == 150
        and trace.slot.max() == 9
    )
    best = trace.groupby(["restart", "generation"])[["fitness", "best_fitness"]].max()
    assert best.fitness.equals(best.best_fitness) and best.fitness.equals(
        best.fitness.groupby("restart").cummax()
    )
    assert (
        trace.groupby("restart").c.sum().nunique() == 3
        and trace.c.between(0.1, 10).all()
    )
    for row in trace.itertuples():
        expected = (
            compute_mean_cv_metrics(train, row.features, c=row.c).f1
            if len(row.features)
            else 0
        )
        assert row.fitness == pytest.approx(expected, abs=0.01)


def test_resumed_search_matches_uninterrupted_search(results):
    attempts = (
        results["feature_search_resume"]
        .set_index(["attempt", "generation"])
        .sort_index()
    )
    assert list(attempts.start_no) == [1, 1, 2, 2, 2] + [1] * 5
    progress = attempts.drop(columns="start_no")
    pd.testing.assert_frame_equal(progress.loc["resumed"], progress.loc["straight"])


def test_fitness_matches_selected_metric(results, train):
    winners = results["search_with_chosen_metric"]
    assert (
        sorted(winners.metric) == ["accuracy", "recall", "roc_auc"]
        and (winners.n_rows == len(train)).all()
    )
    for row in winners.itertuples():
        assert row.fitness == pytest.approx(
            compute_mean_cv_metrics(train, row.features, c=row.c)[row.metric], abs=0.01
        )
        assert (
            row.fitness
            > compute_mean_cv_metrics(train, feature_names(train))[row.metric] - 0.03
        )


def test_evaluator_loss_is_non_increasing_and_matches_reference(results, train):
    best = results["search_with_evaluator"].sort_values("generation")
    folds = brute_force.assign_ordered_folds(train.true_class)
    assert best.log_loss.is_monotonic_decreasing and best.fitness.equals(-best.log_loss)
    winner = best.iloc[-1]
    labels = train.true_class.to_numpy()
    losses = []
    x = brute_force.standardised(train, train, winner.features)
    for test_mask in (folds == fold for fold in range(5)):
        probs = predict_linear_probs(
            x[~test_mask], labels[~test_mask], x[test_mask], c=winner.c
        )
        losses.append(-np.log(probs[np.arange(len(probs)), labels[test_mask]]).mean())
    assert winner.log_loss == pytest.approx(np.mean(losses))


def test_linear_svm_fitness_matches_converged_model(results, train):
    for row in results["linear_svm_search"].itertuples():
        assert 0 < row.c < 1 and 0 < row.tol < 1
        assert row.fitness == pytest.approx(
            compute_mean_cv_metrics(train, row.features, c=row.c, hinge=True).f1,
            abs=0.03,
        )


@pytest.mark.parametrize("metric", ["precision", "average_precision"])
def test_precision_metrics_match_reference(spark, made_dir, out, train, metric):
    settings = SearchSettings(population=4, generations=1, metric=metric, scaling="all")
    for row in (
        run_search(tables.binary_train(spark, made_dir), "logistic", out, settings)
        .trace()
        .collect()
    ):
        assert row.fitness == pytest.approx(
            compute_mean_cv_metrics(train, row.features, c=row.params["C"])[metric],
            abs=0.005,
        )


@pytest.mark.parametrize(
    "job",
    [
        "forest_search",
        "boosting_search",
        "kernel_svm_search",
        "search_with_custom_learner",
    ],
)
def test_nonlinear_learner_searches_select_informative_features(results, train, job):
    progress = results[job].sort_values("generation")
    assert (
        list(progress.generation) == list(range(len(progress)))
        and (progress.n_rows == len(train)).all()
    )
    assert (
        progress.fitness.is_monotonic_increasing
        and 0.55 < progress.fitness.iloc[-1] < 0.95
    )
    assert {"f_x2", "f_twice"} & set(progress.features.iloc[-1])


@pytest.mark.parametrize(
    ("job", "learner"), [("forest_search", "rf"), ("boosting_search", "xgb")]
)
def test_genes_span_full_parameter_ranges_and_fitness_uses_five_folds(
    results, folder, job, learner
):
    assert (
        json.loads((folder / job / f"search_{learner}_binary_train.json").read_text())[
            "n_folds"
        ]
        == 5
    )
    tunable_params = [
        param for param in get_learner(learner).space if param.kind != "fixed"
    ]
    for individual in pd.read_parquet(
        folder / job / f"00_trace_{learner}_binary_train"
    ).itertuples():
        for gene, (name, kind, low, high) in zip(
            individual.reals, tunable_params, strict=True
        ):
            expected = (
                int(low + gene * (high - low + 1))
                if kind == "int"
                else low + gene * (high - low)
            )
            assert dict(individual.params)[name] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "predict"),
    [
        ("forest_search", brute_force.forest_probs),
        ("boosting_search", brute_force.boosting_probs),
    ],
)
def test_best_tree_ensemble_fitness_matches_exact_reference(
    results, train, job, predict
):
    best = results[job].sort_values("generation").to_dict("records")[-1]
    params = {name: best[name] for name in list(best)[3:-1]}
    assert best["fitness"] == pytest.approx(
        compute_mean_cv_metrics(train, best["features"], predict, **params).f1, abs=0.04
    )


def test_kernel_svm_and_custom_learner_fitness_match_reference(results, train):
    job_names = ("kernel_svm_search", "search_with_custom_learner")
    kernel, tree = (
        results[job].sort_values("generation").iloc[-1] for job in job_names
    )
    tree_params = {"depth": tree.maxDepth, "leaf": tree.minInstancesPerNode}
    expected = [
        compute_mean_cv_metrics(
            train, kernel.features, brute_force.kernel_machine_probs
        ).f1,
        compute_mean_cv_metrics(
            train, tree.features, brute_force.decision_tree_probs, **tree_params
        ).f1,
    ]
    assert kernel.generation == 4 and [kernel.fitness, tree.fitness] == pytest.approx(
        expected, abs=0.04
    )


def test_progress_and_feature_agreement_match_search_log(results, train):
    trials = results["search_and_report_progress"].sort_values(
        "trial_no", ignore_index=True
    )
    assert list(trials.trial_no) == list(range(150)) and trials.best_so_far.equals(
        trials.fitness.cummax()
    )
    assert (5 * trials.restart + trials.generation == trials.trial_no // 10).all()
    assert list(trials.index[trials.is_winner]) == list(
        trials.groupby("restart").fitness.idxmax()
    )
    selected_features = list(trials.features[trials.is_winner].explode())
    for row in trials.itertuples():
        assert list(row.n_selected) == [
            selected_features.count(name) for name in row.features
        ]
    for row in trials[::15].itertuples():
        assert row.fitness == pytest.approx(
            compute_mean_cv_metrics(train, row.features, c=row.c).f1, abs=0.01
        )


def test_prefilter_search_with_cross_validation(results, folder, train):
    out = folder / "prefilter_search_cv_evaluate"
    features = results[out.name].set_index("feature")
    assert (
        list(features.index[~features.kept]) == ["f_flat"]
        and (features.kept >= features.chosen).all()
    )
    winner = features.iloc[0]
    expected = compute_mean_cv_metrics(
        train, features.index[features.chosen], c=winner.c
    )
    assert winner.n_rows == len(
        train
    ) and features.importance_mean.sum() == pytest.approx(1)
    assert [winner.f1, winner.auc_roc] == pytest.approx(
        [expected.f1, expected.roc_auc], abs=0.02
    )
    assert (
        read_report(out / "binary_train_imp_ga_logistic_LOGISTICprob_mean.csv")
        .filter(like="_seed")
        .shape[1]
        == 100
    )


def test_prefilter_search_scores_unlabelled_rows(results, train, made_dir):
    scores = results["prefilter_search_score_unlabelled"]
    unlabelled = usable(made_dir, "unlabelled_rows")
    first = scores.iloc[0]
    assert list(first.kept) == [
        name
        for name, mean in zip(feature_names(train), first.importances)
        if mean > 0.0001
    ]
    features = list(first.features)
    assert set(features) <= set(first.kept) and list(scores.row_id) == list(
        unlabelled.row_id
    )
    x, new_x = (
        (pdf[features] - train[features].mean()).to_numpy(float)
        for pdf in (train, unlabelled)
    )
    np.testing.assert_allclose(
        scores.prob_1,
        predict_linear_probs(x, train.true_class, new_x, c=first.c)[:, 1],
        atol=1e-7,
    )


def test_binary_holdout_metrics_match_reference(results, train, held_out):
    row = results["search_holdout_evaluate_binary"].iloc[0]
    probs = predict_holdout_probs(train, held_out, features=row.features, c=row.c)[:, 1]
    expected = compute_binary_metrics(held_out.true_class, probs)
    assert (row.n_train, row.n_test) == (len(train), len(held_out))
    assert [row.accuracy, row.f1, row.auc_roc] == pytest.approx(
        [expected[n] for n in ("accuracy", "f1", "roc_auc")]
    )


def test_completed_job_is_skipped_on_rerun(spark, results, folder, made_dir, caplog):
    out = folder / "search_holdout_evaluate_binary"
    mtimes_before = get_file_mtimes(out)
    rerun_result = to_pandas(
        searches.search_holdout_evaluate_binary(spark, made_dir, str(out))
    )
    pd.testing.assert_frame_equal(
        rerun_result, results["search_holdout_evaluate_binary"]
    )
    assert get_file_mtimes(out) == mtimes_before and "already holds" in caplog.text


def test_existing_search_output_is_not_overwritten(spark, results, folder, made_dir):
    with pytest.raises(OutputExistsError):
        searches.search_cv_evaluate_binary(
            spark, made_dir, str(folder / "search_cv_evaluate_binary")
        )


def test_multiclass_holdout_metrics_match_reference(results, made_dir):
    train_pdf, test_pdf = (
        usable(made_dir, "multi_rows", 5, role) for role in ("train", "test")
    )
    for row in results["search_holdout_evaluate_multiclass"].itertuples():
        predicted = (
            predict_holdout_probs(train_pdf, test_pdf, 5, row.features, c=row.c).argmax(
                axis=1
            )
            == row.class_no
        )
        in_class = test_pdf.true_class == row.class_no
        assert row.support == in_class.sum()
        assert (row.precision, row.recall) == pytest.approx(
            (in_class[predicted].mean(), predicted[in_class].mean())
        )


def test_binary_cv_threshold_sweep_is_close_to_single_fit(results, train):
    sweep = results["search_cv_evaluate_binary"]
    probs = predict_holdout_probs(
        train, train, features=sweep.features[0], c=sweep.c[0]
    )[:, 1]
    assert (
        sorted(sweep.step) == list(range(1, 20)) and (sweep.n_rows == len(train)).all()
    )
    for row in sweep.itertuples():
        labels = train.true_class[probs >= row.step / 20]
        assert (row.tp, row.fp) == pytest.approx(
            (labels.sum(), len(labels) - labels.sum()), abs=0.02 * len(train)
        )


def test_multiclass_cv_confusion_matrix_is_close_to_single_fit(results, made_dir):
    pdf = usable(made_dir, "multi_rows", 5)
    matrix = results["search_cv_evaluate_multiclass"]
    predicted = predict_holdout_probs(
        pdf, pdf, 5, matrix.features[0], c=matrix.c[0]
    ).argmax(axis=1)
    assert len(matrix) == 25
    for cell in matrix.itertuples():
        in_class = pdf.true_class == cell.true_class
        assert (
            cell.support == in_class.sum()
            and abs(cell.n - (predicted[in_class] == cell.pred_class).sum()) <= 5
        )


def test_unlabelled_rows_are_scored_without_scaling(results, train, made_dir):
    scores = results["search_score_unlabelled"]
    unlabelled = usable(made_dir, "unlabelled_rows")
    features = list(scores.features[0])
    x, new_x = (
        (pdf[features] - train[features].mean()).to_numpy(float)
        for pdf in (train, unlabelled)
    )
    np.testing.assert_allclose(
        scores.prob_1,
        predict_linear_probs(x, train.true_class, new_x, c=scores.c[0])[:, 1],
        atol=1e-7,
    )


def test_each_stage_selects_subset_of_previous_features(results, train, held_out):
    stages = results["prefilter_search_evaluate"].set_index("stage")
    features = stages.features.map(set)
    assert features["searched"] <= features["pruned"] == features["all"] - {"f_flat"}
    for stage in stages.itertuples():
        probs = predict_holdout_probs(
            train, held_out, features=stage.features, c=stage.c
        )[:, 1]
        assert stage.n_test == len(held_out)
        assert stage.auc_roc == pytest.approx(
            compute_binary_metrics(held_out.true_class, probs)["roc_auc"]
        )


def test_resumed_search_with_custom_metric_evaluates_each_candidate_once(
    spark, made_dir, out, monkeypatch, tmp_path
):
    evaluated, original_measure = [], genetic.measure

    def record_and_measure(training, learner, candidates, metrics):
        evaluated.extend(
            (candidate.columns, candidate.params["C"]) for candidate in candidates
        )
        return original_measure(training, learner, candidates, metrics)

    def negative_brier_score(scores):
        return aggregate(scores, ["model_no"], "-avg(pow(probs[1] - true_class, 2))")

    monkeypatch.setattr(genetic, "measure", record_and_measure)
    dataset = tables.binary_train(spark, made_dir)
    settings = SearchSettings(
        population=5, generations=2, n_folds=2, metric=negative_brier_score
    )
    paused = run_search(dataset, "logistic", out, settings, stop_after=0)
    assert paused.trace().count() == 5

    # Simulate the partial output left by a crash while writing a generation.
    staging_dir = tmp_path / "out/00_trace_logistic_binary_train/.draft-0"
    staging_dir.mkdir()
    (staging_dir / "part-0.parquet").write_text("cut off")

    resumed = run_search(dataset, "logistic", replace(out, resume=True), settings)
    assert resumed.trace().count() == 10 and -0.25 < resumed.winner().fitness < 0
    assert len(evaluated) == len(set(evaluated))


def test_empty_feature_set_ranks_below_negative_fitness(spark, made_dir, out):
    def negative_row_count(scores):
        return aggregate(scores, ["model_no"], "-1D * count(*)")

    dataset = tables.binary_train(spark, made_dir).narrowed(["f_x2"])
    settings = SearchSettings(
        population=8, generations=1, n_folds=2, metric=negative_row_count
    )
    population = to_pandas(run_search(dataset, "logistic", out, settings).stored())
    assert (population.features.map(len) == 0).any()
    assert list(population.features[population.slot == 0].item()) == ["f_x2"]
