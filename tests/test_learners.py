import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from foldsmith.errors import (
    InvalidLearnerError,
    InvalidParametersError,
    ConvergenceError,
    UnusableData,
)
from foldsmith.learners import get_learner, newton, get_probability_learner
from foldsmith.learners import training as training_module
from foldsmith.learners.base import TrainingTask
from foldsmith.learners.margins import KernelSvm
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.splits import StratifiedFolds
from foldsmith.queries import tables
from foldsmith.runtime import setting_applied
from foldsmith.search.genetic import format_params
from foldsmith.sources.datasets import Dataset
from tests import brute_force
from tests.support import to_pandas


def test_batched_fits_match_separate_fits_with_per_fold_scaling(
    spark, made_dir, monkeypatch
):
    """Lower the limits to force multiple partitions, warm starts, model batching and executor-side aggregation."""
    monkeypatch.setattr(training_module, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(newton, "BYTES_PER_PASS", 1200)
    monkeypatch.setattr(newton, "MAX_FETCH_BYTES", 0)
    monkeypatch.setattr(newton, "FAN_IN", 3)
    monkeypatch.setattr(newton, "WARM_START_WORK", 0)
    learner = get_learner("logistic")
    rows = brute_force.usable(made_dir, "binary_train", 2)
    with TrainingSet(
        tables.binary_train(spark, made_dir), StratifiedFolds(3, 2)
    ) as training:
        holdouts = training.splitter.holdouts
        tasks = [
            TrainingTask((1, 3, 4, 5)[: 2 + fold], {"C": 0.02}, (repeat, fold))
            for repeat, fold in holdouts
        ]
        scores = to_pandas(learner.score(training.rows, learner.fit(training, tasks)))
    assert (scores.groupby("row_id").size() == 2).all()
    for model_no, task in enumerate(tasks):
        fold_scores = scores[scores.model_no == model_no]
        test_mask = rows.row_id.isin(fold_scores.row_id)
        names = [training.feature_names[i] for i in task.columns]
        expected = brute_force.predict_holdout_probs(
            rows[~test_mask], rows[test_mask], features=names, c=0.02
        )
        np.testing.assert_allclose(np.stack(fold_scores.probs), expected, atol=1e-8)


def test_empty_class_gets_near_zero_probability(spark, made_dir):
    df = tables.read(spark, made_dir, "multi_rows").where("true_class != 3")
    learner = get_learner("logistic")
    with TrainingSet(tables.to_dataset(df, "rows", tables.FIVE_CLASSES)) as training:
        models = learner.fit(
            training, [TrainingTask(training.all_columns, learner.defaults)]
        )
        probs = np.stack(to_pandas(learner.score(training.rows, models)).probs)
    assert probs[:, 3].max() < 1e-6 and np.allclose(probs.sum(axis=1), 1)


def test_imbalanced_fit_matches_reference_at_search_tolerance(spark):
    df = spark.range(30_000).selectExpr(
        "id AS row_id", "'' AS sample_id", "int(id % 5000 = 7) AS true_class"
    )
    df = df.selectExpr("*", "sin(row_id) + 3 * true_class AS f_signal")
    learner = get_learner("logistic").for_search()
    with TrainingSet(tables.to_dataset(df, "rows", tables.TWO_CLASSES)) as training:
        (model,) = learner.fit(training, [TrainingTask((0,), learner.defaults)])
    pdf = to_pandas(df)
    expected = brute_force.fit_linear(
        brute_force.standardised(pdf, pdf), pdf.true_class
    )
    np.testing.assert_allclose(model.fitted.values[0], expected, rtol=1e-3)


def test_kernel_svm_separates_single_row_classes(spark, made_dir):
    """Single-row classes can be fitted exactly, so an unchecked final optimiser step can overshoot."""
    label = expr("IF(row_id IN (100, 200, 300, 400), row_id div 100, 0)")
    df = tables.read(spark, made_dir, "multi_rows").withColumn("true_class", label)
    learner = KernelSvm(calibrate=False)
    with TrainingSet(tables.to_dataset(df, "rows", tables.FIVE_CLASSES)) as training:
        models = learner.fit(
            training,
            [TrainingTask(training.all_columns, {**learner.defaults, "C": 1e9})],
        )
        assert (
            learner.score(training.rows, models)
            .where("pred_class != true_class")
            .isEmpty()
        )


@pytest.fixture(scope="module")
def five_classes(spark, made_dir):
    with TrainingSet(tables.load_multiclass_dataset(spark, made_dir)) as training:
        yield training


def test_training_requires_at_least_two_classes(spark, made_dir):
    df = tables.read(spark, made_dir, "binary_train").where("true_class != 1")
    with pytest.raises(UnusableData, match="classes"):
        TrainingSet(tables.to_dataset(df, "rows", tables.TWO_CLASSES))


@pytest.mark.parametrize("name", ["RF", "lnsvm"])
def test_get_probability_learner_rejects_unsupported_names(name):
    with pytest.raises(InvalidLearnerError):
        get_probability_learner(name)


def test_parses_parameter_strings():
    learner = get_learner("logistic")
    assert learner.settle("0") == learner.settle(None) == {"C": 1.0}
    assert learner.settle("C=9,random_state=1,verbose,C=2.5e-1\n") == {
        "C": 0.25,
        "random_state": 1,
    }
    assert (
        learner.settle(format_params({"C": 1 / 3, "random_state": 1.0}))["C"] == 1 / 3
    )


@pytest.mark.parametrize(
    "text",
    [
        "c=1,random_state=1",
        "C=1,C=,random_state=1",
        "C=1, random_state=1",
        "C=-1,random_state=1",
    ],
)
def test_rejects_invalid_parameter_strings(text):
    with pytest.raises(InvalidParametersError):
        get_learner("logistic").settle(text)


def test_warns_about_ignored_parameters(caplog):
    with caplog.at_level(logging.WARNING):
        get_learner("xgb").settle(
            {"base_score": 0.2, "max_delta_step": 3, "eta": 1, "max_depth": 40}
        )
    assert [record.args[1] for record in caplog.records] == ["eta"]


def test_fit_raises_on_non_convergence(five_classes, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        get_learner("logistic").fit(
            five_classes, [TrainingTask(five_classes.all_columns, {"C": 1.0})]
        )


def test_search_kernel_svm_matches_exact_fit_on_same_landmarks(spark, made_dir):
    learner = get_learner("svm").for_search()
    rows = brute_force.usable(made_dir, "binary_train", 2)
    with TrainingSet(tables.binary_train(spark, made_dir)) as training:
        (model,) = learner.fit(
            training, [TrainingTask(training.all_columns, learner.defaults)]
        )
        probs = np.stack(to_pandas(learner.score(training.rows, [model])).probs)
    x = brute_force.standardised(rows, rows)
    expected = brute_force.kernel_machine_probs(
        x, rows.true_class, x, model.fitted.landmarks.T
    )
    np.testing.assert_allclose(probs[:, 1], expected, atol=1e-3)


def test_kernel_svm_is_calibrated_despite_overfitting(spark):
    """Most labels are noise, so a sigmoid fitted to the SVM's training margins would be overconfident."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7000, 60))
    y = (rng.random(len(x)) < np.where(x[:, 0] > 0, 0.65, 0.35)).astype(int)
    pdf = (
        pd.DataFrame(x)
        .add_prefix("f_")
        .assign(row_id=range(len(x)), sample_id="", true_class=y)
    )
    df = spark.createDataFrame(pdf)
    dataset = tables.to_dataset(df, "rows", (0, 1))
    learner = get_learner("svm")
    with TrainingSet(
        tables.to_dataset(df.where("row_id < 1000"), "few", (0, 1))
    ) as training:
        (model,) = learner.fit(
            training, [TrainingTask(training.all_columns, learner.defaults)]
        )
    margins = np.stack(
        to_pandas(learner.decision_values(dataset.usable(), model)).margins
    )[:, 0]
    slope, intercept = brute_force.fit_sigmoid(margins[:1000], y[:1000] == 1)

    def calibration_error(probs):
        quintiles = np.array_split(1000 + np.argsort(probs[1000:]), 5)
        return np.mean(
            [abs(probs[indices].mean() - y[indices].mean()) for indices in quintiles]
        )

    error = calibration_error(
        np.stack(to_pandas(learner.score(dataset.usable(), [model])).probs)[:, 1]
    )
    assert (
        error
        < 0.04
        < calibration_error(brute_force.sigmoid(slope * margins + intercept))
    )


def test_holdout_labels_do_not_leak_into_kernel_svm_or_calibration(spark, made_dir):
    learner = get_learner("svm")
    with TrainingSet(
        tables.binary_train(spark, made_dir), StratifiedFolds(2)
    ) as training:
        task = TrainingTask(
            training.all_columns, {**learner.defaults, "C": 1.0}, holdout=(0, 1)
        )
        (model,), margins = learner.cross_fit(training, [task])
        rows = to_pandas(training.rows).assign(margins=to_pandas(margins).features)
    train_rows = rows[np.stack(rows.folds)[:, 0] == 0]
    expected = brute_force.fit_sigmoid(
        np.stack(train_rows.margins)[:, 0], train_rows.true_class == 1
    )
    np.testing.assert_allclose(model.fitted.calibration[0], expected, atol=0.01)
    scaled_features = (
        np.stack(train_rows.features) - model.scaler.means
    ) / model.scaler.scales
    assert all(
        (scaled_features == landmark).all(axis=1).any()
        for landmark in model.fitted.landmarks.T
    )


def test_max_classes_is_configurable_and_ignored_for_explicit_classes(spark):
    df = spark.range(12).selectExpr("id", "id % 4 AS y", "sin(id) AS x")
    with setting_applied(spark, training_module.MAX_CLASSES_SETTING, "3"):
        with pytest.raises(UnusableData, match="maxClasses"):
            TrainingSet(Dataset.from_frame(df, "rows", None, "y", key_col="id"))
        assert (
            TrainingSet(
                Dataset.from_frame(
                    df, "rows", None, "y", key_col="id", classes=range(4)
                )
            ).n_rows
            == 12
        )


def test_incremental_hessian_updates_match_full_recomputation():
    rng = np.random.default_rng(0)
    x = np.vstack([rng.normal(size=(3, 900)), np.ones(900)])
    whitening = np.diag([2.0, 0.5, 3.0, 1.0])
    labels = (x[0] + rng.normal(size=900) / 2 > 0).astype(int)
    problem = newton.Problem(None, np.eye(4), newton.squared_hinge, 10.0, None, 1e-6)
    full = newton._NewtonOptimiser(problem)
    incremental = newton._NewtonOptimiser(
        replace(problem, mixing=newton.BasisProjection(4, np.arange(4), whitening))
    )
    while not full.done:
        for optimiser, accumulate, terms in (
            full,
            newton._accumulate_sums,
            whitening @ x,
        ), (incremental, newton._accumulate_hinge_updates, x):
            totals = np.zeros((1, 1 + 4 + 16))
            accumulate(
                [optimiser.trial], [(terms, labels, np.ones((1, 900), bool))], totals
            )
            optimiser.update(totals[0])
        assert incremental.known_at is not None and incremental.done == full.done
        np.testing.assert_allclose(incremental.weights, full.weights, rtol=1e-9)


def test_scores_for_each_row_are_contiguous(five_classes):
    learner = get_learner("logistic")
    models = learner.fit(
        five_classes, [TrainingTask((0, 1), {"C": c}) for c in (0.1, 1.0, 10.0)]
    )
    score_keys = (
        learner.score(five_classes.rows, models).select("row_id", "model_no").collect()
    )
    assert (
        score_keys == sorted(score_keys) and len(score_keys) == 3 * five_classes.n_rows
    )


def test_cached_blocks_are_reused_across_passes_and_fits(five_classes, monkeypatch):
    inputs, sum_over_rows = [], newton.sum_over_rows
    monkeypatch.setattr(
        newton,
        "sum_over_rows",
        lambda *args: inputs.append(args[0]) or sum_over_rows(*args),
    )
    for columns in (0, 1), (2,):
        get_learner("logistic").for_search().fit(
            five_classes, [TrainingTask(columns, {"C": 1.0})]
        )
    assert (
        len(set(map(id, inputs))) == 1
        and inputs[0].is_cached
        and inputs[0].count() == five_classes.n_partitions
    )


def test_kernel_svm_folds_share_basis_and_match_separate_fit(spark, monkeypatch):
    label = "int(sin(id) + sin(13 * id) > 0) + int(cos(7 * id) > 0) AS true_class"
    df = spark.range(300).selectExpr(
        "id AS row_id", "'' AS sample_id", label, "sin(id) f_x", "cos(7 * id) f_y"
    )
    learner = KernelSvm(max_landmarks=8, calibrate=False)
    bases = set()
    original_advance = newton._advance

    def record_and_advance(training, optimisers):
        bases.update(optimiser.problem.basis for optimiser in optimisers)
        original_advance(training, optimisers)

    monkeypatch.setattr(newton, "_advance", record_and_advance)
    with TrainingSet(
        tables.to_dataset(df, "rows", (0, 1, 2)), StratifiedFolds(3), "all"
    ) as training:
        tasks = [
            TrainingTask((0, 1), learner.defaults, holdout)
            for holdout in training.splitter.holdouts
        ]
        batched_models = learner.fit(training, tasks)
        assert len(bases) == 1
        (single_model,) = learner.fit(training, tasks[-1:])
    np.testing.assert_allclose(
        batched_models[-1].fitted.values, single_model.fitted.values, rtol=1e-6
    )
