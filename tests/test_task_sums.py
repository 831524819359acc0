"""Per-task partial aggregation, which avoids creating a Spark row per model, repeat or feature."""

import numpy as np
import pytest

from foldsmith.learners import get_learner, newton
from foldsmith.learners.base import TrainingTask
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.scaling import compute_training_statistics
from foldsmith.operators.splits import OrderedFolds
from foldsmith.queries import tables
from foldsmith.runtime import local_frame, setting_applied


def test_preaggregated_prediction_counts_match_grouped_scores(spark):
    label_expr = "array(2, 5, 9)[int(sin(id) + sin(13 * id) > 0) + int(cos(7 * id) > 0)] AS true_class"
    df = spark.range(600).selectExpr(
        "id AS row_id", "'' AS sample_id", label_expr, "sin(id) f_x", "cos(7 * id) f_y"
    )
    learner = get_learner("logistic").for_search()
    group_cols = ["model_no", "true_class", "pred_class"]
    with TrainingSet(
        tables.to_dataset(df, "rows", (2, 5, 9)), OrderedFolds(3)
    ) as training:
        tasks = [
            TrainingTask((0, 1), learner.defaults, holdout)
            for holdout in training.splitter.holdouts
        ]
        counts, (scores, _) = learner.count_decisions(
            training, tasks
        ), learner.evaluate(training, tasks, training.rows)
        assert sorted(counts.collect()) == sorted(
            scores.groupBy(group_cols).count().collect()
        )


def test_fold_statistics_merge_across_batches_and_partitions_without_explode(
    spark, capsys
):
    rng = np.random.default_rng(0)
    folds = rng.integers(0, 3, (90, 4))
    features = rng.normal(size=(90, 2)) + [0, 1e6]
    df = local_frame(
        spark,
        list(zip(folds.tolist(), features.tolist())),
        "folds array<int>, features array<double>",
    )
    statistics = compute_training_statistics(df.repartition(3), 3)
    statistics.explain()
    assert "posexplode" not in capsys.readouterr().out
    with setting_applied(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = statistics.collect()
    assert len(actual) == 4 * 3 * 2
    for repeat_no, fold, position, *moments in actual:
        train_values = features[folds[:, repeat_no] != fold, position]
        assert moments == pytest.approx(
            [len(train_values), train_values.mean(), train_values.std()], rel=1e-9
        )


@pytest.mark.parametrize("n_trials", [1, 7])
def test_batched_matrix_products_give_correct_sums_per_trial(monkeypatch, n_trials):
    monkeypatch.setattr(newton, "TRIALS_PER_PRODUCT", 3)
    monkeypatch.setattr(newton, "TERMS_PER_CHUNK", 150)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4, 200))
    labels = rng.integers(0, 3, 200)
    folds = np.arange(200)[None] // 25
    trials = [
        newton._TrialPoint(
            np.asarray, newton.log_loss, i % 3, [(0, i + 1)], None, weights, None, None
        )
        for i, weights in enumerate(rng.normal(size=(n_trials, 4)))
    ]
    for trial, sums in zip(
        trials, newton._compute_trial_sums(trials, x, labels, folds), strict=True
    ):
        train_mask = folds[0] != trial.holdouts[0][1]
        x_train = x[:, train_mask]
        y_train = labels[train_mask] == trial.target
        probs = 1 / (1 + np.exp(-trial.weights @ x_train))
        loss = -np.log(np.where(y_train, probs, 1 - probs)).sum()
        hessian = x_train * probs * (1 - probs) @ x_train.T
        np.testing.assert_allclose(
            sums, [loss, *x_train @ (probs - y_train), *hessian.ravel()], rtol=1e-9
        )
