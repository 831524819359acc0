"""Tests that training recovers from repeated loss of all cached blocks and shuffle outputs on executors."""

import pandas as pd
import pytest

from foldsmith.learners import boosting, get_learner
from foldsmith.learners import training as training_module
from foldsmith.learners.base import TrainingTask
from foldsmith.learners.training import TrainingSet
from foldsmith.queries import tables
from tests.support import to_pandas


def simulate_executor_loss(spark) -> int:
    """Drop the executor's cached blocks and shuffle outputs, and return the number of cached blocks dropped."""
    sc = spark.sparkContext._jsc.sc()
    n_cached = {
        info.id(): info.numCachedPartitions() for info in sc.getRDDStorageInfo()
    }
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        sc.env().blockManager().master().removeRdd(rdd_id, True)
    sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
    return sum(n_cached.values())


@pytest.mark.parametrize(
    ("name", "params"),
    [
        ("logistic", {}),
        ("rf", {"n_estimators": 5, "max_fit_rows": 600}),
        (
            "xgb",
            {"n_estimators": 3, "max_depth": 2, "subsample": 0.7, "max_fit_rows": 600},
        ),
    ],
)
def test_executor_loss_before_every_pass_does_not_change_scores(
    spark, monkeypatch, name, params
):
    label = "int(sin(id) + cos(7 * id) + sin(13 * id) > 0) AS true_class"
    df = spark.range(900).selectExpr(
        "id AS row_id", "'' AS sample_id", label, "sin(id) f_x", "cos(7 * id) f_y"
    )
    learner = get_learner(name)
    collect = type(df).collect
    n_lost = []
    monkeypatch.setattr(training_module, "MIN_ROWS_PER_TASK", 300)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)

    def fit_and_score():
        with TrainingSet(tables.to_dataset(df, "rows", (0, 1))) as training:
            models = learner.fit(
                training, [TrainingTask((0, 1), learner.settle(params))]
            )
            return to_pandas(learner.score(training.rows, models))

    expected = fit_and_score()
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: n_lost.append(simulate_executor_loss(spark)) or collect(self),
    )
    pd.testing.assert_frame_equal(fit_and_score(), expected, rtol=1e-12, atol=0)
    assert sum(map(bool, n_lost)) >= 2
