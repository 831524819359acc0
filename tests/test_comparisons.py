"""Optimizations that reuse or skip work when comparing learners on large data must not change models or scores."""

import numpy as np
import pytest

from foldsmith.learners import get_learner, margins, newton, tree_votes
from foldsmith.learners.margins import KernelSvm
from foldsmith.learners.training import TrainingSet
from foldsmith.learners.tree_growth import RowSamples, TreeGrower, GrowthSettings
from foldsmith.operators.splits import StratifiedFolds
from foldsmith.plans.evaluation import compare_learners
from foldsmith.queries import tables
from foldsmith.sources.outputs import OutputFolder


def make_noisy_dataset(spark, n_rows):
    label_expr = "int(sin(id) + cos(7 * id) + (pmod(hash(id), 100) - 50) / 200 > 0) AS true_class"
    df = spark.range(n_rows).selectExpr(
        "id AS row_id", "'' AS sample_id", label_expr, "sin(id) f_x", "cos(7 * id) f_y"
    )
    return tables.to_dataset(df, "rows", (0, 1))


def test_training_set_is_shared_across_learners_and_not_rebuilt_on_resume(
    spark, tmp_path, monkeypatch
):
    instances = []
    original_init = TrainingSet.__init__
    monkeypatch.setattr(
        TrainingSet,
        "__init__",
        lambda *args: instances.append(args[0]) or original_init(*args),
    )
    learners = [
        get_learner("logistic").for_search(),
        KernelSvm(max_landmarks=4, n_inner_folds=2),
    ]
    data = make_noisy_dataset(spark, 200)
    out = OutputFolder(spark, str(tmp_path), resume=True)
    for _ in range(2):
        assert compare_learners(data, learners, out, StratifiedFolds(2)).count() == 4
        assert len(instances) == 1


def test_warm_start_matches_cold_start_for_batched_svms_of_different_sizes(
    spark, monkeypatch
):
    with TrainingSet(make_noisy_dataset(spark, 300)) as training:
        basis = margins._build_basis((0, 1), training.overall_scaler)
        problems = [
            newton.Problem(
                basis,
                np.eye(len(projection.picked)),
                newton.squared_hinge,
                1.0,
                None,
                1e-6,
                mixing=projection,
            )
            for projection in (
                newton.BasisProjection(3, np.arange(start, 3), None) for start in (0, 1)
            )
        ]
        cold_start = newton.solve(training, problems)
        monkeypatch.setattr(newton, "WARM_START_WORK", 0)
        np.testing.assert_allclose(
            np.hstack(newton.solve(training, problems)),
            np.hstack(cold_start),
            atol=1e-7,
        )


@pytest.mark.parametrize("depths", [(0,), (0, 1, 12, 3, 12, 0, 7)])
def test_batched_tree_predictions_equal_sum_of_individual_predictions(
    monkeypatch, depths
):
    monkeypatch.setattr(tree_votes, "ROWS_PER_WALK", 70)
    rng, trees = np.random.default_rng(0), []
    codes = rng.integers(0, 300, (5, 900)).astype(np.uint16)
    labels = rng.integers(0, 3, 900)
    stats = np.vstack([labels == np.arange(3)[:, None], np.ones(900, int)])
    for seed, depth in enumerate(depths):
        grower = TreeGrower.sow(
            GrowthSettings(5, 300, depth, n_tried=2), np.uint64([seed]), n_targets=3
        )
        grower.finish(codes, RowSamples(np.arange(900), np.zeros(900, int), stats))
        trees += grower.trees()
    features = rng.integers(-2, 604, (5, 500)) / 2
    features[:, :3] = np.nan, np.inf, -np.inf
    expected = sum(tree.predict(features) for tree in trees)
    np.testing.assert_array_equal(
        tree_votes.sum_tree_predictions(trees, features), expected
    )


def test_deterministic_matmul_is_identical_across_tile_sizes(monkeypatch):
    rng = np.random.default_rng(0)
    left = rng.normal(size=(11, 5))
    right = rng.normal(size=(5, 40))
    expected = margins._deterministic_matmul(left, right)
    monkeypatch.setattr(margins, "VALUES_PER_TILE", 100)
    np.testing.assert_array_equal(margins._deterministic_matmul(left, right), expected)
