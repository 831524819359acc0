"""Random forests and boosting: parity with recursive reference implementations, size limits and reproducibility."""

import subprocess
import sys
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldsmith.errors import InvalidParametersError
from foldsmith.learners import (
    bagging,
    boosting,
    get_learner,
    tree_growth,
    tree_passes,
    trees,
)
from foldsmith.learners import training as training_module
from foldsmith.learners.base import Model, TrainingTask
from foldsmith.learners.training import TrainingSet
from foldsmith.learners.tree_growth import (
    RowSamples,
    TreeGrower,
    GrowthSettings,
    PackedTrees,
)
from foldsmith.learners.tree_rows import find_bin_edges
from foldsmith.operators.splits import OrderedFolds
from foldsmith.queries import evaluations, tables
from foldsmith.runtime import setting_applied
from foldsmith.search.fitness import Candidate, measure
from tests import brute_force
from tests.support import read_report, to_pandas


def make_nonlinear_data(n_rows):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n_rows, 3))
    return x, (x[:, 0] + x[:, 1] ** 2 + rng.normal(size=n_rows) > 1).astype(int)


def as_dataset(spark, x, y):
    pdf = (
        pd.DataFrame(x)
        .add_prefix("f_")
        .assign(row_id=range(len(x)), sample_id="", true_class=y)
    )
    return tables.to_dataset(
        spark.createDataFrame(pdf), "rows", sorted(set(y.tolist()))
    )


def predict_boosted_probs(spark, x, y, *param_sets):
    """Fit a boosted model per parameter set and return its class 1 probabilities for the training rows."""
    learner = get_learner("xgb")
    with TrainingSet(as_dataset(spark, x, y), scaling="none") as training:
        tasks = [
            TrainingTask((0, 1, 2), learner.settle(params | {"max_bins": len(x)}))
            for params in param_sets
        ]
        models = learner.fit(training, tasks)
    return [learner.probabilities(model, x.T)[1] for model in models]


def grown(codes, stats, seed=0, **limits):
    settings = GrowthSettings(len(codes), codes.max() + 1, **limits)
    grower = TreeGrower.sow(settings, np.array([seed], np.uint64), len(stats) - 1)
    rows = np.arange(codes.shape[1])
    grower.finish(
        codes,
        RowSamples(rows, np.zeros_like(rows), np.rint(np.array(stats) / settings.unit)),
    )
    return grower.trees()[0]


@pytest.mark.parametrize(
    ("split", "leaf", "depth"), [(2, 1, 80), (100, 1, 80), (50, 10, 80), (2, 10, 3)]
)
def test_tree_matches_recursive_reference(split, leaf, depth):
    x, _ = make_nonlinear_data(600)
    targets = np.random.default_rng(1).normal(x[:, 0] * x[:, 2])
    weights = np.ones(600)
    codes = x.T.argsort().argsort()
    tree = grown(
        codes,
        [targets, weights],
        max_depth=depth,
        n_tried=3,
        min_split=split,
        min_leaf=leaf,
        unit=2.0**-36,
    )
    expected = brute_force.predict_tree_values(
        x, targets, weights, x, depth=depth, split=split, leaf=leaf
    )
    np.testing.assert_allclose(tree.predict(codes)[:, 0], expected, atol=1e-9)


def test_chunked_histograms_produce_same_tree(monkeypatch):
    x, y = make_nonlinear_data(200)
    grow_tree = partial(
        grown, x.T.argsort().argsort(), [y, np.ones(200)], max_depth=9, n_tried=2
    )
    unchunked_tree = grow_tree()
    monkeypatch.setattr(tree_growth, "VALUES_PER_STEP", 50)
    assert all(map(np.array_equal, grow_tree(), unchunked_tree))


@pytest.mark.parametrize("depths", [[], [0], [3, 0, 9, 1]])
def test_packed_trees_match_individual_tree_predictions(depths):
    x, y = make_nonlinear_data(200)
    codes = x.T.argsort().argsort()
    single_trees = [
        grown(codes, [y, np.ones(200)], depth, max_depth=depth, n_tried=2)
        for depth in depths
    ]
    packed = reduce(PackedTrees.with_tree, single_trees, PackedTrees())
    assert packed.predict(codes).tolist() == [
        tree.predict(codes).tolist() for tree in single_trees
    ]
    assert packed.predict(codes[:, :0]).shape == (len(depths), 0, 1)


def test_tree_depth_is_capped_only_by_max_depth():
    codes = np.arange(70)[None]
    stats = [np.arange(70) % 2, np.ones(70)]
    assert list(
        grown(codes, stats, max_depth=80, n_tried=1).predict(codes)[:, 0]
    ) == list(stats[0])


def test_split_tries_another_feature_when_sampled_feature_is_constant():
    codes = np.vstack([np.zeros((5, 20), int), np.arange(20)])
    stats = [np.arange(20) > 6, np.ones(20)]
    for seed in range(5):
        tree = grown(codes, stats, seed, max_depth=1, n_tried=1)
        assert (tree.feature[0], tree.threshold[0]) == (5, 6)


def test_bin_edges_use_midpoints_for_low_cardinality_and_quantiles_otherwise(spark):
    df = spark.range(1000).selectExpr(
        "array(double(id), 2D * (id % 3), 7D) AS features"
    )
    assert find_bin_edges(df, 4).tolist() == [
        [249.5, 499.5, 749.5, np.inf],
        [1, 3, np.inf, np.inf],
        [np.inf] * 4,
    ]


def test_each_boosting_parameter_matches_exact_boosting(spark):
    x, y = make_nonlinear_data(400)
    overrides = [
        {"gamma": 4.0},
        {"max_depth": 1},
        {"min_child_weight": 4},
        {"max_delta_step": 1},
        {"base_score": 0.2},
    ]
    baseline, *variants = predict_boosted_probs(
        spark, x, y, *({"n_estimators": 12, **params} for params in [{}, *overrides])
    )
    for params, probs in zip(overrides, variants):
        np.testing.assert_allclose(
            probs,
            brute_force.boosting_probs(x, y, x, n_estimators=12, **params),
            atol=0.01,
        )
        assert np.abs(probs - baseline).max() > 0.03


def test_tiny_subsample_is_not_clamped(spark):
    param_sets = (
        {"subsample": 0.01},
        {"subsample": 0.25},
        {"subsample": 1e-9, "base_score": 0.5, "min_child_weight": 0},
    )
    tiny_probs, quarter_probs, empty_sample_probs = predict_boosted_probs(
        spark, *make_nonlinear_data(200), *param_sets
    )
    assert (
        np.ptp(tiny_probs) == 0 < np.ptp(quarter_probs)
        and (empty_sample_probs == 0.5).all()
    )


@pytest.mark.parametrize(
    ("name", "params"),
    [
        ("rf", {"n_estimators": 12, "min_samples_split": 8}),
        ("xgb", {"n_estimators": 3, "max_depth": 2, "subsample": 0.7}),
    ],
)
def test_distributed_training_matches_single_partition_trees(
    spark, monkeypatch, name, params
):
    """Low limits force multiple blocks and bundles, tree aggregation of partitioned histograms, and stored margins."""
    (x, y), learner = make_nonlinear_data(900), get_learner(name)

    def fit_trees():
        with TrainingSet(
            as_dataset(spark, np.c_[x, 0 * y], y + (x[:, 2] > 1)),
            OrderedFolds(2),
            "none",
        ) as training:
            tasks = [
                TrainingTask((0, 1, 2, 3), learner.settle(params), (0, 0)),
                TrainingTask((1, 3), learner.settle(params)),
            ]
            models = learner.fit(training, tasks)
        return [
            [field.tolist() for field in tree]
            for model in models
            for tree in model.fitted
        ]

    single_partition_trees = fit_trees()
    limits = {
        training_module: {"MIN_ROWS_PER_TASK": 200},
        tree_passes: {"MAX_FETCH_BYTES": 0, "FAN_IN": 3, "CELLS_PER_PART": 1000},
        bagging: {"BRANCH_DRAWS": 400, "BUNDLE_DRAWS": 1000, "TREES_PER_GROVE": 5},
        boosting: {"MAX_COPIED_VALUES": 0, "TREES_PER_CHECKPOINT": 2},
    }
    for module, overrides in limits.items():
        for constant, value in overrides.items():
            monkeypatch.setattr(module, constant, value)
    with setting_applied(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        assert fit_trees() == single_partition_trees


@pytest.mark.parametrize("name", ["rf", "xgb"])
def test_single_model_trains_in_parallel_without_collecting_training_rows(
    spark, monkeypatch, name
):
    columns = (
        "id AS row_id",
        "'' AS sample_id",
        "int(sin(id) > 0) AS true_class",
        "sin(id) AS f_x",
    )
    df = spark.range(40_000).selectExpr(*columns)
    collected = []
    learner = get_learner(name)
    tracker = spark.sparkContext.statusTracker()

    def spy_on(action):
        return lambda frame: collected.append(action(frame)) or collected[-1]

    with TrainingSet(tables.to_dataset(df, "rows", (0, 1))) as training:
        task = TrainingTask((0,), learner.settle({"n_estimators": 2, "max_depth": 2}))
        learner.fit(training, [task._replace(params={**task.params, "max_depth": 0})])
        for method in ("collect", "toArrow"):
            monkeypatch.setattr(type(df), method, spy_on(getattr(type(df), method)))
        spark.sparkContext.setJobGroup(f"one {name}", "")
        learner.fit(training, [task])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"one {name}"))
    task_counts = [tracker.getStageInfo(min(job.stageIds)).numTasks for job in jobs]
    assert task_counts.count(training.n_partitions) >= 3 and training.n_partitions > 1
    assert max(map(len, collected)) <= max(14, training.n_partitions)


def test_boosting_shares_passes_across_folds_unless_max_passes_could_be_exceeded(
    spark, monkeypatch
):
    learner = get_learner("xgb")
    passes = []
    grow_level = boosting.grow_level
    assert (
        learner.defaults["n_estimators"] * learner.defaults["max_depth"]
        <= boosting.DEFAULT_MAX_PASSES
    )
    monkeypatch.setattr(training_module, "MIN_ROWS_PER_TASK", 300)
    monkeypatch.setattr(
        boosting,
        "grow_level",
        lambda *args: passes.append(grow_level(*args)) or passes[-1],
    )

    def fit_trees():
        params = learner.settle({"n_estimators": 3, "max_depth": 2})
        models = learner.fit(
            training,
            [
                TrainingTask((0, 1, 2), params, fold)
                for fold in training.splitter.holdouts
            ],
        )
        return [
            [field.tolist() for field in tree]
            for model in models
            for tree in model.fitted
        ]

    with TrainingSet(
        as_dataset(spark, *make_nonlinear_data(900)), OrderedFolds(5), "none"
    ) as training:
        shared_pass_trees = fit_trees()
        assert (len(shared_pass_trees), sum(passes)) == (5 * 3, 3 * 2)
        with setting_applied(spark, boosting.MAX_PASSES_SETTING, "5"):
            assert fit_trees() == shared_pass_trees and sum(passes) == 3 * 2


def test_forest_trained_on_two_rows_returns_probabilities(spark):
    learner = get_learner("rf")
    with TrainingSet(
        as_dataset(spark, np.array([[0.0], [1.0]]), np.array([0, 1]))
    ) as training:
        scores = learner.score(
            training.rows, learner.fit(training, [TrainingTask((0,), learner.defaults)])
        ).collect()
    assert [row.probs for row in scores] == [pytest.approx([0.5, 0.5], abs=0.15)] * 2


@pytest.mark.parametrize(
    "params",
    [{"subsample": 0}, {"base_score": 1}, {"n_estimators": 0}, {"max_bins": 1}],
)
def test_rejects_invalid_parameters(params):
    with pytest.raises(InvalidParametersError):
        get_learner("xgb").settle(params)


def test_forest_fitness_matches_exact_forest_at_parameter_bounds(spark, larger_dir):
    pdf = brute_force.usable(larger_dir, "binary_train", 2)
    boundary_cases = [(100, 1), (100, 10), (1, 1), (1, 10)]
    param_sets = [
        {
            "n_estimators": 10,
            "max_features": 0.25,
            "min_samples_split": min_split,
            "min_samples_leaf": min_leaf,
        }
        for min_split, min_leaf in boundary_cases
    ]
    with TrainingSet(
        tables.binary_train(spark, larger_dir), OrderedFolds(5)
    ) as training:
        candidates = [Candidate(training.all_columns, params) for params in param_sets]
        fitness = dict(
            measure(
                training, get_learner("rf"), candidates, {"fitness": "f1"}
            ).collect()
        )
    assert len(pdf) > 3000 and len(set(fitness.values())) == len(boundary_cases)
    for i, params in enumerate(param_sets):
        expected = brute_force.compute_mean_cv_metrics(
            pdf, training.feature_names, brute_force.forest_probs, **params
        )
        assert fitness[i] == pytest.approx(expected.f1, abs=0.07)


def test_max_fit_rows_caps_forest_size_but_all_rows_are_scored(spark):
    def count_forest_nodes(n_rows):
        label_expr = "CASE WHEN id = 7 THEN 2 WHEN hash(id) % 4 = 0 THEN 1 ELSE 0 END AS true_class"
        df = spark.range(n_rows).selectExpr(
            "id AS row_id", "'' AS sample_id", label_expr, "sin(id) AS f_noise"
        )
        with TrainingSet(tables.to_dataset(df, "rows", (0, 1, 2))) as training:
            (model,) = learner.fit(
                training,
                [
                    TrainingTask(
                        (0,), learner.settle({"n_estimators": 10, "max_fit_rows": 2000})
                    )
                ],
            )
            assert learner.score(training.rows, [model]).count() == n_rows
            expected_counts = [
                2000 * training.class_counts[label] / n_rows for label in range(3)
            ]
            sampled_counts = np.bincount(to_pandas(training.fit_rows(2000)).true_class)
        assert (
            list(sampled_counts) == pytest.approx(expected_counts, abs=1)
            and sampled_counts[2] == 1
        )
        return sum(len(tree.feature) for tree in model.fitted)

    learner = get_learner("rf")
    assert count_forest_nodes(40_000) == pytest.approx(
        count_forest_nodes(2000), rel=0.1
    )


def test_batched_model_scoring_matches_unbatched(spark, made_dir, monkeypatch):
    learner = get_learner("rf")
    with TrainingSet(tables.binary_train(spark, made_dir), OrderedFolds(3)) as training:
        tasks = [
            TrainingTask((2, 3, 4), learner.settle({"n_estimators": 7}), fold)
            for fold in training.splitter.holdouts
        ]
        expected = to_pandas(learner.score(training.rows, learner.fit(training, tasks)))
        monkeypatch.setattr(trees, "NODES_PER_BATCH", 1)
        pd.testing.assert_frame_equal(
            to_pandas(learner.evaluate(training, tasks, training.rows)[0]), expected
        )


def test_exported_nodes_respect_exact_min_split_and_min_leaf_sizes(spark, larger_dir):
    nodes = to_pandas(evaluations.saved_forest_nodes(spark, larger_dir)).set_index(
        ["tree_no", "node_no"]
    )
    splits = nodes[nodes.feature.notna()].reset_index()
    leaves = nodes[nodes.feature.isna()]
    left, right = (
        nodes.n_rows[list(zip(splits.tree_no, splits[side]))].to_numpy()
        for side in ("left_no", "right_no")
    )
    assert splits.tree_no.nunique() == 100 and list(left + right) == list(splits.n_rows)
    assert (splits.n_rows.min(), leaves.n_rows.min()) == (50, 10) and (
        leaves.n_rows < 25
    ).mean() > 0.2
    assert leaves[["threshold", "left_no", "right_no"]].isna().all(axis=None)


def test_single_core_subprocess_reproduces_forest_and_scores_match_exported_nodes(
    spark, made_dir, tmp_path
):
    nodes = to_pandas(
        evaluations.saved_forest_nodes(spark, made_dir, str(tmp_path / "here"))
    )
    script = f"""if True:
        from pyspark.sql import SparkSession
        from foldsmith.cli import main
        options = {{"spark.master": "local[1]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "3"}}
        spark = SparkSession.builder.config(map=options).getOrCreate()
        out = ["--out", "{tmp_path}/there"]
        assert main(["job", "--name", "saved_forest_nodes", "--tables", "{made_dir}", *out], spark) == 0
        data = ["--data", "{made_dir}/binary_test.parquet", "--id", "row_id"]
        assert main(["predict", "--model", "{tmp_path}/here/binary_train_RF_model", *data, *out], spark) == 0
    """
    subprocess.run(
        [sys.executable, "-c", script],
        check=True,
        timeout=600,
        cwd=Path(__file__).parents[1],
    )
    subprocess_nodes = pd.read_parquet(tmp_path / "there/saved_forest_nodes")
    nodes, subprocess_nodes = (
        pdf.set_index(["tree_no", "node_no"]).sort_index()
        for pdf in (nodes, subprocess_nodes)
    )
    pd.testing.assert_frame_equal(nodes, subprocess_nodes)

    def get_leaf_prob(row, tree_no):
        node = node_lookup[tree_no, 0]
        while isinstance(node["feature"], str):
            node = node_lookup[
                tree_no,
                node[
                    (
                        "left_no"
                        if row[node["feature"]] <= node["threshold"]
                        else "right_no"
                    )
                ],
            ]
        return node["prob_1"]

    node_lookup = nodes.to_dict("index")
    rows = brute_force.usable(made_dir, "binary_test").to_dict("records")
    scores = read_report(tmp_path / "there/binary_test_RF_prob.csv").sort_values(
        "row_id"
    )
    np.testing.assert_allclose(
        scores.prob_1,
        [np.mean([get_leaf_prob(row, n) for n in range(100)]) for row in rows],
    )


def test_forest_evaluation_collects_one_row_per_tree_and_preserves_importances(
    spark, monkeypatch
):
    learner, collected = get_learner("rf"), []

    def spy_on(action):
        return lambda frame: collected.append(action(frame)) or collected[-1]

    with TrainingSet(
        as_dataset(spark, *make_nonlinear_data(600)), scaling="none"
    ) as training:
        params = learner.settle(
            {"n_estimators": 6, "min_samples_split": 2, "min_samples_leaf": 1}
        )
        tasks = [TrainingTask((0, 1, 2), params), TrainingTask((1, 2), params)]
        models = learner.fit(training, tasks)
        for method in ("collect", "toArrow"):
            monkeypatch.setattr(
                type(training.rows),
                method,
                spy_on(getattr(type(training.rows), method)),
            )
        _, importances = learner.evaluate(training, tasks, training.rows)
    assert max(map(len, collected)) == 12
    for actual, model in zip(importances, models):
        assert [item.value for item in actual] == pytest.approx(
            [item.value for item in learner.importances(model)]
        )


def test_histogram_subtraction_scans_fewer_rows_and_produces_same_tree(monkeypatch):
    (x, y), row_counts, original = make_nonlinear_data(300), [], TreeGrower.histograms
    grow_tree = partial(
        grown,
        x.T.argsort().argsort(),
        [y - 0.5, np.ones(300)],
        max_depth=7,
        n_tried=3,
        ridge=1,
        unit=0.5,
    )
    monkeypatch.setattr(
        TreeGrower,
        "histograms",
        lambda *args: row_counts.append(len(args[-1].rows)) or original(*args),
    )
    subtraction_tree = grow_tree()
    assert row_counts == [300] and len(subtraction_tree.feature) > 30
    monkeypatch.setattr(tree_growth, "VALUES_PER_STEP", 50)
    assert all(map(np.array_equal, grow_tree(), subtraction_tree))


def test_tree_scoring_combines_small_arrow_batches(spark, monkeypatch):
    def echo_batch_size(features):
        return np.full((2, features.shape[1]), float(features.shape[1])), np.zeros(
            features.shape[1], np.int32
        )

    monkeypatch.setattr(trees.TreeLearner, "predictor", lambda *_: echo_batch_size)
    df = spark.range(0, 500, 1, 1).selectExpr("id", "array(double(id)) AS features")
    with setting_applied(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        scores = (
            get_learner("rf")
            .score(df, [Model(TrainingTask((0,), {}), (0, 1), None, None)])
            .collect()
        )
    assert [(row.id, row.probs[0]) for row in scores] == [(i, 500) for i in range(500)]
