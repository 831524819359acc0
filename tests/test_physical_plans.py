"""Tests for physical plan properties that matter at scale but have no visible effect on small data."""

import re

import pytest

from foldsmith.operators import ordering
from foldsmith.operators.fold_columns import ordered_folds_sql
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.splits import StratifiedGroupSplitter
from foldsmith.queries import fold_reports, holdout_reports, preparation, search_history
from foldsmith.runtime import materialize_by
from foldsmith.search import fitness


@pytest.fixture
def plan_of(spark, made_dir, capsys):
    def explain(job) -> str:
        job(spark, made_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (preparation.approx_stratified_folds, 0),
        (preparation.sample_without_replacement, 0),
        (preparation.standardise_test_rows, 0),
        (search_history.population_mutation, 0),
        (preparation.stratified_folds, 1),
        (holdout_reports.score_histogram_holdout, 1),
        (holdout_reports.best_threshold, 1),
        (fold_reports.cv_mean_scores, 1),
        (fold_reports.fold_metric_summary, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_cross_joins_or_python_udfs(
    plan_of, job, n_shuffles
):
    operators = extract_operators(plan_of(job))
    assert operators.count("Exchange") == n_shuffles
    assert not [
        name
        for name in operators
        if re.search("Cartesian|NestedLoop|Python|Arrow", name)
    ]


def test_fold_metrics_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(fold_reports.fold_metric_summary)
    assert "PushedFilters: [IsNotNull(true_class), IsNotNull(pred_class)]" in plan
    assert not re.search("probs|sample_id|collect_list", plan)


def test_family_selection_applies_group_limit_before_shuffle(plan_of):
    operators = extract_operators(plan_of(search_history.family_selection))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_search_gain_scans_scores_once(plan_of):
    assert extract_operators(plan_of(fold_reports.search_gain)).count("Scan") == 1


def test_exact_auc_aggregates_by_score_once(plan_of, monkeypatch):
    """Cumulative offsets between slices come from aggregating the input rows directly by slice."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 10)
    plan = plan_of(holdout_reports.holdout_curve_areas)
    assert (
        extract_operators(plan).count("Scan"),
        extract_operators(plan).count("Exchange"),
    ) == (2, 5)
    assert len(re.findall(r"hashpartitioning\([^)]*negated", plan)) == 1


def test_collects_folds_per_row_without_sort(spark, capsys):
    scores = spark.range(7).selectExpr(
        "id div 4 AS row_id", "2 - id % 3 AS repeat_no", "id % 2 AS fold"
    )
    folds = aggregate(
        scores,
        ["row_id"],
        ordered_folds_sql(StratifiedGroupSplitter(n_folds=2, n_repeats=3).holdouts),
    )
    folds.explain("formatted")
    assert not {"ObjectHashAggregate", "Sort"} & set(
        extract_operators(capsys.readouterr().out)
    )
    assert dict(folds.collect()) == {0: [0, 1, 0, 1], 1: [1, 0, 0]}


def test_auc_fitness_avoids_window_over_scores(spark, capsys):
    columns = (
        "int(id % 2) AS model_no",
        "int(id IN (2, 6, 7)) AS true_class",
        "array(1 - id / 8, id / 8) AS probs",
    )
    areas = fitness._weighted_areas(
        spark.range(8).selectExpr(*columns), (0, 1), {"fitness": "auc_roc"}
    )
    areas.explain("formatted")
    assert "Window" not in extract_operators(capsys.readouterr().out)
    assert dict(areas.collect()) == {0: 0.75, 1: 1.0}


def test_materialize_by_writes_partitions_without_sort(spark):
    stored = materialize_by(
        spark.range(0, 90, 1, 2).selectExpr("id", "int(id % 3) AS model_no"),
        "model_no",
        3,
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in extract_operators(plan) and "Sort" not in extract_operators(
        plan
    )
    assert (
        sorted(stored.collect()) == [(i, i % 3) for i in range(90)]
        and len(stored.inputFiles()) == 6
    )
