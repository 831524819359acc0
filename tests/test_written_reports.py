"""Output of the jobs that process stored scores, logs and raw files, and idempotency of repeated loads."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldsmith.learners import get_learner
from foldsmith.operators import ordering
from foldsmith.plans.evaluation import _wide_scores
from foldsmith.plans.ingest import IngestedFiles
from foldsmith.plans.search_reports import upsert_trace
from foldsmith.plans.summary import read_summary
from foldsmith.queries import (
    data_checks,
    fold_reports,
    holdout_reports,
    search_history,
    tables,
)
from tests.support import assert_matches_sql, read_report, to_pandas


def test_large_run_export_preserves_order_across_part_files(
    spark, made_dir, out, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 10)
    wide_scores = to_pandas(
        fold_reports.cv_scores_wide_export(spark, made_dir, out.path)
    )
    expected = wide_scores.query("dataset == 'a' and learner == 'rf'").sort_values(
        "row_no"
    )
    report_dir = Path(out.path) / "prob_mean/name=a@rf"
    actual = read_report(report_dir, converters={"sample_id": str})
    assert len(list(report_dir.glob("part-*"))) > 1 and list(actual.sample_id) == list(
        expected.sample_id
    )
    assert list(actual)[:4] == [
        "sample_id",
        "true_class",
        "prob_1_cv0_seed0",
        "prob_1_cv1_seed0",
    ]
    np.testing.assert_allclose(
        actual.iloc[:, 2:], np.c_[np.stack(expected.scores), expected.prob_mean]
    )


def test_importance_reports_have_run_specific_columns(spark, made_dir, out):
    fold_reports.importance_means(spark, made_dir, out.path)
    long_run, short_run = (
        read_report(out / f"imp_mean/name={run}@logistic") for run in ("a", "b~2Fc")
    )
    assert list(short_run) == [
        "variable",
        "importance_cv0_seed0",
        "importance_cv1_seed0",
        "importance_mean",
    ]
    assert list(long_run)[-2] == "importance_cv1_seed10" and "面積, 大" in set(
        long_run.variable
    )
    np.testing.assert_allclose(
        long_run.iloc[:, 1:-1].mean(axis=1), long_run.importance_mean, atol=1e-11
    )


def test_rescored_summary_includes_full_confusion_matrix(spark, made_dir, out):
    metrics = to_pandas(
        fold_reports.rescore_multiclass_summary(spark, made_dir, out.path)
    ).query("dataset == '多値/b'")
    summary = read_report(out / "eva_rescored/name=~E5~A4~9A~E5~80~A4~2Fb@rf")
    confusion_counts = summary.filter(like="CM_true").iloc[0]
    assert (
        len(confusion_counts) == len(metrics) ** 2
        and confusion_counts.sum() == metrics.support.sum()
    )
    assert summary.precision_weighted[0] == pytest.approx(
        np.average(metrics.precision, weights=metrics.support)
    )


def test_writes_one_threshold_sweep_per_score_file(spark, made_dir, out):
    holdout_reports.threshold_sweep_holdout(spark, made_dir, out.path)
    sweep = read_report(out / "confusion_matrix/name=out~2F1@a_RFprob.csv")
    assert list(sweep.threshold) == [step / 20 for step in range(1, 20)]
    assert len(list(Path(out.path).glob("confusion_matrix/name=*"))) == 5


def test_summary_aligns_columns_across_runs_with_different_classes(
    spark, made_dir, out
):
    fold_reports.summary_table_append(spark, made_dir, out.path)
    summary = to_pandas(read_summary(out)).set_index(["dataset", "learner"])
    assert len(summary) == 6 and summary.Support_0.notna().all()
    assert summary.Support_3["多値/b", "rf"] > 0 and np.isnan(
        summary.Support_3["a", "rf"]
    )


def test_best_results_are_written_as_job_input(spark, made_dir, out):
    best = search_history.best_search_result(spark, made_dir, out.path).first()
    result_dir = out / f"extracts/1/best_files/name={best.search_id}"
    combined_text = (result_dir / "part=01_score_cols_params").read_text()
    assert combined_text.splitlines() == [
        str(best.score),
        best.cols_text,
        best.param_text,
    ]
    assert set(
        get_learner("logistic").settle((result_dir / "part=04_params").read_text())
    ) == {"C", "random_state"}


def test_new_log_lines_are_upserted_into_trace(spark, made_dir, out):
    log_df = tables.read(spark, made_dir, "search_log")
    upsert_trace(log_df.where("line_no < 40 AND line_text NOT LIKE 'score%'"), out)
    assert_matches_sql(upsert_trace(log_df, out), "search_log_to_trace", made_dir)


def test_fitness_memo_lookup_is_idempotent(spark, made_dir, out):
    search_history.fitness_memo_lookup(spark, made_dir, out.path)
    initial_memo = pd.read_parquet((out / "fitness_memo").path)
    assert_matches_sql(
        search_history.fitness_memo_lookup(spark, made_dir, out.path),
        "fitness_memo_lookup",
        made_dir,
    )
    assert sorted(pd.read_parquet((out / "fitness_memo").path).genome_id) == sorted(
        initial_memo.genome_id
    )


def test_reingesting_files_does_not_duplicate_lines(spark, made_dir, out):
    files_df, runs_df = (
        tables.read(spark, made_dir, name) for name in ("csv_files", "run_manifest")
    )
    ingested = IngestedFiles(out)
    ingested.load(files_df.where("file_id < 5"), runs_df)
    ingested.load(files_df, runs_df)
    assert_matches_sql(ingested.lines(), "ingest_dataset_files", made_dir)
    assert ingested.quarantine.read().where("line_text IS NULL").isEmpty()


def test_column_extracts_put_id_first_and_optional_target_last(spark, made_dir, out):
    extracted = to_pandas(
        data_checks.extract_selected_columns(spark, made_dir, out.path)
    )
    train = read_report(out / "reduced/name=a_train_ga_svm@train@8")
    assert list(train) == ["番号", "rate", "pull, peak", "y"]
    assert len(train) == len(extracted.query("run_id == 8 and file_role == 'train'"))
    assert list(read_report(out / "reduced/name=b.v2_test_ga_svm@test@8")) == [
        "番号",
        "rate",
        "pull, peak",
    ]
    problems = pd.read_parquet((out / "problems").path).set_index("run_id")
    assert problems.problem[3] == "unusable_positions" and list(
        problems.absent_columns[8]
    ) == ["y"]


def test_score_report_orders_rows_without_sort_or_object_hash_aggregation(
    spark, capsys
):
    scores = spark.range(6).selectExpr(
        "id div 2 AS row_id",
        "string(9 - id div 2) AS sample_id",
        "1 AS true_class",
        "int(id % 2) AS repeat_no",
        "int(id % 3 = 0) AS fold",
        "array(1 - id / 8, id / 8) AS probs",
    )
    report = _wide_scores(scores, [0, 1], [(0, 0), (0, 1), (1, 0), (1, 1)])
    report.explain()
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    assert list(map(tuple, report.collect())) == [
        ("7", 1, 0.5, None, 0.625, None, 0.5625),
        ("8", 1, 0.25, None, None, 0.375, 0.3125),
        ("9", 1, None, 0.0, 0.125, None, 0.0625),
    ]
