"""Genetic search queries, with optional evaluation of the best candidate."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays, transform

from foldsmith.learners import get_learner
from foldsmith.learners.base import Learner, ParamRange
from foldsmith.learners.estimators import CustomLearner
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.confusion import confusion_matrix
from foldsmith.operators.splits import FIVE_BY_TWO, OrderedFolds, StratifiedFolds
from foldsmith.operators.thresholds import bin_counts, threshold_sweep
from foldsmith.plans.search_reports import write_progress
from foldsmith.plans.selection import prune_search_evaluate, search_and_evaluate
from foldsmith.queries import tables
from foldsmith.queries.tables import Out
from foldsmith.runtime import local_frame, run_concurrently
from foldsmith.search.fitness import Candidate, measure
from foldsmith.search.genetic import (
    SearchSettings,
    BestCandidate,
    run_search,
    search_log,
)

STANDARD_SEARCH = SearchSettings(population=10, generations=5, scaling="all")

DECISION_TREE_SPACE = (
    ParamRange("maxDepth", "int", 2, 8),
    ParamRange("minInstancesPerNode", "int", 5, 50),
    ParamRange("minInfoGain", "float", 0.0, 0.005),
)

_C_PARAM_EXPR = "params['C'] AS c"


def search_holdout_evaluate_binary(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Run a binary logistic regression search and evaluate the best candidate on the test set.

    If ``out`` already contains this search, the job warns and resumes it.
    """
    train, test = tables.load_binary_train_test(spark, data_dir)
    best, result = search_and_evaluate(
        train, test, "logistic", tables.output(spark, out, resume=True)
    )
    return result.fold_metrics.withColumns(_best_candidate_columns(best)).selectExpr(
        "features",
        "c",
        "fitness",
        f"{best.n_rows}L AS n_train",
        "n_rows AS n_test",
        "metrics['Accuracy'] AS accuracy",
        "metrics['F1measure_ave_binary'] AS f1",
        "metrics['AUC_ROC_1'] AS auc_roc",
    )


def search_holdout_evaluate_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Run a five-class logistic regression search and return the best model's per-class test precision and recall."""
    train, test = tables.load_multiclass_train_test(spark, data_dir)
    best, result = search_and_evaluate(
        train, test, "logistic", tables.output(spark, out)
    )
    per_class_df = result.fold_metrics.withColumn(
        "class_no", explode(lit(list(result.classes)))
    ).selectExpr(
        "class_no",
        "bigint(coalesce(metrics['Support_' || class_no], 0)) AS support",
        "coalesce(metrics['Precision_' || class_no], 0) AS precision",
        "coalesce(metrics['Recall_' || class_no], 0) AS recall",
    )
    return per_class_df.withColumns(_best_candidate_columns(best))


def search_cv_evaluate_binary(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Run a binary logistic regression search and sweep thresholds over the best candidate's mean CV scores."""
    dataset = tables.binary_train(spark, data_dir)
    best, result = search_and_evaluate(
        dataset, None, "logistic", tables.output(spark, out)
    )
    scores_df = result.mean_scores.selectExpr(
        "prob_means[1] AS score", "true_class = 1 AS positive"
    )
    sweep_df = threshold_sweep(bin_counts(scores_df, []))
    counts_df = sweep_df.selectExpr(
        "step", "tp", "fn", "fp", "tn", "tp + fn + fp + tn AS n_rows"
    )
    return counts_df.withColumns(_best_candidate_columns(best))


def search_cv_evaluate_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Run a five-class logistic regression search and return the best candidate's cross-validated confusion matrix."""
    dataset = tables.load_multiclass_dataset(spark, data_dir)
    best, result = search_and_evaluate(
        dataset, None, "logistic", tables.output(spark, out)
    )
    matrix_df = confusion_matrix(result.mean_scores, [], result.classes)
    return matrix_df.selectExpr(
        "*", "sum(n) OVER (PARTITION BY true_class) AS support"
    ).withColumns(_best_candidate_columns(best))


def search_score_unlabelled(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Run a binary logistic regression search, refit the best candidate without scaling and score unlabelled rows."""
    train = tables.binary_train(spark, data_dir)
    test = tables.unlabelled_rows(spark, data_dir)
    folder = tables.output(spark, out)
    best, result = search_and_evaluate(
        train, test, "logistic", folder, STANDARD_SEARCH, scaling="none"
    )
    scores_df = result.scores.withColumns(_best_candidate_columns(best))
    return scores_df.selectExpr(
        "row_id", "sample_id", "probs[1] AS prob_1", "features", "c"
    )


def prefilter_search_evaluate(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return the test ROC AUC with all features, after pruning by importance and after the genetic search."""
    train, test = tables.load_binary_train_test(spark, data_dir)
    folder = tables.output(spark, out, resume=True)
    stages = prune_search_evaluate(
        train, test, "logistic", folder, ranking_folds=StratifiedFolds(n_folds=5)
    ).stages
    stage_dfs = (
        stage.evaluation.fold_metrics.select(
            lit(name).alias("stage"),
            lit(list(stage.features)).alias("features"),
            lit(stage.params["C"]).alias("c"),
            col("n_rows").alias("n_test"),
            expr("metrics['AUC_ROC_1'] AS auc_roc"),
        )
        for name, stage in stages.items()
    )
    return reduce(DataFrame.unionByName, stage_dfs)


def prefilter_search_cv_evaluate(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Prune features by random forest importance, search the rest and cross-validate the best candidate.

    Uses 20 x 5 repeated cross-validation instead of a test set.
    """
    dataset = tables.binary_train(spark, data_dir)
    folder = tables.output(spark, out)
    result = prune_search_evaluate(
        dataset, None, "logistic", folder, ranking_folds=FIVE_BY_TWO
    )
    per_fold_df = result.stages["searched"].evaluation.fold_metrics
    f1, auc_roc = per_fold_df.selectExpr(
        "avg(metrics['F1measure_ave_binary'])", "avg(metrics['AUC_ROC_1'])"
    ).first()
    return result.ranking.select(
        "feature",
        "importance_mean",
        col("feature").isin(*result.kept).alias("kept"),
        col("feature").isin(*result.winner.features).alias("chosen"),
        lit(result.winner.n_rows).cast("bigint").alias("n_rows"),
        lit(result.winner.params["C"]).alias("c"),
        lit(f1).cast("double").alias("f1"),
        lit(auc_roc).cast("double").alias("auc_roc"),
    )


def prefilter_search_score_unlabelled(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Prune features at the strict importance threshold, search the rest and score unlabelled rows.

    The best candidate is refitted without scaling before scoring.
    """
    datasets = tables.binary_train(spark, data_dir), tables.unlabelled_rows(
        spark, data_dir
    )
    result = prune_search_evaluate(
        *datasets,
        "logistic",
        tables.output(spark, out),
        STANDARD_SEARCH,
        scaling="none",
        ranking_folds=FIVE_BY_TWO,
    )
    importances = [
        mean
        for _, mean in sorted(
            result.ranking.select("feature", "importance_mean").collect()
        )
    ]
    pruning_cols = {"importances": lit(importances), "kept": lit(list(result.kept))}
    scores_df = result.stages["searched"].evaluation.scores.withColumns(
        pruning_cols | _best_candidate_columns(result.winner)
    )
    return scores_df.selectExpr(
        "row_id", "sample_id", "probs[1] AS prob_1", *pruning_cols, "features", "c"
    )


def search_and_report_progress(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    population: int = 10,
    generations: int = 5,
    restarts: int = 3,
) -> DataFrame:
    """Run a logistic regression search and report progress and feature agreement across restarts from its log.

    Returns one row per trial. For each of the trial's features, ``n_selected`` counts the restarts
    whose best candidate includes it.
    """
    dataset = tables.binary_train(spark, data_dir)
    folder = tables.output(spark, out)
    settings = replace(
        STANDARD_SEARCH,
        population=population,
        generations=generations,
        restarts=restarts,
    )
    trace_df = run_search(dataset, "logistic", folder, settings).trace()
    progress_df, agreement_df = write_progress(
        search_log(dataset, "logistic", folder, settings).read(), folder
    )
    selection_counts = dict(agreement_df.select("feature_pos", "n_selected").collect())
    counts_by_position = [
        selection_counts.get(position, 0) for position in range(len(dataset.selected))
    ]
    counts_by_name = map_from_arrays(
        lit(list(dataset.selected)), lit(counts_by_position)
    )
    trials_df = progress_df.join(
        trace_df.selectExpr("trial_no", "generation", "features", _C_PARAM_EXPR),
        "trial_no",
    )
    return trials_df.select(
        *(
            "trial_no",
            "restart",
            "generation",
            "features",
            "c",
            "fitness",
            "best_so_far",
        ),
        expr(
            "row_number() OVER (PARTITION BY restart ORDER BY fitness DESC, trial_no) = 1 AS is_winner"
        ),
        transform("features", lambda name: counts_by_name[name]).alias("n_selected"),
    )


def feature_search_multistart(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return the full trace of a logistic regression search with three random starts."""
    settings = replace(STANDARD_SEARCH, restarts=3)
    search = run_search(
        tables.binary_train(spark, data_dir),
        "logistic",
        tables.output(spark, out),
        settings,
    )
    return search.trace().selectExpr(
        "restart",
        "generation",
        "slot",
        "features",
        _C_PARAM_EXPR,
        "fitness",
        "best_fitness",
    )


def feature_search_resume(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Compare an uninterrupted search with the same search stopped and resumed from its output folder."""
    dataset = tables.binary_train(spark, data_dir)
    folder = tables.output(spark, out)

    def run_attempt(name: str, stop_after: int | None) -> DataFrame:
        search = run_search(
            dataset, "logistic", folder.within(name), STANDARD_SEARCH, stop_after
        )
        if stop_after is not None:
            search = run_search(
                dataset,
                "logistic",
                replace(folder.within(name), resume=True),
                STANDARD_SEARCH,
            )
        best_df = search.best_so_far()
        return best_df.selectExpr(
            f"'{name}' AS attempt",
            "generation",
            "start_no",
            "features",
            _C_PARAM_EXPR,
            "fitness",
        )

    baseline_df, resumed_df = run_concurrently(
        spark,
        [partial(run_attempt, "straight", None), partial(run_attempt, "resumed", 1)],
    )
    return baseline_df.unionByName(resumed_df)


def search_with_chosen_metric(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return the best candidates from logistic regression searches optimizing accuracy, recall and ROC AUC."""
    dataset = tables.binary_train(spark, data_dir)
    folder = tables.output(spark, out)

    def search_by_metric(metric: str) -> DataFrame:
        search = run_search(
            dataset,
            "logistic",
            folder.within(metric),
            replace(STANDARD_SEARCH, metric=metric),
        )
        return search.best().selectExpr(
            f"'{metric}' AS metric", "n_rows", "features", _C_PARAM_EXPR, "fitness"
        )

    searches = (
        partial(search_by_metric, metric)
        for metric in ("accuracy", "recall", "roc_auc")
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, searches))


def search_with_evaluator(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    population: int = 10,
    generations: int = 5,
) -> DataFrame:
    """Return the best logistic regression model by generation, ranked by Spark ML's log loss evaluator."""
    settings = replace(
        _search_settings(population, generations),
        metric=MulticlassClassificationEvaluator(metricName="logLoss"),
    )
    return _run_search_with_progress(
        spark,
        data_dir,
        out,
        "logistic",
        settings,
        _C_PARAM_EXPR,
        "-fitness AS log_loss",
    )


def linear_svm_search(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    population: int = 10,
    generations: int = 5,
) -> DataFrame:
    """Return the best features, C and tolerance for a linear SVM, by generation."""
    return _run_search_with_progress(
        spark,
        data_dir,
        out,
        "lnsvm",
        _search_settings(population, generations),
        _C_PARAM_EXPR,
        "params['tol'] AS tol",
    )


def kernel_svm_search(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    population: int = 10,
    generations: int = 5,
) -> DataFrame:
    """Return the best features for a kernel SVM, by generation."""
    return _run_search_with_progress(
        spark,
        data_dir,
        out,
        "svm",
        _search_settings(population, generations),
        _C_PARAM_EXPR,
    )


def forest_search(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    population: int = 4,
    generations: int = 2,
) -> DataFrame:
    """Return the best features and hyperparameters for a random forest, by generation."""
    param_exprs = _param_columns(get_learner("rf").space)
    return _run_search_with_progress(
        spark,
        data_dir,
        out,
        "rf",
        _search_settings(population, generations),
        *param_exprs,
    )


def boosting_search(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    population: int = 10,
    generations: int = 5,
) -> DataFrame:
    """Return the best features and boosting hyperparameters over the full ``param_space`` ranges, by generation."""
    space_df = (
        tables.read(spark, data_dir, "param_space")
        .filter("learner = 'xgb'")
        .drop("learner")
    )
    space = [ParamRange(*fields) for _, *fields in sorted(space_df.collect())]
    settings = replace(_search_settings(population, generations), space=space)
    return _run_search_with_progress(
        spark, data_dir, out, "xgb", settings, *_param_columns(space)
    )


def search_with_custom_learner(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    learner: Learner | None = None,
    population: int = 10,
    generations: int = 5,
) -> DataFrame:
    """Run a search with a custom learner and its search space, defaulting to a decision tree."""
    learner = learner or CustomLearner(
        "tree", DecisionTreeClassifier(seed=1), DECISION_TREE_SPACE
    )
    return _run_search_with_progress(
        spark,
        data_dir,
        out,
        learner,
        _search_settings(population, generations),
        *_param_columns(learner.space),
    )


def candidate_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three values of C with all features and with each feature left out, in one batch."""
    with TrainingSet(
        tables.binary_train(spark, data_dir), OrderedFolds(n_folds=5), scaling="all"
    ) as training:
        grid = [
            (
                name,
                c_no,
                Candidate(
                    tuple(
                        column for column in training.all_columns if column != left_out
                    ),
                    {"C": c},
                ),
            )
            for left_out, name in [(None, "none"), *enumerate(training.feature_names)]
            for c_no, c in enumerate((0.1, 1.0, 10.0))
        ]
        metrics = {"fitness": "f1", "accuracy": "accuracy", "auc_roc": "roc_auc"}
        metrics_df = measure(
            training,
            get_learner("logistic"),
            [candidate for *_, candidate in grid],
            metrics,
        )
    rows = [
        (index, name, c_no, len(candidate.columns))
        for index, (name, c_no, candidate) in enumerate(grid)
    ]
    candidates_df = local_frame(
        spark, rows, "candidate_no int, left_out string, c_no int, n_features int"
    )
    return candidates_df.join(metrics_df, "candidate_no").drop("candidate_no")


def _search_settings(population: int, generations: int) -> SearchSettings:
    return replace(STANDARD_SEARCH, population=population, generations=generations)


def _best_candidate_columns(best: BestCandidate) -> dict[str, Column]:
    return {
        "features": lit(best.features),
        "c": lit(best.params["C"]),
        "fitness": lit(best.fitness),
    }


def _param_columns(space: list[ParamRange]) -> list[str]:
    sql_types = {"int": "int", "float": "double"}
    return [
        f"{sql_types[kind]}(params['{name}']) AS {name}"
        for name, kind, *_ in space
        if kind in sql_types
    ]


def _run_search_with_progress(
    spark: SparkSession,
    data_dir: str,
    out: Out,
    learner: Learner | str,
    settings: SearchSettings,
    *param_exprs: str,
) -> DataFrame:
    search = run_search(
        tables.binary_train(spark, data_dir),
        learner,
        tables.output(spark, out),
        settings,
    )
    return search.best_so_far().selectExpr(
        "generation", "n_rows", "features", *param_exprs, "fitness"
    )
