"""Batched cross-validation of candidates, the most expensive step of every search."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from foldsmith.learners.base import Learner, Params, TrainingTask
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.class_curves import class_curve_areas
from foldsmith.operators.confusion import group_report
from foldsmith.operators.grouping import aggregate
from foldsmith.runtime import local_frame, materialize, materialize_by, run_concurrently

# A scoring rule takes the held-out scores (model_no, true_class, pred_class, probs) of multiple models
# and returns model_no and one metric value per model; higher is better.
ScoringRule = Callable[[DataFrame], DataFrame]
Metric = str | ScoringRule | Evaluator

# Built-in metrics: computed for class 1 in binary classification, otherwise weighted by support.
COUNT_METRICS = ("f1", "accuracy", "precision", "recall")
CURVE_METRICS = {"roc_auc": "auc_roc", "average_precision": "auc_pr"}
METRICS = (*COUNT_METRICS, *CURVE_METRICS)


class Candidate(NamedTuple):
    columns: tuple[int, ...]
    params: Params


def is_metric(metric: object) -> bool:
    return callable(metric) or isinstance(metric, Evaluator) or metric in METRICS


def measure(
    training: TrainingSet,
    learner: Learner,
    candidates: Sequence[Candidate],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Return one row per ``candidate_no`` with each named metric averaged over the held-out folds."""
    holdouts = training.splitter.holdouts
    tasks = [
        TrainingTask(
            candidate.columns, {**learner.defaults, **candidate.params}, holdout
        )
        for candidate in candidates
        for holdout in holdouts
    ]
    per_model_df = _compute_model_metrics(training, learner, tasks, metrics)
    per_fold_df = per_model_df.selectExpr(
        "*", f"int(model_no div {len(holdouts)}) AS candidate_no"
    )
    return aggregate(
        per_fold_df,
        ["candidate_no"],
        *(f"avg(nanvl({name}, NULL)) AS {name}" for name in metrics),
    )


def _compute_model_metrics(
    training: TrainingSet,
    learner: Learner,
    tasks: Sequence[TrainingTask],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Compute metrics by ``model_no``. A model may span several rows, each with some metrics set and the rest null."""
    count_exprs = [
        f"{metric} AS {name}"
        for name, metric in metrics.items()
        if metric in COUNT_METRICS
    ]
    if len(count_exprs) == len(metrics):
        counts_df = learner.count_decisions(training, tasks)
        return group_report(counts_df, ["model_no"], "sum(n)").selectExpr(
            "model_no", *count_exprs
        )

    scores_df, _ = learner.evaluate(
        training, tasks, training.rows.drop("row_id", "sample_id")
    )
    auc_cols = {
        name: CURVE_METRICS[metric]
        for name, metric in metrics.items()
        if metric in CURVE_METRICS
    }
    if auc_cols:
        # Curve metrics scan the scores more than once. Store pred_class only if another metric needs it.
        scores_df = materialize(
            scores_df.drop("pred_class") if len(auc_cols) == len(metrics) else scores_df
        )
    metric_dfs = [
        rule(scores_df).toDF("model_no", name)
        for name, rule in metrics.items()
        if callable(rule)
    ]
    for name, evaluator in metrics.items():
        if isinstance(evaluator, Evaluator):
            metric_dfs.append(
                _apply_evaluator(
                    evaluator, scores_df, training.classes, len(tasks)
                ).toDF("model_no", name)
            )
    if count_exprs:
        metric_dfs.append(
            group_report(scores_df, ["model_no"]).selectExpr("model_no", *count_exprs)
        )
    if auc_cols:
        metric_dfs.append(_weighted_areas(scores_df, training.classes, auc_cols))

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )


def _apply_evaluator(
    evaluator: Evaluator, scores_df: DataFrame, classes: Sequence[int], n_models: int
) -> DataFrame:
    """Evaluate each model with a Spark ML evaluator, negating the metric if lower is better.

    Labels are encoded as their indices in ``classes``.
    """
    labels = lit(list(classes))
    prob_vector = array_to_vector(col("probs"))
    label, prediction = (
        (array_position(labels, col(name)) - 1.0)
        for name in ("true_class", "pred_class")
    )
    default_cols = {
        "label": label,
        "prediction": prediction,
        "probability": prob_vector,
        "rawPrediction": prob_vector,
    }
    input_cols = {
        (
            evaluator.getOrDefault(f"{name}Col")
            if evaluator.hasParam(f"{name}Col")
            else name
        ): column
        for name, column in default_cols.items()
    }
    partitioned_df = materialize_by(scores_df, "model_no", n_models)

    def evaluate(model_no: int) -> tuple[int, float]:
        value = float(
            evaluator.evaluate(
                partitioned_df.filter(f"model_no = {model_no}").withColumns(input_cols)
            )
        )
        return model_no, value if evaluator.isLargerBetter() else -value

    values = run_concurrently(
        scores_df.sparkSession,
        (partial(evaluate, model_no) for model_no in range(n_models)),
    )
    return local_frame(scores_df.sparkSession, values, "model_no int, value double")


def _weighted_areas(
    scores_df: DataFrame, classes: Sequence[int], auc_cols: Mapping[str, str]
) -> DataFrame:
    if len(classes) == 2:
        alias_exprs = (f"{column} AS {name}" for name, column in auc_cols.items())
        return class_curve_areas(scores_df, ["model_no"], {1: classes[1]}).selectExpr(
            "model_no", *alias_exprs
        )
    per_class_df = class_curve_areas(scores_df, ["model_no"], dict(enumerate(classes)))
    weighted_exprs = (
        f"try_divide(sum(n_positive * {column}), sum(n_positive)) AS {name}"
        for name, column in auc_cols.items()
    )
    return aggregate(per_class_df, ["model_no"], *weighted_exprs)
