"""End-to-end cross-validation and holdout evaluation of a learner.

Both first persist the scores in long format, with one row per model and scored row. Every report is an
aggregation of that table, so reports are written concurrently and a restart does not retrain
any models. Report names consist of the dataset name, the uppercase learner name and one of these suffixes:

==================== ================================================================
``eva``              accuracy, rates, AUC metrics and confusion counts
``imp``              feature importances or coefficients
``prob``             scores by ID
``confusion_matrix`` threshold sweep (binary only)
``score_histogram``  scores by class in twenty bins (binary only)
``eva_rescored``     metrics for predictions from mean scores (multiclass only)
==================== ================================================================

For cross-validation, all but the last also end in ``_mean``.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foldsmith.functions.names import FOLD_SUFFIX
from foldsmith.identity import digest
from foldsmith.learners import get_probability_learner
from foldsmith.learners.base import Importance, Learner, Params, TrainingTask
from foldsmith.learners.training import ROW_OVERHEAD_BYTES, Holdout, TrainingSet
from foldsmith.operators.confusion import group_report
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.importance import INTERCEPT
from foldsmith.operators.metrics import (
    full_metrics,
    mean_metrics,
    metric_names,
    with_metric_map,
)
from foldsmith.operators.scores import SAMPLE_KEYS, mean_scores
from foldsmith.operators.splits import Splitter, StratifiedFolds
from foldsmith.operators.thresholds import bin_counts, score_histogram, threshold_sweep
from foldsmith.plans.score_reports import format_sweep_report
from foldsmith.plans.summary import append_summaries
from foldsmith.runtime import (
    local_frame,
    materialize,
    run_concurrently,
    scale_shuffle_partitions,
)
from foldsmith.sources.datasets import Dataset
from foldsmith.sources.outputs import OutputFolder

STANDARD_FOLDS = StratifiedFolds(n_folds=5, n_repeats=20)

# Evaluation types, as used in folder names and the summary table.
CROSS_VALIDATION = "cv"
HOLDOUT = "holdout"

_FOLD_KEYS = ("repeat_no", "fold")
_ROW_KEYS = ("row_id", *SAMPLE_KEYS)

_TrainingSource = Callable[[], AbstractContextManager[TrainingSet]]


@dataclass(frozen=True)
class Evaluation:
    """The persisted result tables of an evaluation. Tables that do not apply are None.

    ``scores`` has one row per model and scored row, ``fold_metrics`` one per model, ``importances`` one
    per model and feature, and ``mean_scores`` one per cross-validated row.
    """

    classes: Sequence[int]
    scores: DataFrame
    importances: DataFrame | None = None
    fold_metrics: DataFrame | None = None
    mean_scores: DataFrame | None = None


def cross_validate(
    data: Dataset,
    learner: Learner | str,
    out: OutputFolder,
    params: Params | str | None = None,
    splitter: Splitter = STANDARD_FOLDS,
    scaling: str = "train",
) -> Evaluation:
    """Score every valid row once per repeat, using a model trained on the other folds."""
    return _cross_validate(
        _EvaluationJob(
            data, None, get_probability_learner(learner), out, params, splitter, scaling
        )
    )


def _cross_validate(job: _EvaluationJob) -> Evaluation:
    classes, scores, importances = job.train_and_score()

    def report_mean_scores() -> DataFrame:
        means = job.table("mean_scores", partial(_mean_scores, scores, classes))
        if len(classes) == 2:
            job.report_thresholds(
                means.withColumnRenamed("prob_means", "probs"), classes
            )
        else:
            job.report_metrics(
                "eva_rescored",
                with_metric_map(group_report(means, [])),
                classes,
                with_areas=False,
            )
        return means

    steps = [
        partial(job.measure, scores, classes),
        report_mean_scores,
        partial(job.report_importances, importances, classes),
        partial(job.report_scores, lambda: _wide_scores(scores, classes, job.holdouts)),
    ]
    # Each row of the score report contains its fold and probabilities for every repeat.
    bytes_per_score = (
        8 * (1 + len(reported_classes(classes)))
        + ROW_OVERHEAD_BYTES / job.splitter.n_repeats
    )
    with scale_shuffle_partitions(job.train.spark, scores.count() * bytes_per_score):
        fold_metrics, means, *_ = run_concurrently(job.train.spark, steps)
    return Evaluation(classes, scores, importances, fold_metrics, means)


def evaluate_holdout(
    train: Dataset,
    test: Dataset,
    learner: Learner | str,
    out: OutputFolder,
    params: Params | str | None = None,
    scaling: str = "train",
) -> Evaluation:
    """Train on one dataset and score another, matching features by name.

    If the test data has no target column, only scores and importances are produced.
    """
    job = _EvaluationJob(
        train,
        test.aligned_with(train),
        get_probability_learner(learner),
        out,
        params,
        None,
        scaling,
    )
    classes, scores, importances = job.train_and_score()
    label_cols = ["true_class"] if test.target_col else []
    prob_exprs = [
        f"probs[{index}] AS `prob_{label}`"
        for index, label in reported_classes(classes)
    ]
    steps = [
        partial(job.report_importances, importances, classes),
        partial(
            job.report_scores,
            lambda: scores.selectExpr("sample_id", *label_cols, *prob_exprs),
        ),
    ]
    if not test.target_col:
        run_concurrently(train.spark, steps)
        return Evaluation(classes, scores, importances)
    if len(classes) == 2:
        steps.append(partial(job.report_thresholds, scores, classes))
    fold_metrics, *_ = run_concurrently(
        train.spark, [partial(job.measure, scores, classes), *steps]
    )
    return Evaluation(classes, scores, importances, fold_metrics)


def compare_learners(
    data: Dataset,
    learners: Sequence[Learner | str],
    out: OutputFolder,
    splitter: Splitter = STANDARD_FOLDS,
) -> DataFrame:
    """Cross-validate several learners on the same folds and return the metrics by learner and fold."""
    learners = [get_probability_learner(learner) for learner in learners]
    with _shared_training(data, splitter) as training:
        jobs = [
            _EvaluationJob(data, None, learner, out, None, splitter, "train", training)
            for learner in learners
        ]
        results = zip(
            learners,
            run_concurrently(
                data.spark, (partial(_cross_validate, job) for job in jobs)
            ),
        )
    learner_metrics = (
        result.fold_metrics.withColumn("learner", lit(learner.name))
        for learner, result in results
    )
    return reduce(DataFrame.unionByName, learner_metrics)


def importance_table(
    training: TrainingSet,
    tasks: Sequence[TrainingTask],
    found: Sequence[Sequence[Importance]],
) -> DataFrame:
    """Convert the per-task importances or coefficients in ``found`` to a DataFrame keyed by fold, class and feature."""
    feature_names = {None: INTERCEPT, **dict(enumerate(training.feature_names))}
    rows = [
        (*(task.holdout or (0, 0)), class_no, feature_names[feature_index], value)
        for task, importances in zip(tasks, found)
        for class_no, feature_index, value in importances
    ]
    return local_frame(
        training.spark,
        rows,
        "repeat_no int, fold int, class_no int, feature string, importance double",
    )


def reported_classes(classes: Sequence[int]) -> list[tuple[int, int]]:
    """Return the (index, class) pairs written to score files: the positive class if binary, otherwise all classes."""
    return list(enumerate(classes))[1 if len(classes) == 2 else 0 :]


@contextmanager
def _shared_training(data: Dataset, splitter: Splitter) -> Iterator[_TrainingSource]:
    """Share folds, statistics and bins across all jobs in the context, computing them lazily on first use."""
    with ExitStack() as stack:
        lock = threading.Lock()
        get_or_create = cache(lambda: stack.enter_context(TrainingSet(data, splitter)))

        def get_training_set() -> AbstractContextManager[TrainingSet]:
            with lock:
                return nullcontext(get_or_create())

        yield get_training_set


class _EvaluationJob:
    """Steps shared by cross-validation and holdout evaluation. Cross-validates when ``test`` is None."""

    def __init__(
        self,
        train: Dataset,
        test: Dataset | None,
        learner: Learner,
        out: OutputFolder,
        params: Params | str | None,
        splitter: Splitter | None,
        scaling: str,
        training: _TrainingSource | None = None,
    ):
        self.training = training or partial(TrainingSet, train, splitter, scaling)
        self.train = train
        self.test = test
        self.scored = test or train
        self.learner = learner
        self.params = learner.settle(params)
        self.out = out
        self.splitter = splitter
        self.scaling = scaling
        self.holdouts = splitter.holdouts if splitter else [None]
        self.kind, self.ending = (
            (CROSS_VALIDATION, "_mean") if splitter else (HOLDOUT, "")
        )
        self.row_name = self.scored.name + (
            f"_mean_cv{splitter.n_folds}" if splitter else ""
        )
        self.label = f"{self.scored.name}_{learner.name.upper()}"
        self.tables = out.within(f"{self.label}_{self.kind}")
        inputs = run_concurrently(
            train.spark, [dataset.describe for dataset in (train, test) if dataset]
        )
        settings = {
            **dict(zip(("train", "test"), inputs)),
            "learner": digest(learner),
            "splitter": splitter,
            "scaling": scaling,
            "params": self.params,
            "not_honoured": learner.unhonoured(self.params),
        }
        out.begin(f"{self.label}_{self.kind}", settings)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.tables.table(name, build)

    def train_and_score(self) -> tuple[list[int], DataFrame, DataFrame | None]:
        """Quarantine invalid rows, train all models and persist their scores and importances."""

        def get_rejected_rows() -> DataFrame:
            return reduce(
                DataFrame.unionByName,
                (dataset.rejected() for dataset in (self.train, self.test) if dataset),
            )

        get_results = (
            self._stored_results
            if (self.tables / "scores").exists()
            else self._new_results
        )
        with self.train.scanning():
            return run_concurrently(
                self.train.spark,
                [get_results, partial(self.table, "quarantine", get_rejected_rows)],
            )[0]

    def _new_results(self) -> tuple[list[int], DataFrame, DataFrame | None]:
        with self.training() as training:
            tasks = [
                TrainingTask(training.all_columns, self.params, holdout)
                for holdout in self.holdouts
            ]
            eval_rows = training.rows
            if self.test:
                eval_rows = (
                    self.test.compact()
                    if self.learner.scores_sparse_rows
                    else self.test.usable()
                )
            scores, task_importances = self.learner.evaluate(training, tasks, eval_rows)
            self.tables.text("classes.txt", ",".join(map(str, training.classes)))
            importances = None
            if self.learner.has_importances:
                importances = self.table(
                    "importances",
                    partial(importance_table, training, tasks, task_importances),
                )
            n_folds = self.splitter.n_folds if self.splitter else 1
            scores = scores.selectExpr(
                "* EXCEPT (model_no)",
                f"int(model_no div {n_folds}) AS repeat_no",
                f"model_no % {n_folds} AS fold",
            )
            return (
                list(training.classes),
                self.table("scores", lambda: scores),
                importances,
            )

    def _stored_results(self) -> tuple[list[int], DataFrame, DataFrame | None]:
        def read_table(name: str) -> DataFrame:
            return self.train.spark.read.parquet((self.tables / name).path)

        classes = [
            int(label) for label in (self.tables / "classes.txt").read_text().split(",")
        ]
        return (
            classes,
            read_table("scores"),
            read_table("importances") if self.learner.has_importances else None,
        )

    def measure(self, scores: DataFrame, classes: Sequence[int]) -> DataFrame:
        """Persist per-fold metrics, then report their means and append them to the summary."""
        fold_metrics = self.table(
            "fold_metrics", partial(full_metrics, scores, _FOLD_KEYS, classes)
        )
        means = mean_metrics(fold_metrics, []) if self.splitter else fold_metrics
        summary = means.withColumns(
            {
                "dataset": lit(self.scored.name),
                "learner": lit(self.learner.name),
                "summary_name": lit(self.row_name),
                "n_folds": lit(len(self.holdouts)).cast("bigint"),
            }
        )
        write_report = partial(self.report_metrics, f"eva{self.ending}", means, classes)
        run_concurrently(
            self.train.spark,
            [write_report, partial(append_summaries, summary, self.out, self.kind)],
        )
        return fold_metrics

    def report_metrics(
        self,
        name: str,
        metrics: DataFrame,
        classes: Sequence[int],
        with_areas: bool = True,
    ) -> None:
        metric_exprs = [
            f"metrics['{metric}'] AS `{metric}`"
            for metric in metric_names(classes, with_areas)
        ]
        report = metrics.withColumn("index", lit(self.row_name))
        self.out.csv(
            f"{self.label}{name}.csv",
            lambda: report.selectExpr("index", *metric_exprs),
            self.out.encoding,
        )

    def report_importances(
        self, importances: DataFrame | None, classes: Sequence[int]
    ) -> None:
        def build_report() -> DataFrame:
            report = importances.selectExpr(
                "feature AS variable", "class_no", "importance", *_FOLD_KEYS
            )
            report = (
                _wide_importances(report, self.holdouts)
                if self.splitter
                else report.drop(*_FOLD_KEYS)
            )
            return report if len(classes) > 2 else report.drop("class_no")

        if importances is not None:
            self.out.csv(
                f"{self.label}imp{self.ending}.csv", build_report, self.out.encoding
            )

    def report_scores(self, build: Callable[[], DataFrame]) -> None:
        column_mapping = {
            "sample_id": self.scored.id_col or "sample_id",
            "true_class": self.scored.target_col,
        }

        def build_report() -> DataFrame:
            scores = build()
            return scores.toDF(
                *(column_mapping.get(column, column) for column in scores.columns)
            )

        self.out.csv(f"{self.label}prob{self.ending}.csv", build_report)

    def report_thresholds(self, scores: DataFrame, classes: Sequence[int]) -> None:
        known_class_scores = scores.filter(col("true_class").isin(*classes))
        binary_scores = known_class_scores.selectExpr(
            "probs[1] AS score", f"true_class = {classes[1]} AS positive"
        )
        counts = materialize(bin_counts(binary_scores, []))
        sweep = format_sweep_report(threshold_sweep(counts), lit(self.label))
        histogram = score_histogram(counts)
        run_concurrently(
            self.train.spark,
            [
                partial(
                    self.out.csv,
                    f"{self.label}confusion_matrix{self.ending}.csv",
                    lambda: sweep,
                ),
                partial(
                    self.out.csv,
                    f"{self.label}score_histogram{self.ending}.csv",
                    lambda: histogram,
                ),
            ],
        )


def _mean_scores(scores: DataFrame, classes: Sequence[int]) -> DataFrame:
    means = mean_scores(scores, _ROW_KEYS, len(classes))
    return means.withColumn("pred_class", lit(list(classes))[col("best_class")]).drop(
        "best_class"
    )


def _wide_scores(
    scores: DataFrame, classes: Sequence[int], holdouts: Sequence[Holdout]
) -> DataFrame:
    """Pivot scores to one column per fold and reported class (null for that fold's training rows), plus the means.

    Each repeat uses separate aggregates. Unlike collecting a list, this allows hash aggregation and avoids sorting the scores.
    """
    output_classes = reported_classes(classes)
    mean_cols = {
        f"prob_{label}_mean" if len(classes) > 2 else "prob_mean": index
        for index, label in output_classes
    }
    value_exprs = {"_fold": "fold"} | {
        f"_prob_{index}": f"probs[{index}]" for index, _ in output_classes
    }
    repeats = sorted({repeat for repeat, _ in holdouts})
    pivoted = aggregate(
        scores.selectExpr(
            *_ROW_KEYS,
            "repeat_no",
            *(f"{expr} AS {name}" for name, expr in value_exprs.items()),
        ),
        _ROW_KEYS,
        *(
            f"max(IF(repeat_no = {repeat}, {name}, NULL)) AS {name}_{repeat}"
            for name in value_exprs
            for repeat in repeats
        ),
        *(f"avg(_prob_{index}) AS `{name}`" for name, index in mean_cols.items()),
    )
    fold_exprs = [
        f"IF(_fold_{repeat} = {fold}, _prob_{index}_{repeat}, NULL) AS `prob_{label}{FOLD_SUFFIX % (fold, repeat)}`"
        for repeat, fold in holdouts
        for index, label in output_classes
    ]
    return pivoted.orderBy("sample_id", "row_id").selectExpr(
        *SAMPLE_KEYS, *fold_exprs, *(f"`{name}`" for name in mean_cols)
    )


def _wide_importances(importances: DataFrame, holdouts: Sequence[Holdout]) -> DataFrame:
    aggregated = aggregate(
        importances,
        ["variable", "class_no"],
        "sort_array(collect_list(struct(repeat_no, fold, importance))).importance AS by_fold",
        "avg(importance) AS importance_mean",
    )
    fold_exprs = [
        f"by_fold[{i}] AS importance{FOLD_SUFFIX % (fold, repeat)}"
        for i, (repeat, fold) in enumerate(holdouts)
    ]
    pivoted = aggregated.selectExpr(
        "variable", "class_no", *fold_exprs, "importance_mean"
    )
    return pivoted.sortWithinPartitions("class_no", "variable")
