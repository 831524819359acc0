"""Probability calibration and reliability reports for kernel SVM decision values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foldsmith.errors import UnusableData
from foldsmith.identity import digest
from foldsmith.learners.base import Params, TrainingTask
from foldsmith.learners.margins import KernelSvm
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.thresholds import reliability
from foldsmith.runtime import run_concurrently, scratch_scope
from foldsmith.sources.datasets import Dataset
from foldsmith.sources.outputs import OutputFolder


def calibrate(
    train: Dataset,
    test: Dataset,
    out: OutputFolder,
    params: Params | str | None = None,
    learner: KernelSvm = KernelSvm(),
) -> DataFrame:
    """Return ``margin`` and ``prob_1`` for each valid row of binary classification data, tagged by ``file_role``.

    Training margins are out-of-fold: each comes from the model trained without the row's ``fold``. Test margins come from
    the model trained on all training rows. Also writes the sigmoid coefficients, test scores and both reliability curves.
    """
    test, params = test.aligned_with(train), learner.settle(params)
    job_name = f"{test.name}_{learner.name.upper()}_calibration"
    inputs = dict(
        zip(
            ("train", "test"),
            run_concurrently(out.spark, [train.describe, test.describe]),
        )
    )
    out.begin(job_name, {**inputs, "params": params, "learner": digest(learner)})
    job_folder = out.within(job_name)

    def compute_margins() -> DataFrame:
        with TrainingSet(train) as training:
            if len(training.classes) != 2:
                raise UnusableData(
                    f"one sigmoid calibrates two classes, but {train.name} has {training.classes}"
                )
            (model,), out_of_fold = learner.cross_fit(
                training, [TrainingTask(training.all_columns, params)]
            )
        ((slope, intercept),) = model.fitted.calibration.tolist()
        job_folder.text("sigmoid.csv", f"slope,intercept\n{slope},{intercept}\n")
        train_margins = out_of_fold.selectExpr(
            "'train' AS file_role", "*", "folds[0] AS fold", "features AS margins"
        )
        test_margins = learner.decision_values(test.usable(), model).withColumn(
            "file_role", lit("test")
        )
        return train_margins.unionByName(
            test_margins, allowMissingColumns=True
        ).selectExpr(
            *(
                "file_role",
                "row_id",
                "sample_id",
                "true_class",
                f"true_class = {model.classes[1]} AS positive",
                "fold",
            ),
            "margins[0] AS margin",
            f"1 / (1 + exp(-({slope}D) * margins[0] - ({intercept}D))) AS prob_1",
        )

    with scratch_scope():
        scores = job_folder.table("margins", compute_margins)
    label_cols = [col("true_class").alias(test.target_col)] if test.target_col else []
    output_cols = (
        col("sample_id").alias(test.id_col or "sample_id"),
        *label_cols,
        "margin",
        "prob_1",
    )
    reliability_curves = reliability(
        scores.filter("positive IS NOT NULL").withColumnRenamed("prob_1", "score"),
        ["file_role"],
    )
    run_concurrently(
        out.spark,
        [
            partial(
                job_folder.csv,
                "prob.csv",
                lambda: scores.filter("file_role = 'test'").select(*output_cols),
            ),
            partial(
                job_folder.csv,
                "reliability.csv",
                lambda: reliability_curves.orderBy("file_role", "bin_no"),
                out.encoding,
            ),
            partial(
                job_folder.table,
                "quarantine",
                lambda: train.rejected().unionByName(test.rejected()),
            ),
        ],
    )
    return scores
