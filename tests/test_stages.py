"""Tests for Spark ML integration: models as column expressions and pipeline stages, evaluators as fitness metrics."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array

from foldsmith.learners import expressions, get_learner
from foldsmith.learners.stages import TableClassifier
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.splits import OrderedFolds
from foldsmith.queries import tables
from foldsmith.search.fitness import Candidate, measure
from foldsmith.search.genetic import SearchSettings, run_search
from tests import brute_force
from tests.support import to_pandas


def collect_scores(model, df):
    scored = model.transform(df).where("prediction IS NOT NULL")
    return to_pandas(
        scored.select(
            "row_id", vector_to_array("probability").alias("probs"), "prediction"
        )
    )


def test_estimator_supports_save_load_and_param_overrides(spark, made_dir, out):
    train, test = (
        brute_force.usable(made_dir, name, 2)
        for name in ("binary_train", "binary_test")
    )
    stage = TableClassifier(
        inputCols=brute_force.feature_names(train),
        labelCol="true_class",
        settings={"C": 5.0},
    )
    label_filter = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE true_class IN (0, 1)"
    )
    Pipeline(stages=[label_filter, stage]).save((out / "untrained").path)
    pipeline = Pipeline.load((out / "untrained").path)
    stage = pipeline.getStages()[1]
    assert stage.getOrDefault("settings") == {"C": 5.0}
    model = pipeline.fit(
        tables.read(spark, made_dir, "binary_train"), {stage.settings: {"C": 0.01}}
    )
    actual = collect_scores(model, tables.read(spark, made_dir, "binary_test"))
    np.testing.assert_allclose(
        np.stack(actual.probs),
        brute_force.predict_holdout_probs(train, test, c=0.01),
        atol=1e-8,
    )


def test_evaluators_match_builtin_metrics_and_higher_is_better(spark, made_dir):
    metrics = {
        "roc": "roc_auc",
        "roc_by_spark": BinaryClassificationEvaluator(labelCol="truth", numBins=0),
        "likelihood": lambda scores: aggregate(
            scores, ["model_no"], "avg(ln(probs[true_class]))"
        ),
        "likelihood_by_spark": MulticlassClassificationEvaluator(metricName="logLoss"),
    }
    with TrainingSet(tables.binary_train(spark, made_dir), OrderedFolds(2)) as training:
        (row,) = measure(
            training,
            get_learner("logistic"),
            [Candidate(training.all_columns, {})],
            metrics,
        ).collect()
    assert (row.roc_by_spark, row.likelihood_by_spark) == pytest.approx(
        (row.roc, row.likelihood)
    )


def test_search_accepts_evaluator_as_metric(spark, made_dir, out):
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    settings = SearchSettings(
        population=1, generations=1, metric=evaluator, scaling="all"
    )
    winner = run_search(
        tables.binary_train(spark, made_dir), "logistic", out, settings
    ).winner()
    train = brute_force.usable(made_dir, "binary_train", 2)
    expected = brute_force.compute_mean_cv_metrics(
        train, winner.features, c=winner.params["C"]
    )
    assert winner.fitness == pytest.approx(expected.accuracy)
