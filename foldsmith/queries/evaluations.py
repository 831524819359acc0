"""Queries for model training, evaluation and prediction."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.names import quoted
from foldsmith.identity import fingerprint
from foldsmith.learners import get_learner
from foldsmith.learners.base import TrainingTask
from foldsmith.learners.stages import TableClassifier
from foldsmith.learners.store import SavedModel, tree_rules
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.fold_columns import ordered_folds_sql
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.importance import (
    INTERCEPT,
    KEEP_THRESHOLD,
    STRICT_KEEP_THRESHOLD,
)
from foldsmith.operators.splits import FIVE_BY_TWO, StratifiedGroupSplitter
from foldsmith.plans.batch import evaluate_manifest, predict_manifest
from foldsmith.plans.calibration import calibrate
from foldsmith.plans.evaluation import (
    compare_learners,
    cross_validate,
    evaluate_holdout,
    importance_table,
)
from foldsmith.plans.prediction import predict, train_model
from foldsmith.plans.selection import prune, rank_features
from foldsmith.queries import tables
from foldsmith.queries.tables import Out
from foldsmith.runtime import local_frame, run_concurrently

_PROB_1 = "probs[1] AS prob_1"


def cv_evaluate_binary(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Cross-validate binary logistic regression (20 x 5 folds) and return each row's mean score."""
    result = cross_validate(
        tables.binary_train(spark, data_dir), "logistic", tables.output(spark, out)
    )
    return result.mean_scores.selectExpr(
        "row_id",
        "sample_id",
        "true_class",
        "int(n_scores) AS n_scores",
        "prob_means[1] AS prob_mean",
    )


def cv_evaluate_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Cross-validate five-class logistic regression (20 x 5 folds) and return mean scores and predicted classes."""
    result = cross_validate(
        tables.load_multiclass_dataset(spark, data_dir),
        "logistic",
        tables.output(spark, out),
    )
    return result.mean_scores.selectExpr(
        "row_id", "true_class", "int(n_scores) AS n_scores", "prob_means", "pred_class"
    )


def cv_evaluate_divided(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Cross-validate logistic regression (5 x 2 stratified folds) and return per-fold metrics."""
    dataset = tables.binary_train(spark, data_dir)
    splitter = StratifiedGroupSplitter(n_folds=2, n_repeats=5)
    result = cross_validate(
        dataset, "logistic", tables.output(spark, out), splitter=splitter
    )
    return result.fold_metrics.selectExpr(
        "repeat_no",
        "fold AS group_no",
        "sum(n_rows) OVER (PARTITION BY repeat_no) - n_rows AS n_train",
        "n_rows AS n_test",
        "bigint(coalesce(metrics['Support_1'], 0)) AS n_positive",
        "metrics['Accuracy'] AS accuracy",
        "metrics['AUC_ROC_1'] AS auc_roc",
    )


def cv_evaluate_uneven_split(
    spark: SparkSession,
    data_dir: str,
    out: Out = None,
    ratio: float = 0.7,
    repeats: int = 20,
) -> DataFrame:
    """Cross-validate logistic regression on stratified two-way splits (by default 70/30, repeated 20 times).

    Each group is scored by a model trained on the other. Returns each row's group per repeat and its mean score.
    """
    splitter = StratifiedGroupSplitter(n_folds=2, n_repeats=repeats, ratio=ratio)
    dataset = tables.binary_train(spark, data_dir)
    return aggregate(
        cross_validate(
            dataset, "logistic", tables.output(spark, out), splitter=splitter
        ).scores,
        ["row_id", "sample_id", "true_class"],
        f"{ordered_folds_sql(splitter.holdouts)} AS group_nos",
        "int(count(*)) AS n_scores",
        "avg(probs[1]) AS prob_mean",
    )


def compare_learners_cv(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Cross-validate all four learners on the same 5 x 2 folds and return their mean metrics."""
    learners = ["logistic", "rf", "xgb", "svm"]
    folder = tables.output(spark, out, resume=True)
    return aggregate(
        compare_learners(
            tables.binary_train(spark, data_dir), learners, folder, FIVE_BY_TWO
        ),
        ["learner"],
        "int(count(*)) AS n_folds",
        "sum(n_rows) AS n_scores",
        "avg(metrics['Accuracy']) AS accuracy",
        "avg(metrics['F1measure_ave_binary']) AS f1",
        "avg(metrics['AUC_ROC_1']) AS auc_roc",
    )


def importance_prefilter(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Rank features by cross-validated random forest importance and write the data without low-importance features."""
    folder = tables.output(spark, out)
    train, test = tables.load_binary_train_test(spark, data_dir)
    unlabelled = tables.dataset(spark, data_dir, "unlabelled_rows")
    ranking = rank_features(train, "rf", folder, splitter=FIVE_BY_TWO)
    run_concurrently(
        spark,
        [
            partial(prune, ranking, [train, test], folder, KEEP_THRESHOLD),
            partial(
                prune,
                ranking,
                [train, unlabelled],
                folder.within("strict"),
                STRICT_KEEP_THRESHOLD,
            ),
        ],
    )
    return ranking.selectExpr(
        "*",
        f"importance_mean > {KEEP_THRESHOLD}D AS kept",
        f"importance_mean > {STRICT_KEEP_THRESHOLD}D AS kept_strict",
    )


def holdout_evaluate_binary(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Train a binary logistic regression model and score the test set."""
    result = evaluate_holdout(
        *tables.load_binary_train_test(spark, data_dir),
        "logistic",
        tables.output(spark, out),
    )
    return result.scores.selectExpr(
        "row_id", "sample_id", "true_class", _PROB_1, "pred_class"
    )


def holdout_evaluate_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Train a five-class random forest and score the test set."""
    result = evaluate_holdout(
        *tables.load_multiclass_train_test(spark, data_dir),
        "rf",
        tables.output(spark, out),
    )
    return result.scores.select(
        "row_id", "sample_id", "true_class", "probs", "pred_class"
    )


def forest_holdout_binary(
    spark: SparkSession, data_dir: str, out: Out = None, params: str | None = None
) -> DataFrame:
    """Score the binary test set with a random forest; ``params`` is a hyperparameter string from a search."""
    return _binary_scores(spark, data_dir, "rf", out, params)


def boosting_holdout_binary(
    spark: SparkSession, data_dir: str, out: Out = None, params: str | None = None
) -> DataFrame:
    """Score the binary test set with boosted trees; ``params`` is a hyperparameter string from a search."""
    return _binary_scores(spark, data_dir, "xgb", out, params)


def kernel_svm_holdout_binary(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Score the binary test set with a calibrated kernel SVM."""
    return _binary_scores(spark, data_dir, "svm", out, None)


def calibrate_on_held_out_margins(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Return kernel SVM margins (out-of-fold for training rows) and their calibrated probabilities."""
    scored = calibrate(
        *tables.load_binary_train_test(spark, data_dir), tables.output(spark, out)
    )
    return scored.select(
        "file_role", "row_id", "true_class", "fold", "margin", "prob_1"
    )


def boosting_holdout_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Score the five-class test set with one-vs-rest boosted trees."""
    return _multiclass_scores(spark, data_dir, "xgb", out)


def kernel_svm_holdout_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Score the five-class test set with calibrated kernel SVMs."""
    return _multiclass_scores(spark, data_dir, "svm", out)


def score_unlabelled_test(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Train a random forest on unscaled features and score the unlabelled rows."""
    train = tables.binary_train(spark, data_dir)
    test = tables.unlabelled_rows(spark, data_dir)
    result = evaluate_holdout(
        train, test, "rf", tables.output(spark, out), scaling="none"
    )
    return result.scores.selectExpr("row_id", "file_name", "sample_id", _PROB_1)


def batch_evaluate_datasets(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Evaluate every run in the manifest on the raw CSV files."""
    inputs = (
        tables.read(spark, data_dir, name)
        for name in ("run_manifest", "csv_files", "param_space")
    )
    return evaluate_manifest(*inputs, tables.output(spark, out))


def batch_train_and_predict(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Train and save a model for every run in the manifest, then score its test files with the saved model."""
    inputs = (
        tables.read(spark, data_dir, name)
        for name in ("run_manifest", "csv_files", "param_space")
    )
    return predict_manifest(*inputs, tables.output(spark, out))


def logistic_coefficients_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest logistic regression and return each class's standardised coefficients and intercept."""
    learner = get_learner("logistic")
    with TrainingSet(
        tables.load_multiclass_train_test(spark, data_dir)[0]
    ) as training_set:
        (model,) = learner.fit(
            training_set, [TrainingTask(training_set.all_columns, learner.defaults)]
        )
    coefficients = importance_table(
        training_set, [model.task], [learner.importances(model)]
    )
    observed_class_coefficients = coefficients.filter(
        coefficients["class_no"].isin(list(training_set.class_counts))
    )
    return observed_class_coefficients.selectExpr(
        "class_no", "feature", "importance AS coefficient"
    )


def train_and_save_model(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Train and save a logistic regression model, then return its saved coefficients and scaler statistics."""
    saved_model = SavedModel.load(
        train_model(
            tables.binary_train(spark, data_dir), "logistic", tables.output(spark, out)
        )
    )
    scaler = saved_model.model.scaler
    terms = {
        i: (name, i, scaler.means[i], scaler.scales[i])
        for i, name in enumerate(saved_model.feature_names)
    }
    terms[None] = (INTERCEPT, None, None, None)
    rows = [
        (*terms[column], coef, saved_model.n_train)
        for _, column, coef in saved_model.learner.importances(saved_model.model)
    ]
    schema = "feature string, feature_no int, mean double, scale double, coefficient double, n_train bigint"
    return local_frame(spark, rows, schema)


def saved_forest_nodes(
    spark: SparkSession, data_dir: str, out: Out = None, params: str | None = None
) -> DataFrame:
    """Train and save a random forest and list each node's rule; ``params`` is a hyperparameter string from a search."""
    dataset = tables.binary_train(spark, data_dir)
    folder = tables.output(spark, out)
    rules = tree_rules(train_model(dataset, "rf", folder, params, scaling="none"))
    return rules.selectExpr(
        "* EXCEPT (weight, value)", "bigint(weight) AS n_rows", "value[0] AS prob_1"
    )


def load_model_and_predict(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Apply a saved binary model to multiple files, each standardised using its own statistics."""
    folder = tables.output(spark, out)
    saved_model = SavedModel.load(
        train_model(tables.binary_train(spark, data_dir), "logistic", folder)
    )
    scores = predict(
        tables.unlabelled_rows(spark, data_dir),
        saved_model,
        folder,
        file_col="file_name",
        own_scaling=True,
    )
    return scores.selectExpr("row_id", "file_name", "sample_id", _PROB_1, "pred_class")


def load_model_predict_multiclass(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Apply a saved five-class model to the test set, standardised using its own statistics."""
    folder = tables.output(spark, out)
    train, test = tables.load_multiclass_train_test(spark, data_dir)
    scores = predict(
        test,
        SavedModel.load(train_model(train, "logistic", folder)),
        folder,
        own_scaling=True,
    )
    prob_exprs = (f"probs[{label}] AS prob_{label}" for label in tables.FIVE_CLASSES)
    return scores.selectExpr("row_id", "sample_id", *prob_exprs, "pred_class")


def predict_with_filled_gaps(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Score every test row with a saved Spark ML pipeline that imputes null or non-finite values with training means."""
    train, test = (
        tables.read(spark, data_dir, name) for name in ("binary_train", "binary_test")
    )
    folder = tables.output(spark, out)
    features = tables.binary_train(spark, data_dir).feature_names
    quoted_cols = list(map(quoted, features))
    finite_or_null_sql = ", ".join(
        f"IF(abs(double({name})) < double('inf'), double({name}), NULL) AS {name}"
        for name in quoted_cols
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT * EXCEPT ({', '.join(quoted_cols)}), {finite_or_null_sql} FROM __THIS__"
        ),
        Imputer(inputCols=features, outputCols=features),
        TableClassifier(
            learner="logistic",
            inputCols=features,
            labelCol="true_class",
            keyCol="row_id",
        ),
    ]
    folder.begin("workflow", {"train": fingerprint(train)})
    fit_pipeline = partial(
        Pipeline(stages=stages).fit, train.filter("true_class IN (0, 1)")
    )
    (folder / "workflow").publish(lambda staging: fit_pipeline().save(staging.path))
    scored = PipelineModel.load((folder / "workflow").path).transform(test)
    predictions = scored.withColumn("probs", vector_to_array(scored["probability"]))
    return predictions.selectExpr(
        "row_id", "sample_id", "true_class", _PROB_1, "int(prediction) AS pred_class"
    )


def _binary_scores(
    spark: SparkSession, data_dir: str, learner: str, out: Out, params: str | None
) -> DataFrame:
    result = evaluate_holdout(
        *tables.load_binary_train_test(spark, data_dir),
        learner,
        tables.output(spark, out),
        params,
    )
    return result.scores.selectExpr("row_id", "true_class", _PROB_1, "pred_class")


def _multiclass_scores(
    spark: SparkSession, data_dir: str, learner: str, out: Out
) -> DataFrame:
    result = evaluate_holdout(
        *tables.load_multiclass_train_test(spark, data_dir),
        learner,
        tables.output(spark, out),
    )
    return result.scores.select("row_id", "true_class", "probs", "pred_class")
