"""Datasets and linear models with hundreds or thousands of features."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from foldsmith.cli import main
from foldsmith.errors import ConvergenceError
from foldsmith.learners import get_learner, margins, quasi_newton
from foldsmith.learners.base import TrainingTask
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.splits import StratifiedFolds
from foldsmith.plans.evaluation import evaluate_holdout
from foldsmith.queries import tables
from foldsmith.sources import datasets
from foldsmith.sources.datasets import Dataset, PackedDataset
from tests import brute_force
from tests.support import read_report, to_pandas


@pytest.mark.parametrize(
    ("name", "params"), [("logistic", {"C": 0.1}), ("lnsvm", {"C": 0.01, "tol": 0.0})]
)
def test_newton_and_quasi_newton_converge_to_same_weights(
    spark, made_dir, monkeypatch, name, params
):
    df = tables.read(spark, made_dir, "multi_rows").selectExpr(
        "*", "1e9D + sin(row_id) AS f_large"
    )
    with TrainingSet(
        tables.to_dataset(df, "rows", tables.FIVE_CLASSES), StratifiedFolds(2)
    ) as training:
        tasks = [
            TrainingTask(training.all_columns, params, (0, 1)),
            TrainingTask((0, 2), params),
        ]
        newton_models = get_learner(name).fit(training, tasks)
        monkeypatch.setattr(margins, "MAX_NEWTON_WIDTH", 0)
        for expected, actual in zip(
            newton_models, get_learner(name).fit(training, tasks)
        ):
            np.testing.assert_allclose(
                actual.fitted.values, expected.fitted.values, atol=2e-4
            )
        monkeypatch.setattr(quasi_newton, "MAX_PASSES", 2)
        with pytest.raises(ConvergenceError):
            get_learner(name).fit(training, tasks)


def test_aggregate_size_is_linear_in_feature_count_for_wide_sparse_data(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    lengths = set()
    sum_over_rows = quasi_newton.sum_over_rows
    x = rng.poisson(0.02, (300, 5000)).astype(float)
    y = (x[:, :2500].sum(axis=1) > x[:, 2500:].sum(axis=1)).astype(int)
    df = spark.createDataFrame(
        pa.table({"no": range(302), "y": [*y, 1, 1], "counts": [*x, None, x[0, :9]]})
    )
    data = Dataset.from_array(
        df,
        "words",
        None,
        "y",
        "counts",
        [f"w{n:04}" for n in range(5000)],
        key_col="no",
    )
    monkeypatch.setattr(
        quasi_newton,
        "sum_over_rows",
        lambda *args: lengths.add(args[-1]) or sum_over_rows(*args),
    )
    learner = get_learner("logistic")
    with TrainingSet(data) as training:
        (model,) = learner.fit(
            training, [TrainingTask(training.all_columns, {"C": 0.001})]
        )
        probs = np.stack(to_pandas(learner.score(training.rows, [model])).probs)[:, 1]
    assert lengths == {5002} and sorted(
        row.row_id for row in data.rejected().select("row_id").collect()
    ) == [300, 301]

    # At the optimum, the regularization gradient cancels the loss gradient for each weight.
    scaled = (x - x.mean(axis=0)) / np.where(x.any(axis=0), x.std(axis=0), 1)
    np.testing.assert_allclose(
        model.fitted.values[0, :-1], 0.001 * scaled.T @ (y - probs), atol=1e-6
    )
    assert probs.mean() == pytest.approx(y.mean(), abs=1e-4)


@pytest.mark.parametrize("as_text", [False, True])
def test_packed_features_behave_like_columns(spark, made_dir, monkeypatch, as_text):
    df, dtype = tables.read(spark, made_dir, "binary_train"), (
        "string" if as_text else "double"
    )
    df = df.withColumns(
        {name: df[name].cast(dtype) for name in df.columns if name.startswith("f_")}
    )
    df = df.withColumnRenamed("f_x2", "f_it's `$odd`\\")

    def collect_outputs():
        data = tables.to_dataset(df, "rows", (0, 1))
        subset = data.narrowed(data.selected[::-2])
        frames = (
            subset.usable(),
            subset.rejected(),
            subset.table(),
            data.restricted(data.selected[:2]).usable(),
        )
        return type(data), [
            sorted(map(repr, frame.toArrow().to_pylist())) for frame in frames
        ]

    unpacked_type, expected = collect_outputs()
    monkeypatch.setattr(datasets, "MAX_FEATURE_COLUMNS", 2)
    assert unpacked_type is Dataset and collect_outputs() == (PackedDataset, expected)


def test_cli_holdout_handles_wide_files(spark, tmp_path):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(160, 1200)).round(3)).add_prefix("f_")
    pdf = pdf.assign(true_class=(pdf.f_0 + pdf.f_1199 > 0).astype(int), name=range(160))
    pdf[:120].to_csv(tmp_path / "train.csv", index=False)
    pdf[120:].iloc[:, ::-1].to_parquet(tmp_path / "test.parquet", index=False)
    (tmp_path / "params.txt").write_text("C=0.002,random_state=1")
    file_args = f"--train {tmp_path}/train.csv --test {tmp_path}/test.parquet --params {tmp_path}/params.txt"
    command = f"holdout {file_args} --id name --target true_class --learner logistic --out {tmp_path}"
    assert main(command.split(), spark) == 0
    scores = read_report(tmp_path / "test_LOGISTICprob.csv").sort_values("name")
    expected = brute_force.predict_holdout_probs(pdf[:120], pdf[120:], c=0.002)
    np.testing.assert_allclose(scores.prob_1, expected[:, 1], atol=1e-4)
    assert len(read_report(tmp_path / "test_LOGISTICimp.csv")) == 1201


def vector_data(spark, x, y):
    """Build array and vector datasets from the same rows, plus three invalid rows. Only the first vector is dense."""
    rows = [*x, None, x[0, :9], x[1] * np.nan]
    names = [f"w{n}" for n in range(x.shape[1])]
    sparse = [
        (
            row
            if row is None
            else Vectors.sparse(len(row), row.nonzero()[0], row[row != 0])
        )
        for row in rows
    ]
    arrays = [row if row is None else row.tolist() for row in rows]
    labels = [*y.tolist(), 1, 1, 1]
    records = zip(range(len(rows)), labels, arrays, [Vectors.dense(x[0]), *sparse[1:]])
    df = spark.createDataFrame(list(records), ["no", "y", "array", "vector"]).coalesce(
        2
    )
    factories = {"array": Dataset.from_array, "vector": Dataset.from_vectors}
    return [
        factory(df, column, None, "y", column, names, key_col="no")
        for column, factory in factories.items()
    ]


def test_sparse_vectors_stay_sparse_and_match_dense_scores(spark, out):
    x = np.random.default_rng(0).poisson(0.02, (120, 600)).astype(float)
    x[:, 3], x[:, 4], x[:, 5] = 1e6 + np.sin(np.arange(120)), 0, 1
    dense, sparse = vector_data(
        spark, x, (x[:, 6:300].sum(axis=1) > x[:, 300:].sum(axis=1)).astype(int)
    )
    with TrainingSet(sparse) as training:
        assert (
            training.stored.where("row_id > 0")
            .selectExpr("max(size(features.values))")
            .first()[0]
            < 40
        )
        assert not training.rows.is_cached
    expected, actual = (
        evaluate_holdout(data, data, "logistic", out, {"C": 0.001}).scores
        for data in (dense, sparse)
    )
    np.testing.assert_allclose(
        np.stack(to_pandas(actual).probs),
        np.stack(to_pandas(expected).probs),
        atol=1e-8,
    )


def test_sparse_feature_selection_matches_dense(spark, monkeypatch):
    x = np.random.default_rng(0).poisson(0.1, (60, 12)).astype(float)
    learner = get_learner("logistic")
    monkeypatch.setattr(margins, "MAX_NEWTON_WIDTH", 0)

    def collect_outputs(data):
        subset = data.restricted(data.selected[::-2])
        with TrainingSet(subset) as training:
            frames = training.rows, subset.rejected().drop("dataset"), subset.table()
            (model,) = learner.fit(
                training, [TrainingTask(training.all_columns, {"C": 0.01})]
            )
            return [
                sorted(map(repr, frame.toArrow().to_pylist())) for frame in frames
            ], model.fitted.values

    (expected_rows, expected), (actual_rows, actual) = map(
        collect_outputs, vector_data(spark, x, np.arange(60) % 2)
    )
    assert actual_rows == expected_rows
    np.testing.assert_allclose(actual, expected, atol=1e-9)
