"""Queries that split, sample and standardise datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.scaling import (
    Scaler,
    standardise_within,
    compute_training_statistics,
)
from foldsmith.operators.splits import (
    StratifiedGroupSplitter,
    HashedFolds,
    OrderedFolds,
    Splitter,
    StratifiedFolds,
    sample_exactly,
)
from foldsmith.queries import tables
from foldsmith.runtime import local_frame


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to 5 exactly stratified folds in each of 20 repeats."""
    return _assign_folds(
        tables.read(spark, data_dir, "binary_train"),
        StratifiedFolds(n_folds=5, n_repeats=20),
    )


def approx_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approximately stratified folds by hash, which avoids a shuffle and is stable as the dataset grows."""
    return _assign_folds(
        tables.read(spark, data_dir, "binary_train"),
        HashedFolds(n_folds=5, n_repeats=20),
    )


def stratified_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the five-class dataset into five groups, stratified by class."""
    return _assign_groups(
        tables.read(spark, data_dir, "multi_rows"), StratifiedGroupSplitter(n_folds=5)
    )


def ratio_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the training set into 25% (group 0) and 75% (group 1), stratified by class."""
    return _assign_groups(
        tables.read(spark, data_dir, "binary_train"),
        StratifiedGroupSplitter(n_folds=2, ratio=0.25),
    )


def sample_without_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 10% of the training rows without replacement, rounding the sample size up."""
    train_df = tables.read(spark, data_dir, "binary_train").select(
        "row_id", "sample_id", "true_class"
    )
    return sample_exactly(train_df, (train_df.count() + 9) // 10)


def fold_training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale on the training split of each of five folds."""
    dataset = tables.binary_train(spark, data_dir)
    splitter = OrderedFolds(n_folds=5)
    fold_features = [
        (fold, *feature)
        for fold in range(splitter.n_folds)
        for feature in enumerate(dataset.feature_names)
    ]
    statistics = compute_training_statistics(
        splitter.assign(dataset.usable()), splitter.n_folds
    )
    return (
        local_frame(spark, fold_features, "fold int, position int, feature string")
        .join(statistics, ["fold", "position"], "left")
        .selectExpr(
            "fold", "feature", "coalesce(n_rows, 0) AS n_train", "mean", "scale"
        )
    )


def standardise_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the test rows using training set statistics, regardless of class label."""
    train = tables.to_dataset(
        tables.read(spark, data_dir, "binary_train"), "binary_train"
    )
    test = tables.to_dataset(
        tables.read(spark, data_dir, "binary_test"),
        "binary_test",
        extras=["true_class"],
    )
    test_df = test.aligned_with(train).usable()
    scaler = Scaler.fit(train.usable())
    if scaler is None:
        test_df = test_df.filter("false")
        scaler = Scaler.identity(len(train.selected))
    return test_df.select(
        "row_id", "sample_id", "true_class", scaler.standardised().alias("z")
    )


def standardise_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the unlabelled rows using per-file statistics."""
    standardised_df = standardise_within(
        tables.unlabelled_rows(spark, data_dir).usable(), ["file_name"]
    )
    return standardised_df.selectExpr("row_id", "file_name", "features AS z")


def _assign_splits(df: DataFrame, splitter: Splitter) -> DataFrame:
    return splitter.assign(
        df.select("row_id", "true_class").dropna(subset="true_class")
    )


def _assign_folds(df: DataFrame, splitter: Splitter) -> DataFrame:
    # posexplode_outer avoids the inferred filter on empty arrays, which would compute the folds a second time.
    exploded_df = _assign_splits(df, splitter).selectExpr(
        "*", "posexplode_outer(folds) AS (repeat_no, fold)"
    )
    return exploded_df.select("row_id", "repeat_no", "true_class", "fold")


def _assign_groups(df: DataFrame, splitter: StratifiedGroupSplitter) -> DataFrame:
    return _assign_splits(df, splitter).selectExpr(
        "row_id", "true_class", "folds[0] AS group_no"
    )
