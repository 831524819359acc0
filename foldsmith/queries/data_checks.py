"""Queries that ingest raw datasets and validate them before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldsmith.functions.numbers import parse_decimal
from foldsmith.operators import raw_files, validation
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.parameters import resolve_parameters
from foldsmith.plans.ingest import IngestedFiles, extract_columns
from foldsmith.queries import tables
from foldsmith.queries.tables import Out

_FEATURE_TABLES = ("binary_train", "binary_test", "unlabelled_rows", "multi_rows")


def ingest_dataset_files(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Load raw CSV files into typed tables and return every line with its ingestion status."""
    ingested = IngestedFiles(tables.output(spark, out))
    ingested.load(
        tables.read(spark, data_dir, "csv_files"),
        tables.read(spark, data_dir, "run_manifest"),
    )
    return ingested.lines()


def extract_selected_columns(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Extract the feature columns selected by each run's search from its raw files."""
    files = tables.read(spark, data_dir, "csv_files")
    runs = tables.read(spark, data_dir, "run_manifest")
    return extract_columns(files, runs, tables.output(spark, out))


def dataset_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test files that are missing each feature, per run."""
    runs = tables.read(spark, data_dir, "run_manifest")
    files = tables.read(spark, data_dir, "csv_files")
    return raw_files.feature_coverage(raw_files.run_layouts(runs, files))


def label_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the labels of each raw training dataset are contiguous integers starting at 0."""
    targets = (
        tables.read(spark, data_dir, "run_manifest")
        .select("train_path", "target_col")
        .distinct()
    )
    column_specs = targets.selectExpr(
        "*",
        "train_path AS data_path",
        "string(NULL) AS id_col",
        "array('') AS feature_names",
    )
    records = raw_files.named_cells(
        tables.read(spark, data_dir, "csv_files"), column_specs
    ).filter("well_formed")
    return validation.check_label_contiguity(
        records.withColumn("label", parse_decimal(col("target_text"))), targets
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's null, NaN and infinite values, which must be imputed before training."""

    def build_table_report(table_name: str) -> DataFrame:
        dataset = tables.to_dataset(
            tables.read(spark, data_dir, table_name), table_name
        )
        return validation.count_missing_values(
            dataset.rows(), dataset.feature_names
        ).selectExpr(f"'{table_name}' AS table_name", "*")

    return reduce(DataFrame.unionByName, map(build_table_report, _FEATURE_TABLES))


def unusable_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled rows that jobs would reject, by dataset, reason and invalid features."""
    datasets = [
        *tables.load_binary_train_test(spark, data_dir),
        tables.load_multiclass_dataset(spark, data_dir),
    ]
    rejected = reduce(
        DataFrame.unionByName, (dataset.rejected() for dataset in datasets)
    )
    reasons = rejected.selectExpr(
        "dataset", "reason", "array_join(sort_array(bad_features), ',') AS bad_features"
    )
    return aggregate(reasons, reasons.columns, "count(*) AS n_rows")


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sample IDs, which would cause row fan-out when used as a join key."""
    train = tables.read(spark, data_dir, "binary_train")
    test = tables.read(spark, data_dir, "binary_test")
    return validation.find_duplicate_ids(train, test)


def resolve_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the parameters required by each run's learner, with a reason for any that have no value."""
    return resolve_parameters(
        tables.read(spark, data_dir, "run_manifest"),
        tables.read(spark, data_dir, "param_space"),
    )
