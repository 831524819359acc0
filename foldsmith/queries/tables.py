"""Schemas and readers for the standard tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldsmith.runtime import new_folder
from foldsmith.sources.datasets import Dataset, matching_columns
from foldsmith.sources.logs import LOG_SCHEMA
from foldsmith.sources.outputs import OutputFolder

Out = OutputFolder | str | None

FEATURE_PREFIX = "f_"
TWO_CLASSES = (0, 1)
FIVE_CLASSES = (0, 1, 2, 3, 4)

# This session config limits the micro-batch size when processing a backlog, so that each batch
# fits in cluster memory and an interruption loses little work.
BATCH_SIZE_SETTING = "spark.foldsmith.stream.maxBytesPerBatch"
DEFAULT_BATCH_SIZE = 16 * 2**30

# Feature tables are omitted because their schemas are inferred from the files.
SCHEMAS = {
    "csv_files": "file_id bigint, data_path string, csv_text string, sent_at timestamp",
    "run_manifest": """run_id bigint, train_path string, test_path string, id_col string, target_col string,
                       learner string, param_text string, cols_text string""",
    "fold_scores": """dataset string, learner string, repeat_no int, fold int, sample_id string, true_class int,
                      pred_class int, probs array<double>, written_at timestamp""",
    "fold_importances": "dataset string, learner string, repeat_no int, fold int, feature string, importance double",
    "holdout_scores": """folder string, file_name string, sample_id string, true_class int, prob_1 double,
                         written_at timestamp""",
    "search_log": LOG_SCHEMA,
    "genomes": """genome_id bigint, population_id bigint, learner string, family_no int, is_child boolean,
                  bits array<int>, reals array<double>, fitness double""",
    "param_space": "param_id bigint, learner string, param_name string, kind string, low double, high double",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table as a stream. The glob pattern allows the source to be a single file or a folder."""
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))
    reader = spark.readStream.schema(schema or SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_size
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def output(spark: SparkSession, out: Out, resume: bool = False) -> OutputFolder:
    """Resolve ``out`` to an ``OutputFolder``, defaulting to a new path under the shared folder."""
    if isinstance(out, OutputFolder):
        return out
    return OutputFolder(spark, out or new_folder(spark, "reports").path, resume)


def to_dataset(
    df: DataFrame,
    name: str,
    classes: Sequence[int] | None = None,
    extras: Sequence[str] = (),
    data_dir: str = "",
) -> Dataset:
    """Convert a feature table read from ``data_dir`` to a ``Dataset``, unlabelled if ``classes`` is omitted."""
    return Dataset.from_frame(
        df,
        name,
        "sample_id",
        "true_class" if classes else None,
        key_col="row_id",
        features=matching_columns(df, starts=FEATURE_PREFIX),
        classes=classes,
        extras=extras,
        origin=str(data_dir).rstrip("/"),
    )


def dataset(
    spark: SparkSession, data_dir: str, name: str, classes: Sequence[int] | None = None
) -> Dataset:
    """Load an entire table as a ``Dataset``."""
    return to_dataset(read(spark, data_dir, name), name, classes, data_dir=data_dir)


def binary_train(spark: SparkSession, data_dir: str) -> Dataset:
    return dataset(spark, data_dir, "binary_train", TWO_CLASSES)


def load_binary_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Dataset]:
    """Load the binary training and test datasets."""
    return binary_train(spark, data_dir), dataset(
        spark, data_dir, "binary_test", TWO_CLASSES
    )


def load_multiclass_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return dataset(spark, data_dir, "multi_rows", FIVE_CLASSES)


def load_multiclass_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Dataset]:
    """Load the five-class training and test datasets."""
    df = read(spark, data_dir, "multi_rows")
    return (
        to_dataset(
            df.filter("file_role = 'train'"),
            "multi_train",
            FIVE_CLASSES,
            data_dir=data_dir,
        ),
        to_dataset(
            df.filter("file_role = 'test'"),
            "multi_test",
            FIVE_CLASSES,
            data_dir=data_dir,
        ),
    )


def unlabelled_rows(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the unlabelled rows for scoring, deduplicating repeated deliveries."""
    df = read(spark, data_dir, "unlabelled_rows").drop("sent_at").distinct()
    return to_dataset(df, "unlabelled_rows", extras=["file_name"], data_dir=data_dir)
