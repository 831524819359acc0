"""Readers that load search logs into DataFrames for the log operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldsmith.operators.ordering import with_running_aggregates
from foldsmith.runtime import materialize
from foldsmith.sources.files import Location

LOG_TABLE = "search_log.parquet"
LOG_SCHEMA = "search_id bigint, line_no bigint, line_text string, logged_at timestamp"


def read_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read log lines from text files or search log directories, using the path as ``search_id``."""
    log_dirs = [path for path in paths if (Location(spark, path) / LOG_TABLE).exists()]
    log_dfs = [
        spark.read.schema(LOG_SCHEMA)
        .parquet(f"{path}/{LOG_TABLE}")
        .withColumn("search_id", lit(path))
        for path in log_dirs
    ]
    if text_paths := [path for path in paths if path not in log_dirs]:
        log_dfs.append(_read_text_logs(spark, text_paths))
    return reduce(
        DataFrame.union,
        (df.select("search_id", "line_no", "line_text") for df in log_dfs),
    )


def _read_text_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text logs as one row per line, numbered from 1 within each file."""
    lines = spark.read.text(list(paths)).selectExpr(
        "_metadata.file_path AS search_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    return with_running_aggregates(
        materialize(lines),
        ["search_id"],
        ["split_start", "place"],
        sums={"line_no": "1"},
    )
