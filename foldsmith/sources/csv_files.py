"""Read and write CSV files with a header row, in UTF-8 or a legacy encoding."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StringType, StructField, StructType

from foldsmith.functions.csv_text import join_cells
from foldsmith.functions.names import folder_label, quoted
from foldsmith.operators.ordering import BUCKET_COL, RangeBuckets
from foldsmith.runtime import setting_applied, shuffle_partitions
from foldsmith.sources.csv_records import (
    UTF_8,
    validate_column_names,
    has_quoted_line_breaks,
    read_records,
)

CODE_PAGE_932 = "windows-31j"

# Corrupt record column: holds the raw text of a line with the wrong number of cells.
MALFORMED_LINE_COL = "_malformed_line"

# Partition column used to write one report per group.
REPORT_NAME_COL = "name"

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def allow_encoding(spark: SparkSession, encoding: str) -> AbstractContextManager:
    """Return a context manager that enables ``encoding``, since Spark supports only a few charsets by default."""
    if encoding == UTF_8:
        return nullcontext()
    return setting_applied(spark, "spark.sql.legacy.javaCharsets", "true")


def read_csv(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    Quoted cells may contain line breaks. If none do, Spark's built-in reader returns the same rows without a shuffle.
    With a legacy ``encoding``, both the read and any actions on the result must run inside :func:`allow_encoding`.
    """
    if has_quoted_line_breaks(spark, path):
        records = read_records(spark, path, encoding)
        column_exprs = (
            f"cells[{index}] AS {quoted(name)}"
            for index, name in enumerate(records.names)
        )
        sorted_df = records.rows.orderBy("file", "line_no")
        return sorted_df.selectExpr(
            *column_exprs, f"IF(cells IS NULL, text, NULL) AS {MALFORMED_LINE_COL}"
        )
    options = {**CSV_OPTIONS, "encoding": encoding}
    header_rows = (
        spark.read.options(**{**options, "header": False})
        .csv(path, recursiveFileLookup=True)
        .take(1)
    )
    column_names = validate_column_names(
        list(header_rows[0]) if header_rows else [], path
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*column_names, MALFORMED_LINE_COL]
        ]
    )
    return spark.read.options(**options).csv(
        path,
        schema=schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=MALFORMED_LINE_COL,
        recursiveFileLookup=True,
    )


def write_csv(
    df: DataFrame, path: str, encoding: str = UTF_8, partition_by: Sequence[str] = ()
) -> None:
    """Write a new directory of CSV files, each with a header row."""
    with allow_encoding(df.sparkSession, encoding):
        df.write.options(**CSV_OPTIONS, encoding=encoding).partitionBy(
            *partition_by
        ).csv(path)


def write_small_reports(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write one CSV file per value of :data:`REPORT_NAME_COL`. Each report must be small."""
    partitioned_df = df.repartition(
        shuffle_partitions(df.sparkSession), REPORT_NAME_COL
    ).sortWithinPartitions(REPORT_NAME_COL, *order_by)
    write_csv(partitioned_df, path, partition_by=[REPORT_NAME_COL])


def write_ragged_reports(
    lines: DataFrame,
    headers: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Write one CSV report per group in a single job, even when the groups have different columns.

    ``lines`` holds each row's CSV text in ``line``, and ``headers`` holds each group's column ``names``.
    Large groups are written by multiple tasks. Each file starts with the header, and reading the
    files in name order yields rows sorted by ``order_by``.
    """
    buckets = RangeBuckets.sample(lines, keys, order_by)
    n_partitions = shuffle_partitions(lines.sparkSession)
    bucketed_lines = buckets.number(lines)
    file_headers = (
        bucketed_lines.select(*keys, BUCKET_COL).distinct().join(headers, list(keys))
    )
    header_lines = file_headers.select(
        *keys,
        BUCKET_COL,
        lit(False).alias("_is_row"),
        join_cells("names").alias("line"),
    )
    row_lines = bucketed_lines.select(
        *keys, BUCKET_COL, lit(True).alias("_is_row"), "line", *order_by
    )
    # Part files are named by partition id, so the id must increase with the bucket number within a group.
    partition_id = col(BUCKET_COL) + pmod(F.hash(*keys), n_partitions)
    (
        row_lines.unionByName(header_lines, allowMissingColumns=True)
        .repartitionById(len(buckets.cuts) + n_partitions, partition_id)
        .withColumn(REPORT_NAME_COL, folder_label(*keys))
        .sortWithinPartitions(REPORT_NAME_COL, "_is_row", *order_by)
        .select(REPORT_NAME_COL, "line")
        .write.partitionBy(REPORT_NAME_COL)
        .text(path)
    )
