"""Readers and writers for score files produced by evaluations or exchanged with other tools."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldsmith.errors import UnusableData
from foldsmith.functions.names import dataset_name, folder_label
from foldsmith.operators.grouping import join_lookup
from foldsmith.operators.scores import SCORE_FILE_KEYS
from foldsmith.runtime import materialize, run_concurrently, setting_applied
from foldsmith.sources.csv_files import (
    CODE_PAGE_932,
    CSV_OPTIONS,
    REPORT_NAME_COL,
    UTF_8,
    allow_encoding,
)
from foldsmith.sources.datasets import read_frame
from foldsmith.sources.outputs import OutputFolder

# Patterns for a file's final score columns, in priority order: per-class means, the binary mean,
# plain class probabilities. The capture group is the class label.
SCORE_COLUMN_PATTERNS = (r"prob_(-?[0-9]+)_mean", r"prob_()mean", r"prob_(-?[0-9]+)")

LEGACY_SCHEMA = "sample_id string, true_class int, prob_1 double"

# IDs may contain line breaks, so legacy files are not splittable. Keep each small enough for a single task.
LEGACY_ROWS_PER_FILE = 2_000_000


def score_file_stem(source: str) -> str:
    """Return the part of a score file's name that identifies the dataset and learner."""
    return re.sub(r"prob(_mean)?$", "", dataset_name(source))


def read_score_files(
    spark: SparkSession, sources: Sequence[str], encoding: str = UTF_8
) -> tuple[DataFrame, list[int]]:
    """Union wide score files into a DataFrame with ``file_name``, ``sample_id``, ``true_class`` and ``probs``.

    The first column of each file is the ID and the second is the target. Also returns the class labels
    corresponding to the entries of ``probs``, which must be the same in all files.
    """
    with allow_encoding(spark, encoding):
        score_dfs, classes_per_file = zip(
            *(_read_score_file(spark, source, encoding) for source in sources)
        )
        if len(set(classes_per_file)) > 1:
            raise UnusableData(
                f"the score files differ in their classes: {sorted(set(classes_per_file))}"
            )
        return materialize(reduce(DataFrame.unionByName, score_dfs)), list(
            classes_per_file[0]
        )


def write_legacy_scores(scores: DataFrame, output: OutputFolder) -> None:
    """Write each score file in code page 932, quarantining rows whose ID cannot be encoded losslessly."""
    spark = scores.sparkSession
    output.begin("legacy_scores", {"encoding": CODE_PAGE_932})
    # Replace unmappable characters so that the round-trip check detects them instead of failing the job.
    lenient_encoding = setting_applied(
        spark, "spark.sql.legacy.codingErrorAction", "true"
    )
    with allow_encoding(spark, CODE_PAGE_932), lenient_encoding:
        is_encodable = f"decode(encode(sample_id, '{CODE_PAGE_932}'), '{CODE_PAGE_932}') <=> sample_id"
        report_df = scores.withColumn(REPORT_NAME_COL, folder_label(*SCORE_FILE_KEYS))
        valid_df = report_df.filter(is_encodable).selectExpr(
            REPORT_NAME_COL,
            "nullif(sample_id, '') AS sample_id",
            "true_class",
            "prob_1",
        )
        writer = valid_df.write.options(
            **CSV_OPTIONS,
            encoding=CODE_PAGE_932,
            maxRecordsPerFile=LEGACY_ROWS_PER_FILE,
        )
        quarantine_df = scores.filter(f"NOT ({is_encodable})").withColumn(
            "reason", lit("id_not_in_code_page")
        )
        index_df = (
            scores.select(*SCORE_FILE_KEYS)
            .distinct()
            .withColumn(REPORT_NAME_COL, folder_label(*SCORE_FILE_KEYS))
        )
        run_concurrently(
            spark,
            [
                lambda: (output / "scores").publish(
                    lambda staging: writer.partitionBy(REPORT_NAME_COL).csv(
                        staging.path
                    )
                ),
                lambda: output.table("quarantine", lambda: quarantine_df),
                lambda: output.table("file_index", lambda: index_df),
            ],
        )


def read_legacy_scores(output: OutputFolder) -> DataFrame:
    """Read the output of :func:`write_legacy_scores`, restoring the original folder and file names."""
    spark = output.spark
    with allow_encoding(spark, CODE_PAGE_932):
        reader = spark.read.options(
            **CSV_OPTIONS, encoding=CODE_PAGE_932, multiLine=True, lineSep="\n"
        )
        scores = materialize(
            reader.csv(
                (output / "scores").path,
                schema=f"{LEGACY_SCHEMA}, {REPORT_NAME_COL} string",
            )
        )
    index_df = spark.read.parquet((output / "file_index").path)
    joined_df = join_lookup(
        scores, index_df, [REPORT_NAME_COL], spread_by=["sample_id", "prob_1"]
    )
    return joined_df.select(*SCORE_FILE_KEYS, "sample_id", "true_class", "prob_1")


def _read_score_file(
    spark: SparkSession, source: str, encoding: str
) -> tuple[DataFrame, tuple[int, ...]]:
    df = read_frame(spark, source, encoding)
    for pattern in SCORE_COLUMN_PATTERNS:
        matches = filter(None, (re.fullmatch(pattern, name) for name in df.columns[2:]))
        if prob_exprs := {
            int(match[1] or 1): f"try_cast(`{match[0]}` AS double)" for match in matches
        }:
            break
    else:
        raise UnusableData(f"{source} has no score column")
    if list(prob_exprs) == [1]:
        prob_exprs[0] = f"1 - {prob_exprs[1]}"
    classes = tuple(sorted(prob_exprs))
    label_expr = "try_cast(_target AS double)"
    scores = df.toDF("_id", "_target", *df.columns[2:]).selectExpr(
        "string(_id) AS sample_id",
        f"IF({label_expr} = rint({label_expr}), try_cast({label_expr} AS int), NULL) AS true_class",
        f"array({', '.join(prob_exprs[class_label] for class_label in classes)}) AS probs",
    )
    return scores.withColumn("file_name", lit(score_file_stem(source))), classes
