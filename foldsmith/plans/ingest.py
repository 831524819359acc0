"""Ingestion of a table of raw CSV files into typed datasets, and column extraction from those files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from foldsmith.functions.csv_text import join_cells
from foldsmith.functions.names import SEARCHED_SUFFIX, dataset_name_column, folder_label
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.operators.raw_files import (
    BOTH_PATHS,
    named_cells,
    run_layouts,
    select_positions,
    typed_records,
)
from foldsmith.runtime import materialize, run_concurrently
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.stored import AppendTable


class IngestedFiles:
    """Target tables for raw file ingestion.

    ``rows`` holds typed rows partitioned by dataset, and ``quarantine`` holds rejected lines. ``files`` lists
    the ingested files and their feature names. It is written last, so an interrupted load
    can safely be rerun.
    """

    def __init__(self, out: OutputFolder):
        line_key_ddl = "file_id bigint, line_no int"
        rows_ddl = f"{line_key_ddl}, sample_id string, true_class bigint, features array<double>, data_set string"
        quarantine_ddl = (
            f"{line_key_ddl}, data_path string, status string, line_text string"
        )
        files_ddl = "file_id bigint, data_path string, data_set string, feature_names array<string>"
        self.rows = AppendTable(
            out / "rows", StructType.fromDDL(rows_ddl), ["data_set"]
        )
        self.quarantine = AppendTable(
            out / "quarantine", StructType.fromDDL(quarantine_ddl)
        )
        self.files = AppendTable(out / "files", StructType.fromDDL(files_ddl))

    def load(self, files: DataFrame, runs: DataFrame) -> None:
        """Incrementally load new files, parsing each path with the layout of the first run that references it."""
        run_paths = run_layouts(runs, files).selectExpr("*", BOTH_PATHS)
        first_runs = aggregate(
            run_paths,
            ["data_path"],
            "min_by(struct(id_col, target_col, feature_names), run_id) AS run",
        )
        layouts = materialize(
            first_runs.select(
                "data_path", folder_label("data_path").alias("data_set"), "run.*"
            )
        )
        if self.files.batches():
            new_file_ids = files.select("file_id").join(
                self.files.read(), "file_id", "left_anti"
            )
            files = join_lookup(files, new_file_ids, ["file_id"], spread_by=["file_id"])
        parsed = materialize(
            typed_records(named_cells(files, layouts)).selectExpr(
                "file_id",
                "line_no",
                "data_path",
                "data_set",
                "status",
                "sample_id",
                "try_cast(label AS bigint) AS true_class",
                "features",
                "IF(status = 'ok', NULL, line_text) AS line_text",
            )
        )
        run_concurrently(
            files.sparkSession,
            [
                partial(
                    self.rows.insert_new, parsed.filter("status = 'ok'"), ["file_id"]
                ),
                partial(
                    self.quarantine.insert_new,
                    parsed.filter("status != 'ok'"),
                    ["file_id"],
                ),
            ],
        )
        self.files.insert_new(
            files.select("file_id", "data_path").join(layouts, "data_path"), ["file_id"]
        )

    def lines(self) -> DataFrame:
        """Return every ingested line with its ``status``, plus its parsed values when the status is ``ok``."""
        valid_rows = self.rows.read().drop("data_set").withColumn("status", lit("ok"))
        rejected_rows = self.quarantine.read().select("file_id", "line_no", "status")
        return rejected_rows.unionByName(valid_rows, allowMissingColumns=True)


def extract_columns(files: DataFrame, runs: DataFrame, out: OutputFolder) -> DataFrame:
    """Select the features at each run's ``cols_text`` positions from its training and test files.

    Positions are resolved against the first training file, then matched by name in every file. Writes
    the reduced datasets, their column names and a report of runs with invalid positions or missing columns.
    """
    out.begin("extract_columns", {})
    layouts = materialize(select_positions(run_layouts(runs, files)))
    projections = (
        layouts.filter("feature_names IS NOT NULL")
        .selectExpr("*", BOTH_PATHS)
        .withColumn(
            "labelled",
            expr(
                "map_contains_key(IF(file_role = 'train', train, test).files_with, target_col)"
            ),
        )
        .withColumn(
            "data_set",
            concat(dataset_name_column("data_path"), lit(SEARCHED_SUFFIX), "learner"),
        )
        .select(
            "run_id",
            "file_role",
            "data_path",
            "data_set",
            "id_col",
            "target_col",
            "feature_names",
            "labelled",
        )
    )
    keys = ["data_set", "file_role", "run_id"]
    sort_cols = ["file_id", "line_no"]

    def project_records() -> DataFrame:
        records = named_cells(files, projections).filter("well_formed")
        return records.selectExpr(
            *keys,
            *sort_cols,
            "sample_id",
            "feature_cells AS cells",
            "target_text",
            "labelled",
        )

    def build_fields_sql(id_expr: str, features_expr: str, target_expr: str) -> str:
        return f"concat(array({id_expr}), {features_expr}, IF(labelled, array({target_expr}), array()))"

    reduced_rows = out.table("reduced_rows", project_records)
    csv_line = join_cells(expr(build_fields_sql("sample_id", "cells", "target_text")))
    headers = projections.selectExpr(
        *keys, f"{build_fields_sql('id_col', 'feature_names', 'target_col')} AS names"
    )
    invalid_runs = layouts.filter(
        "feature_names IS NULL OR size(absent_columns) > 0"
    ).selectExpr(
        "run_id",
        "cols_text",
        "IF(feature_names IS NULL, 'unusable_positions', 'absent_columns') AS problem",
        "absent_columns",
    )
    run_concurrently(
        out.spark,
        [
            partial(
                out.ragged_csv,
                "reduced",
                reduced_rows.withColumn("line", csv_line),
                headers,
                keys,
                sort_cols,
            ),
            partial(out.table, "colnames", lambda: headers),
            partial(out.table, "problems", lambda: invalid_runs),
        ],
    )
    return reduced_rows.select(
        "run_id", "file_role", *sort_cols, "sample_id", "cells", "target_text"
    )
