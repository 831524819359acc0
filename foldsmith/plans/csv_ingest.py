"""Ingestion of a large CSV dataset into a typed table, so downstream jobs do not have to parse it again."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from foldsmith.errors import UnusableData
from foldsmith.functions.names import dataset_name, quoted
from foldsmith.functions.numbers import array_literal_sql, parse_decimal_sql
from foldsmith.identity import fingerprint_files
from foldsmith.runtime import materialize, run_concurrently
from foldsmith.sources.csv_files import allow_encoding
from foldsmith.sources.csv_records import UTF_8, read_records
from foldsmith.sources.outputs import OutputFolder


def ingest_csv(
    path: str,
    id_col: str,
    target_col: str,
    out: OutputFolder,
    key_col: str | None = None,
    text_cols: Sequence[str] = (),
    encoding: str = UTF_8,
) -> DataFrame:
    """Write valid records from a CSV file or folder to ``<name>.parquet`` and quarantine the rest as raw text.

    The ID and ``text_cols`` remain strings, with line breaks preserved. The target and ``key_col`` are cast to integers,
    and every other column is a feature. Returns each record's ``file``, its starting ``line_no``, its typed fields
    as the struct ``record``, and its ``status``: the first match among ``bad_shape``, ``bad_target``,
    ``bad_feature`` and ``ok``.
    """
    name = dataset_name(path)
    column_roles = {
        "id": id_col,
        "target": target_col,
        "key": key_col,
        "texts": list(text_cols),
    }
    settings = {
        **column_roles,
        "encoding": encoding,
        "files": fingerprint_files(out.spark, path),
    }
    with allow_encoding(out.spark, encoding):
        records = read_records(out.spark, path, encoding)
    column_types = {
        target_col: "int",
        key_col: "bigint",
        **dict.fromkeys([id_col, *text_cols], "string"),
    }
    if missing_cols := sorted(set(column_types) - {None, *records.names}):
        raise UnusableData(f"{name} lacks the columns {missing_cols}")
    out.begin(f"{name}_ingest", settings)

    feature_positions = [
        i for i, column in enumerate(records.names) if column not in column_types
    ]
    features_sql = f"transform({array_literal_sql(feature_positions, 'int')}, at -> {parse_decimal_sql('cells[at]')})"
    feature_exprs = {
        position: f"features[{i}]" for i, position in enumerate(feature_positions)
    }
    field_exprs = [
        feature_exprs.get(i) or _typed(f"cells[{i}]", column_types[column])
        for i, column in enumerate(records.names)
    ]
    record_sql = f"struct({', '.join(f'{expr} AS {quoted(column)}' for expr, column in zip(field_exprs, records.names))})"
    status_sql = f"""CASE WHEN cells IS NULL THEN 'bad_shape'
                      WHEN {field_exprs[records.names.index(target_col)]} IS NULL THEN 'bad_target'
                      WHEN forall(features, value -> abs(value) < double('inf')) THEN 'ok' ELSE 'bad_feature' END"""
    validated = records.rows.selectExpr("*", f"{features_sql} AS features").selectExpr(
        "*", f"{status_sql} AS status"
    )
    metadata_cols = ("file", "line_no", "status")
    parsed = materialize(
        validated.selectExpr(
            *metadata_cols,
            f"{record_sql} AS record",
            "IF(status = 'ok', NULL, text) AS text",
        )
    )
    run_concurrently(
        out.spark,
        [
            partial(
                out.table,
                f"{name}.parquet",
                lambda: parsed.filter("status = 'ok'").select("record.*"),
            ),
            partial(
                out.table,
                f"{name}_quarantine",
                lambda: parsed.filter("status != 'ok'").select(*metadata_cols, "text"),
            ),
        ],
    )
    return parsed.select(*metadata_cols, "record")


def _typed(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    number_sql = parse_decimal_sql(expr)
    return f"coalesce(try_cast({expr} AS {data_type}), IF({number_sql} = rint({number_sql}), try_cast({number_sql} AS {data_type}), NULL))"
