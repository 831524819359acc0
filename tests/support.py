"""Test helpers for running jobs, reading their reports and comparing results against reference SQL."""

from __future__ import annotations

import datetime
import inspect
import math
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from foldsmith.queries import get_jobs, load_reference_sql
from foldsmith.runtime import run_concurrently


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql_name: str, data_dir) -> None:
    assert_same_table(df.toArrow(), run_sql(load_reference_sql(sql_name), data_dir))


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_value(value) for value in row]
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row if not isinstance(value, (float, list))
        ],
    )


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


class JobResults(dict):
    """Cache of built-in job results, keyed by name and sorted by ``row_id``. Each job writes to its own subfolder.

    Jobs listed in ``ahead`` run eagerly and concurrently; all others run lazily on first access.
    ``options`` maps job names to extra keyword arguments.
    """

    def __init__(self, spark, data_dir: str, folder: Path, ahead, options=None):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.options = options or {}
        run_concurrently(
            spark, (partial(self.__missing__, name) for name in sorted(ahead))
        )

    def __missing__(self, name: str) -> pd.DataFrame:
        job = get_jobs()[name]
        options = (
            {"out": str(self.folder / name)}
            if "out" in inspect.signature(job).parameters
            else {}
        )
        self[name] = to_pandas(
            job(self.spark, self.data_dir, **options, **self.options.get(name, {}))
        )
        return self[name]


def to_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values("row_id", ignore_index=True) if "row_id" in pdf else pdf


def read_report(folder, **options) -> pd.DataFrame:
    """Read and concatenate the part files of a CSV report in sorted path order."""
    parts = sorted(Path(str(folder)).rglob("part-*"))
    return pd.concat(
        [pd.read_csv(part, **options) for part in parts], ignore_index=True
    )


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(folder)).rglob("*")
        if path.is_file()
    }
