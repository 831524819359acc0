"""Streaming ingestion of raw CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from foldsmith.functions.names import folder_label
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.raw_files import file_lines, with_header
from foldsmith.runtime import run_concurrently
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.stored import AppendTable, UpsertTable
from foldsmith.streaming.sinks import LiveTable, computed, start

_DAILY_KEYS = ["data_path", "sent_day"]
_COUNT_COLUMNS = (
    "n_files",
    "n_empty_files",
    "n_records",
    "n_malformed",
    "n_empty_cells",
)


def ingest_stream(
    files_df: DataFrame, out: OutputFolder, interval: str | None = None
) -> LiveTable:
    """Append valid lines to ``records``, partitioned by dataset, and malformed lines to ``quarantine``.

    ``headers`` stores each file's column names. The returned table holds counts per path and UTC
    day. The stream is stateless; each micro-batch adds its counts to the totals of the affected days.
    """
    line_ddl = "data_path string, file_id bigint, line_no int"
    record_ddl = f"{line_ddl}, cells array<string>, data_set string"
    records_table = AppendTable(
        out / "records", StructType.fromDDL(record_ddl), ["data_set"]
    )
    quarantine_table = AppendTable(
        out / "quarantine", StructType.fromDDL(f"{line_ddl}, line_text string")
    )
    headers_table = AppendTable(
        out / "headers", StructType.fromDDL("file_id bigint, header array<string>")
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    daily_table = UpsertTable(
        out / "daily_counts",
        StructType.fromDDL(f"data_path string, sent_day date, {counts_ddl}"),
        _DAILY_KEYS,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(file_lines(with_header(batch_df))) as lines_df:
            new_counts_df = _compute_daily_counts(batch_df, lines_df)
            existing_df = daily_table.read().join(
                batch_df.select(*_DAILY_KEYS).distinct(), _DAILY_KEYS, "left_semi"
            )
            totals_df = aggregate(
                new_counts_df.unionByName(existing_df),
                _DAILY_KEYS,
                *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
            )
            run_concurrently(
                out.spark,
                [
                    partial(
                        records_table.append, lines_df.filter("well_formed"), batch_id
                    ),
                    partial(
                        quarantine_table.append,
                        lines_df.filter("NOT well_formed"),
                        batch_id,
                    ),
                    partial(headers_table.append, with_header(batch_df), batch_id),
                    partial(daily_table.upsert, totals_df, batch_id),
                ],
            )

    sent_day = expr("date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))")
    enriched_df = files_df.withColumns(
        {"sent_day": sent_day, "data_set": folder_label("data_path")}
    )
    return LiveTable(start(enriched_df, out, write_batch, interval), daily_table.read)


def _compute_daily_counts(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's contribution to the counts for its path and day."""
    line_counts_df = aggregate(
        lines_df,
        ["file_id"],
        "count_if(well_formed) AS n_records",
        "count_if(NOT well_formed) AS n_malformed",
        "sum(IF(well_formed, size(cells) - size(array_remove(cells, '')), 0)) AS n_empty_cells",
    )
    joined_df = files_df.select("file_id", *_DAILY_KEYS).join(
        line_counts_df, "file_id", "left"
    )
    file_counts_df = joined_df.selectExpr(
        "*", "1L AS n_files", "bigint(n_records IS NULL) AS n_empty_files"
    )
    return file_counts_df.select(*_DAILY_KEYS, *_COUNT_COLUMNS).fillna(0)
