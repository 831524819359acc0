"""A splittable reader for CSV files whose quoted cells contain line breaks.

Spark's ``multiLine`` mode reads each file in a single task, because a task starting mid-file cannot
know whether it is inside quotes. This reader instead reads each split as lines and evaluates both cases,
producing one summary per split. A prefix scan over a file's summaries determines which case applies, and
only the lines of multiline records are then concatenated.

Each line or split either preserves the quote state, toggles it, or resets it to a fixed value.
In strict CSV the state is just the parity of the quote count. Here a quote opens a quoted cell only at the
start of the cell, so a stray quote as in ``5" disk`` does not consume the following lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace, size, when

from foldsmith.errors import UnusableData
from foldsmith.functions.csv_text import ends_inside_quotes, is_well_quoted, split_cells
from foldsmith.operators.grouping import LookupTable, aggregate
from foldsmith.runtime import materialize

UTF_8 = "UTF-8"

# Longer records are assumed to contain an unclosed quote, and the file is rejected.
MAX_RECORD_LINES = 100_000

_QUOTE_STATES = {"out": 0, "in": 1}


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV data. ``rows`` holds each record's ``file``, starting ``line_no``, raw ``text`` and ``cells``.

    Lines are LF-delimited and numbered from 1. Empty cells are null. ``cells`` itself is null if the record's
    cell count does not match the header's ``names``, or if text follows a closing quote.
    """

    names: list[str]
    rows: DataFrame


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    lines = spark.read.text(path, recursiveFileLookup=True)
    return not lines.filter(ends_inside_quotes(col("value"))).isEmpty()


def validate_column_names(names: list[str | None], path: str) -> list[str]:
    if not names or not all(names) or len(set(names)) < len(names):
        raise UnusableData(f"{path} needs a header of distinct, non-empty names")
    return names


def read_records(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    max_record_lines: int = MAX_RECORD_LINES,
) -> CsvRecords:
    """Read a CSV file, or a directory of files with the same header, skipping blank lines between records."""
    lines = _read_lines_with_positions(spark, path, encoding)
    is_single_line = "first_line = line_no AND NOT ends_inside"
    if oversized := lines.filter(f"line_no - first_line = {max_record_lines}").first():
        raise UnusableData(
            f"the quote in line {oversized.first_line} of {oversized.file} stays open for too many lines"
        )
    concat_expr = "array_join(sort_array(collect_list(struct(line_no, text))).text, '\\n') AS text"
    multiline_records = aggregate(
        lines.filter(f"NOT ({is_single_line})"),
        ["file", "first_line", "header_line"],
        concat_expr,
    )
    records = (
        lines.filter(is_single_line)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
    records = records.withColumn("text", regexp_replace("text", r"\r\z", "")).filter(
        "trim(text) != ''"
    )

    cells = split_cells(col("text"))
    headers = (
        records.filter("first_line = header_line").select(cells).distinct().take(2)
    )
    if len(headers) > 1:
        raise UnusableData(f"the files of {path} differ in their headers")
    column_names = validate_column_names(headers[0][0] if headers else [], path)
    data_records = records.filter("first_line > header_line").withColumn("cells", cells)
    is_valid = (size("cells") == len(column_names)) & is_well_quoted(col("text"))
    parsed_cells = when(
        is_valid, expr("transform(cells, cell -> IF(cell = '', NULL, cell))")
    )
    return CsvRecords(
        column_names,
        data_records.select(
            "file",
            col("first_line").alias("line_no"),
            "text",
            parsed_cells.alias("cells"),
        ),
    )


def _read_lines_with_positions(
    spark: SparkSession, path: str, encoding: str
) -> DataFrame:
    """Read each line with its ``line_no``, its record's ``first_line`` and whether it ``ends_inside`` quotes."""
    lines = materialize(_read_lines_with_candidate_starts(spark, path, encoding))
    split_summaries = aggregate(
        lines,
        ["file", "split"],
        "count(*) AS n_lines",
        "min(IF(trim(' \\r' FROM text) != '', place, NULL)) AS first_filled",
        *(
            f"max_by(IF(inside_if_{state}, open_if_in, open_if_out), place) AS open_if_{state}"
            for state in _QUOTE_STATES
        ),
        *(f"max(start_if_{state}) AS start_if_{state}" for state in _QUOTE_STATES),
    )
    preceding_window = "OVER (PARTITION BY file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    split_lookup = LookupTable.store(
        _add_quote_states(split_summaries, "file", "split")
        .selectExpr(
            "*",
            "inside_if_out AS starts_inside",
            f"coalesce(sum(n_lines) {preceding_window}, 0) AS shift",
        )
        .selectExpr(
            *("file", "split", "starts_inside", "shift"),
            f"max(shift + IF(starts_inside, start_if_in, start_if_out)) {preceding_window} AS carried_start",
            "min(shift + first_filled) OVER (PARTITION BY file) AS header_line",
            "max_by(IF(starts_inside, open_if_in, open_if_out), split) OVER (PARTITION BY file) AS is_cut_short",
        )
    )
    if truncated := split_lookup.frame.filter("is_cut_short").first():
        raise UnusableData(f"{truncated.file} ends inside a quoted cell")
    return split_lookup.join(lines, ["file", "split"]).selectExpr(
        *("file", "header_line", "text", "shift + place AS line_no"),
        "coalesce(shift + IF(starts_inside, start_if_in, start_if_out), carried_start) AS first_line",
        "IF(IF(starts_inside, inside_if_in, inside_if_out), open_if_in, open_if_out) AS ends_inside",
    )


def _read_lines_with_candidate_starts(
    spark: SparkSession, path: str, encoding: str
) -> DataFrame:
    """Read lines with their split-relative position (``place``) and record start per quote state (``start_if_*``)."""
    text_expr = (
        "make_valid_utf8(value)"
        if encoding == UTF_8
        else f"decode(binary(value), '{encoding}')"
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS read_no",
        f"{text_expr} AS text",
    )
    quote_prefixed_text = concat(lit('"'), "text")
    lines = lines.withColumn("open_if_out", ends_inside_quotes(col("text")))
    lines = _add_quote_states(
        lines.withColumn("open_if_in", ends_inside_quotes(quote_prefixed_text)),
        "file, split",
        "read_no",
    )
    running_window = (
        "OVER (PARTITION BY file, split ORDER BY read_no ROWS UNBOUNDED PRECEDING)"
    )
    start_exprs = (
        f"max(IF(inside_if_{state}, NULL, place)) {running_window} AS start_if_{state}"
        for state in _QUOTE_STATES
    )
    return lines.selectExpr("*", f"count(*) {running_window} AS place").selectExpr(
        "* EXCEPT (read_no)", *start_exprs
    )


def _add_quote_states(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    """Add ``inside_if_*``: whether a row starts inside quotes, for each initial state of its window partition.

    The ``open_if_*`` inputs indicate whether the row ends inside quotes, given its own starting state. A row's
    starting state is the value from the most recent reset, inverted once for every toggle since.
    """
    preceding_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    toggle_count_expr = (
        f"count_if(open_if_out AND NOT open_if_in) {preceding_window} AS flips"
    )
    last_reset_expr = f"last(IF(open_if_out = open_if_in, int(open_if_in) - flips, NULL), true) {preceding_window} AS fixed"
    state_exprs = (
        f"(coalesce(fixed, {parity}) + flips) % 2 = 1 AS inside_if_{state}"
        for state, parity in _QUOTE_STATES.items()
    )
    return (
        df.selectExpr("*", toggle_count_expr)
        .selectExpr("*", last_reset_expr)
        .selectExpr(*df.columns, *state_exprs)
    )
