"""Convert between CSV lines and arrays of cells, for files whose schema is not known in advance.

Quoting follows RFC 4180, so a quoted cell may contain commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    concat,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_UNCLOSED_QUOTED_CELL = r'"(?:[^"]++|"")*+'
_COMMA_AND_CELL = rf',({_UNCLOSED_QUOTED_CELL}"|[^,]*+)'
_RECORD = rf'(?:(?:{_UNCLOSED_QUOTED_CELL}")?+[^,\n]*+,)*+(?:{_UNCLOSED_QUOTED_CELL}")?+[^,\n]*+'


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Lines without quotes skip the regex extraction."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_CELL))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the last cell has an unclosed quote. ``text`` must start at a record boundary."""
    return text.contains('"') & text.rlike(
        rf'\A(?:(?:{_UNCLOSED_QUOTED_CELL}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_CELL}\z'
    )


def is_well_quoted(record: Column) -> Column:
    """Check whether every cell that starts with a quote ends with the matching closing quote."""
    return ~record.contains('"') | concat(record, lit(",")).rlike(
        rf'\A(?:(?:{_UNCLOSED_QUOTED_CELL}"|(?!")[^,]*+),)*+\z'
    )


def join_cells(cells: Column | str) -> Column:
    """Serialise an array of strings as a CSV line. Nulls become empty cells."""
    return array_join(transform(cells, quote_cell), ",", "")


def quote_cell(cell: Column) -> Column:
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(cell)


def parse_header(text: Column | str) -> Column:
    """Parse the column names from a file's first record, stripping any byte order mark."""
    first_record = regexp_extract(text, rf"\A{BYTE_ORDER_MARK}?+({_RECORD})", 1)
    return split_cells(regexp_replace(first_record, r"\r\z", ""))


def split_lines(text: Column | str) -> Column:
    """Split file contents into lines on LF or CRLF.

    A multiline record is returned whole at the position of its first line, followed by an empty string
    for each continuation line.
    """

    def pad_record(record: Column) -> Column:
        n_continuation_lines = octet_length(record) - octet_length(
            replace(record, lit("\n"))
        )
        return array_prepend(
            array_repeat(lit(""), n_continuation_lines),
            regexp_replace(record, r"\r\z", ""),
        )

    records = regexp_extract_all(
        concat(text, lit("\n")), lit(rf"((?:\A{BYTE_ORDER_MARK})?+{_RECORD})\n")
    )
    has_unbalanced_line = regexp_like(text, lit(r'\A(?:[^"]*+"[^"\n]*+")*+[^"]*+"'))
    physical_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return when(has_unbalanced_line, flatten(transform(records, pad_record))).otherwise(
        physical_lines
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
