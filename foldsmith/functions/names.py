"""Naming helpers for datasets, folds and report folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    format_string,
    substring,
    substring_index,
    when,
    xxhash64,
)

# Appended to a dataset name after a search (followed by the learner name) and after pruning.
SEARCHED_SUFFIX = "_ga_"
PRUNED_SUFFIX = "_imp"

# Suffix for column and row names, formatted with the fold number and then the repeat number.
FOLD_SUFFIX = "_cv%d_seed%d"

# Leaves room for a hash and a partition column name within the 255-byte folder name limit.
_MAX_LABEL_LENGTH = 200


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def dataset_name(path: str) -> str:
    """Return the basename of a path, up to the first ``.csv`` or ``.parquet``."""
    return re.split(r"\.csv|\.parquet", str(path).rstrip("/").rsplit("/", 1)[-1])[0]


def dataset_name_column(path: Column | str) -> Column:
    """Like :func:`dataset_name`, for a column of CSV file paths."""
    return substring_index(substring_index(path, "/", -1), ".csv", 1)


def fold_suffix(
    fold: Column | str = "fold", repeat_no: Column | str = "repeat_no"
) -> Column:
    return format_string(FOLD_SUFFIX, fold, repeat_no)


def folder_label(*cols: str) -> Column:
    """Build a folder name from column values, in ASCII so that executors can create it in any locale.

    The values are URL-encoded, with ``~`` replacing ``%``, and joined with ``@``. A label that is too long, or
    that Spark would read as null, gets a hash suffix.
    """
    encoded = concat_ws(
        "@", *(expr(f"translate(url_encode(string({col})), '%', '~')") for col in cols)
    )
    is_valid = encoded.rlike(rf"\A(?!__).{{1,{_MAX_LABEL_LENGTH}}}\z")
    hashed = concat_ws(
        "~~", substring(encoded, 1, _MAX_LABEL_LENGTH), F.hex(xxhash64(*cols))
    )
    return when(is_valid, encoded).otherwise(hashed)
