"""Helpers for sparse rows, which store only non-zero features.

The ``features`` column is a struct of two equal-length arrays: ``indices`` and ``values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def is_sparse(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, StructType)
