"""Expressions for parsing numeric strings and validating doubles."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, lit, nanvl, when

# A decimal literal: ASCII digits with an optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Means are compared at this many decimal places so that summation order does not affect tie-breaking.
TIE_DECIMALS = 12


def parse_decimal(text: Column) -> Column:
    """Parse a decimal literal as a double. Return null for anything else, including ``NA`` and ``inf``."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.cast("double"))


def parse_decimal_sql(cell_expr: str) -> str:
    """Build the SQL equivalent of :func:`parse_decimal`, allowing leading and trailing spaces."""
    return rf"IF(trim({cell_expr}) RLIKE r'\A{DECIMAL_PATTERN}\z', double({cell_expr}), NULL)"


def array_literal_sql(values: Sequence, element_type: str) -> str:
    """Build SQL for an array of any length, as a single JSON literal to keep query parsing and analysis cheap."""
    json_text = json.dumps(list(values)).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{json_text}', 'array<{element_type}>')"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < float("inf")


def all_finite_sql(array_expr: str) -> str:
    """Build SQL that is true only for an array of finite doubles. Unlike a higher-order function, it supports codegen."""
    # NaN sorts above every number, and array_contains returns null if there is no match and the array has a null.
    return f"(array_max({array_expr}) < double('inf') AND NOT array_contains({array_expr}, double('-inf')))"


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def array_argmax(values: Column | str) -> Column:
    """Return the 0-based index of an array's maximum. Ties resolve to the lowest index."""
    return (array_position(values, array_max(values)) - 1).cast("int")
