"""Parsing of parameter strings: comma-separated ``name=value`` pairs, as written by a search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldsmith.functions.numbers import parse_decimal

# Sentinel passed instead of a parameter string or file to use the learner's defaults.
USE_DEFAULTS = "0"


def resolve_parameters(runs: DataFrame, param_space: DataFrame) -> DataFrame:
    """Return the ``status`` and ``param_value`` of every parameter required by each run's learner.

    Names must match exactly, and the last matching pair takes precedence. The status is ``default``,
    ``given``, ``missing`` (absent or empty) or ``bad`` (not numeric).
    """
    matching_pairs = "filter(split(param_text, ','), cell -> contains(cell, '=') AND split_part(cell, '=', 1) = param_name)"
    return (
        runs.join(param_space.select("learner", "param_name"), "learner")
        .selectExpr(
            "*",
            f"nullif(split_part(try_element_at({matching_pairs}, -1), '=', 2), '') AS value_text",
        )
        .withColumn("param_value", parse_decimal(col("value_text")))
        .selectExpr(
            "run_id",
            "param_name",
            f"""CASE WHEN param_text IS NULL OR param_text = '{USE_DEFAULTS}' THEN 'default'
                     WHEN value_text IS NULL THEN 'missing'
                     WHEN param_value IS NULL THEN 'bad' ELSE 'given' END AS status""",
            "param_value",
        )
    )
