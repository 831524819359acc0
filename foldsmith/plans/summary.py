"""Cumulative summary table with one row of fold-averaged metrics per evaluation in an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from foldsmith.operators.metrics import CLASS_NAMES, metric_names
from foldsmith.sources.keyed_table import KeyedTable
from foldsmith.sources.outputs import OutputFolder

SUMMARY_NAME = "evamean_summary"

_SCHEMA = """dataset string, learner string, job string, load_no int, summary_name string, n_folds bigint,
             metrics map<string, double>"""


def summary_table(out: OutputFolder) -> KeyedTable:
    return KeyedTable(
        out.root / SUMMARY_NAME,
        StructType.fromDDL(_SCHEMA),
        ["dataset", "learner", "job"],
    )


def append_summaries(
    summaries: DataFrame, out: OutputFolder, job: str, load_no: int = 1
) -> None:
    """Insert runs that are not already in the summary table for this ``job`` type."""
    df = summaries.withColumns({"job": lit(out.section + job), "load_no": lit(load_no)})
    summary_table(out).insert_new(df)


def read_summary(out: OutputFolder) -> DataFrame:
    """Read the summary with one column per metric. Metrics are null for classes missing from a run."""
    summary = summary_table(out).read()
    prefix = CLASS_NAMES["support"].removesuffix("%d")
    support_metrics = summary.selectExpr("explode(map_keys(metrics)) AS metric").filter(
        col("metric").startswith(prefix)
    )
    classes = sorted(
        int(row.metric.removeprefix(prefix))
        for row in support_metrics.distinct().collect()
    )
    return summary.selectExpr(
        "* EXCEPT (metrics)",
        *(f"metrics['{name}'] AS `{name}`" for name in metric_names(classes)),
    )
