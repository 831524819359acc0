"""Persistence of search output: results and traces parsed from logs, and genome fitness values."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from foldsmith.functions.names import folder_label
from foldsmith.operators import search_logs
from foldsmith.runtime import run_concurrently, shuffle_partitions
from foldsmith.search.genetic import BEST_FILES
from foldsmith.search.memo import FitnessMemo
from foldsmith.sources.csv_files import REPORT_NAME_COL
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.stored import UpsertTable


def next_snapshot_folder(out: OutputFolder) -> OutputFolder:
    """Return the next numbered subfolder for a snapshot of logs that may still be growing."""
    return out.within(f"extracts/{1 + len((out / 'extracts').names())}")


def write_best_results(log: DataFrame, out: OutputFolder) -> DataFrame:
    """Write each search's current best score, columns and parameters to a combined file and to separate files.

    The text files can be used as input for column extraction and evaluations.
    """
    best_results = out.table(
        "best_results", lambda: search_logs.best_reports(search_logs.reports(log))
    )
    content_exprs = (
        "concat_ws('\\n', score, cols_text, param_text)",
        "string(score)",
        "cols_text",
        "param_text",
    )
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in zip(BEST_FILES, content_exprs)
    )
    partitioned = best_results.withColumn(
        REPORT_NAME_COL, folder_label("search_id")
    ).repartition(shuffle_partitions(out.spark), REPORT_NAME_COL)
    files = partitioned.selectExpr(
        REPORT_NAME_COL, f"stack({len(content_exprs)}, {stack_args}) AS (part, text)"
    )
    (out / "best_files").publish(
        lambda staging_dir: files.write.partitionBy(REPORT_NAME_COL, "part").text(
            staging_dir.path
        )
    )
    return best_results


def write_progress(log: DataFrame, out: OutputFolder) -> list[DataFrame]:
    """Write and return each search's fitness by trial and the number of restarts that selected each feature."""

    def write_report(
        name: str, build_report: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = out.table(name, partial(build_report, log))
        out.csv(f"{name}.csv", lambda: table)
        return table

    reports = {
        "progress": search_logs.progress,
        "feature_agreement": search_logs.feature_agreement,
    }
    return run_concurrently(
        out.spark, (partial(write_report, *report) for report in reports.items())
    )


def upsert_trace(log: DataFrame, out: OutputFolder) -> DataFrame:
    """Upsert only new or changed rows from the logs into the trace table and return the updated table."""
    trace = search_logs.generation_trace(log)
    table = UpsertTable(out / "trace", trace.schema, ["search_id", "line_no"])
    table.upsert(trace.subtract(table.read()) if table.batches() else trace)
    return table.read()


def fitness_memo(out: OutputFolder) -> FitnessMemo:
    return FitnessMemo(out / "fitness_memo")


def resolve_fitness_from_memo(population: DataFrame, out: OutputFolder) -> DataFrame:
    """Add newly evaluated genomes to the persistent fitness cache, then look up the pending genomes in it."""
    memo = fitness_memo(out)
    memo.add(population)
    return memo.answer(population)
