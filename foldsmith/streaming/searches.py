"""Streaming aggregations over the logs of running searches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldsmith.operators import search_logs
from foldsmith.operators.grouping import aggregate
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.stored import UpsertTable
from foldsmith.streaming.sinks import LiveTable, computed, start_upsert_stream, start


def stream_best_results(
    log_df: DataFrame, out: OutputFolder, interval: str | None = None
) -> LiveTable:
    """Incrementally update the best report for each search.

    The state buffers each report's lines, which may arrive out of order and across micro-batches.
    Reports completed in a micro-batch are compared with the best stored report for their search.
    """
    reports_df = search_logs.reports(log_df)
    table = UpsertTable(out / "best_results", reports_df.schema, ["search_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(search_logs.best_reports(batch_df)) as batch_best_df:
            stored_best_df = table.read().join(batch_best_df, "search_id", "left_semi")
            table.upsert(
                search_logs.best_reports(batch_best_df.unionByName(stored_best_df)),
                batch_id,
            )

    return LiveTable(start(reports_df, out, write_batch, interval), table.read)


def follow_progress(
    log_df: DataFrame, out: OutputFolder, interval: str | None = None
) -> LiveTable:
    """Incrementally update trial counts and fitness statistics per search and UTC hour."""
    trials_df = (
        search_logs.parse_lines(log_df, ["trial"])
        .dropDuplicates(["search_id", "line_no"])
        .selectExpr(
            "search_id",
            "timestamp_seconds(3600 * floor(unix_seconds(logged_at) / 3600)) AS hour_start",
            f"{search_logs.FITNESS} AS fitness",
        )
    )
    keys = ["search_id", "hour_start"]
    hourly_stats_df = aggregate(
        trials_df,
        keys,
        "count(*) AS n_trials",
        "count_if(fitness IS NULL) AS n_failed",
        "avg(fitness) AS mean_fitness",
        "max(fitness) AS max_fitness",
    )
    return start_upsert_stream(hourly_stats_df, out, "hourly_progress", keys, interval)
