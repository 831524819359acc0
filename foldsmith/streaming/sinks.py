"""Streaming table sinks with exactly-once semantics across restarts.

On restart, Spark replays the interrupted micro-batch with the same batch ID and rows.
Writes are keyed by batch ID, so a replay either skips a committed write or performs it in full.

The jobs use no watermark because late rows must always be counted. Their state is therefore
stored in RocksDB, on disk and off-heap, unless the session configures another state store provider.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foldsmith.runtime import cached, setting_applied
from foldsmith.sources.outputs import OutputFolder
from foldsmith.sources.stored import UpsertTable

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a ``read`` callable that returns its current result at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and read the result."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    out: OutputFolder,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Pass new and updated rows to ``write_batch`` every ``interval``; if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", (out / "checkpoint").path
    )
    # A streaming query copies the session config when it starts.
    with setting_applied(
        out.spark, STATE_PROVIDER, out.spark.conf.get(STATE_PROVIDER, ROCKSDB)
    ):
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialise a micro-batch for multiple writes. This also updates the state store on replay."""
    with cached(batch):
        batch.count()
        yield batch


def start_upsert_stream(
    updates_df: DataFrame,
    out: OutputFolder,
    table_name: str,
    keys: list[str],
    interval: str | None,
) -> LiveTable:
    """Upsert the updated rows of a streaming aggregation into ``table_name``."""
    table = UpsertTable(out / table_name, updates_df.schema, keys)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        if not table.upsert(batch_df, batch):
            # A replayed micro-batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    return LiveTable(start(updates_df, out, write_batch, interval), table.read)
