"""Utilities for Spark sessions, scratch storage and concurrent actions."""

from __future__ import annotations

import gc
import io
import math
import sys
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldsmith.sources.files import Location

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

MAX_CONCURRENT_ACTIONS = 8

# Default Arrow batch size for sessions that do not set one. Each task holds a few batches off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20

# Approximate total buffer size shared by a task's concurrent file writers.
WRITE_BUFFER_BYTES = 128 * 2**20

# Target in-memory partition size for large shuffles. AQE then coalesces partitions up to its advisory size.
SHUFFLE_PARTS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PART_BYTES = 128 * 2**20

# Configs that reduce the overhead of the many short passes in a fit. They must be set at session creation.
# Over TCP, every Python task waits 40 ms for a delayed ACK before receiving its first rows.
SHORT_PASS_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scoped_scratch: ContextVar[list[Location] | None] = ContextVar(
    "scoped_scratch", default=None
)

# Python worker cache reused across tasks: key -> (ID of the last stage to use it, value).
_kept: dict[Hashable, tuple[int | None, object]] = {}

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()

_setting_lock = threading.Lock()
_setting_ref_counts: dict[tuple[int, str], tuple[int, str | None]] = {}


def build_session(app_name: str = "foldsmith") -> SparkSession:
    """Get or create a session for the CLI. The master, memory and shared folder come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.caseSensitive", "true")
        .config(map=SHORT_PASS_SETTINGS)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> Location:
    """Return the folder accessible to all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _local_temp_folder(spark))
    return Location(spark, configured_dir or sc.getCheckpointDir())


def _local_temp_folder(spark: SparkSession) -> str:
    """Create a fallback shared folder for local mode. It is deleted when the application exits."""
    folder = tempfile.mkdtemp(prefix="foldsmith-")
    Location(spark, folder).discard_on_exit()
    return folder


def new_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the shared folder."""
    return shared_folder(spark) / f"foldsmith-{purpose}-{uuid.uuid4().hex}"


def prepare_tasks(spark: SparkSession) -> None:
    """Set the default Arrow batch size and ship this package for use in Python tasks."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so tasks can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already shipped.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = new_folder(spark, "code")
        (folder / "foldsmith.zip").write_bytes(zip_buffer.getvalue())
        folder.discard_on_exit()
        sc.addPyFile((folder / "foldsmith.zip").path)
        _shipped_app_ids.add(sc.applicationId)


def get_worker_cached(key: Hashable, factory: Callable[[], T]) -> T:
    """Get or create an expensive object cached across tasks in the Python worker.

    The entry is evicted after the worker runs a stage that does not use it.
    """
    _kept[key] = _stage_id(), _kept[key][1] if key in _kept else factory()
    return _kept[key][1]


def _stage_id() -> int | None:
    task_context = TaskContext.get()
    return task_context.stageId() if task_context else None


def release_memory() -> None:
    """Evict stale cache entries and return memory freed by Arrow and NumPy to the OS.

    A reused Python worker would otherwise stay at its peak memory usage.
    """
    for key in [key for key, (stage_id, _) in _kept.items() if stage_id != _stage_id()]:
        del _kept[key]
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _freeze_worker_gc(n_modules: int) -> None:
    """Exclude imported modules from the garbage collection Spark runs after every task, saving 40 ms per task.

    Runs again whenever ``n_modules`` grows, because Arrow imports pandas lazily on first use.
    """
    gc.freeze()


def map_batches(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Call ``mapInArrow`` with a function that may depend on this package."""

    def wrapper(batches: Batches) -> Batches:
        _freeze_worker_gc(len(sys.modules))
        yield from func(batches)
        release_memory()

    prepare_tasks(frame.sparkSession)
    return frame.mapInArrow(wrapper, schema)


def coalesce_batches(batches: Batches, n_bytes: int) -> Batches:
    """Concatenate Arrow batches to at least ``n_bytes`` each. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= n_bytes:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    ddl: str | StructType,
) -> DataFrame:
    """Call ``applyInArrow`` with a function that may depend on this package. The caller must bound group sizes."""

    def wrapper(group: pa.Table) -> pa.Table:
        _freeze_worker_gc(len(sys.modules))
        result = func(group)
        if group.nbytes > BATCH_BYTES // 3:
            release_memory()
        return result

    prepare_tasks(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(wrapper, ddl)


def write_scratch(
    frame: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> Location:
    """Write an intermediate table to a new folder, deleted when its :func:`scratch_scope` or the application exits."""
    folder = new_folder(frame.sparkSession, "scratch")
    frame.write.options(**options).parquet(folder.path, partitionBy=list(partition_by))
    if (scope := _scoped_scratch.get()) is None:
        folder.discard_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables written in this context on exit. DataFrames that read them must not outlive it."""
    scratch_folders: list[Location] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to Parquet and read it back to truncate its lineage. The result survives executor loss."""
    return frame.sparkSession.read.schema(frame.schema).parquet(
        write_scratch(frame, partition_by).path
    )


def materialize_by(frame: DataFrame, partition_col: str, n_values: int) -> DataFrame:
    """Like :func:`materialize`, but partition by a low-cardinality column using one concurrent writer per value.

    Spark would otherwise sort all of a task's rows in memory to write the files sequentially.
    """
    write_options = {
        "parquet.block.size": str(WRITE_BUFFER_BYTES // n_values),
        "parquet.enable.dictionary": "false",
    }
    with setting_applied(
        frame.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(n_values + 1),
    ):
        folder = write_scratch(frame, [partition_col], **write_options)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(
    spark: SparkSession, n_bytes: float
) -> AbstractContextManager:
    """Return a context manager that scales up the shuffle partition count for ``n_bytes`` to limit partition size."""
    n_partitions = math.ceil(n_bytes / SHUFFLE_PART_BYTES)
    if n_partitions <= shuffle_partitions(spark):
        return nullcontext()
    n_partitions = max(
        n_partitions, int(spark.conf.get(SHUFFLE_PARTS_SETTING, None) or 0)
    )
    return setting_applied(spark, SHUFFLE_PARTS_SETTING, str(n_partitions))


def local_frame(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame (e.g. settings or coefficients) that needs no Python worker or shuffle."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def setting_applied(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL config. The original value is restored when the last thread exits the context."""
    with _setting_lock:
        ref_count, original_value = _setting_ref_counts.get(
            (id(spark), key), (0, spark.conf.get(key, None))
        )
        _setting_ref_counts[id(spark), key] = (ref_count + 1, original_value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _setting_lock:
            ref_count, original_value = _setting_ref_counts.pop((id(spark), key))
            if ref_count > 1:
                _setting_ref_counts[id(spark), key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)
