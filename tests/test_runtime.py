"""Tests for per-task overhead in Python workers."""

import gc
import sys
import uuid
from types import ModuleType

import pyarrow as pa

from foldsmith.runtime import map_batches


def test_module_imported_in_task_is_excluded_from_gc_in_later_tasks(spark):
    module_name = f"late_{uuid.uuid4().hex}"

    def report_gc_tracking(batches):
        list(batches)
        if module_name in sys.modules:
            yield pa.record_batch(
                {
                    "is_scanned": [
                        any(obj is sys.modules[module_name] for obj in gc.get_objects())
                    ]
                }
            )
        sys.modules.setdefault(module_name, ModuleType(module_name))

    worker_rows = map_batches(
        spark.range(100, numPartitions=100), report_gc_tracking, "is_scanned boolean"
    ).collect()
    assert {row.is_scanned for row in worker_rows} == {False}
