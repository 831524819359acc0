"""Predefined jobs that run on a folder containing the standard tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that also write reports accept an
optional ``out`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

_JOB_MODULES = (
    "data_checks",
    "preparation",
    "evaluations",
    "searches",
    "fold_reports",
    "holdout_reports",
    "search_history",
    "streams",
)


def get_jobs(*module_names: str) -> dict[str, Callable]:
    """Return job functions keyed by name from the given submodules, defaulting to all job modules."""
    jobs = {}
    for module in (
        import_module(f"{__name__}.{name}") for name in module_names or _JOB_MODULES
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query that computes the expected result of job ``name`` independently of Spark.

    Each ``${part}`` placeholder is recursively replaced with the contents of ``part.sql``.
    """
    template = (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: load_reference_sql(match[1]), template)
