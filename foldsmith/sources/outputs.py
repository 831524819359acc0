"""Job output directories that persist completed steps so they are skipped on resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from foldsmith.errors import OutputExistsError
from foldsmith.sources.csv_files import UTF_8, write_csv, write_ragged_reports
from foldsmith.sources.files import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A job output directory whose contents are never overwritten or deleted.

    Rerunning a job in the same directory fails unless ``resume`` is set, in which case it continues
    after the last completed step. ``encoding`` applies to metric and importance reports; scores and
    data are always written as UTF-8 to avoid corrupting IDs.
    """

    spark: SparkSession
    path: str
    resume: bool = False
    encoding: str = UTF_8
    section: str = ""

    @property
    def root(self) -> Location:
        return Location(self.spark, self.path)

    def __truediv__(self, name: str) -> Location:
        return self.root / f"{self.section}{name}"

    def within(self, name: str) -> OutputFolder:
        """Return a subdirectory whose jobs share this directory's cumulative summary."""
        return replace(self, section=f"{self.section}{name}/")

    def begin(self, job_name: str, settings: Mapping) -> None:
        """Record the settings of a new job, or validate that an existing job can be resumed."""
        settings_file = self / f"{job_name}.json"
        settings_json = json.dumps(
            settings, indent=2, sort_keys=True, ensure_ascii=False, default=repr
        )
        if settings_file.publish(lambda staging: staging.write_text(settings_json)):
            return
        if not self.resume:
            raise OutputExistsError(
                f"{self.path} already holds {job_name}; resume it or choose another folder"
            )
        if settings_file.read_text() != settings_json:
            raise OutputExistsError(
                f"{job_name} was started with other settings or data, see {settings_file}"
            )
        log.warning(
            "%s already holds %s; continuing after its last finished step",
            self.path,
            job_name,
        )

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table ``name``, building and writing it first if it does not exist."""
        location, reader = self / name, self.spark.read
        if not location.exists():
            df = build_fn()
            location.publish(lambda staging: df.write.parquet(staging.path))
            reader = reader.schema(df.schema)
        return reader.parquet(location.path)

    def csv(
        self, name: str, build_fn: Callable[[], DataFrame], encoding: str = UTF_8
    ) -> None:
        (self / name).publish(
            lambda staging: write_csv(build_fn(), staging.path, encoding)
        )

    def ragged_csv(
        self,
        name: str,
        lines: DataFrame,
        headers: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        """Write one CSV report per group, each with its own header; see :func:`write_ragged_reports`."""
        (self / name).publish(
            lambda staging: write_ragged_reports(
                lines, headers, staging.path, keys, order_by
            )
        )

    def text(self, name: str, content: str) -> None:
        (self / name).publish(lambda staging: staging.write_text(content))
