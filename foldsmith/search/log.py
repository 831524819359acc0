"""Search logging, in the line format parsed by the log reports and streams."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from foldsmith.operators.search_logs import LINE_FORMATS
from foldsmith.sources.files import Location
from foldsmith.sources.logs import LOG_SCHEMA, LOG_TABLE


@dataclass(frozen=True)
class SearchLog:
    """A search log stored as a standard table in ``folder``, with one complete file appended per generation.

    Restarts advance in lockstep but appear sequentially in the log. Line numbers are assigned up
    front, so the log of a running search has gaps that later generations fill.
    """

    folder: Location
    name: str
    n_generations: int
    features_in_file_order: Sequence[str]

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(LOG_SCHEMA).parquet(
            (self.folder / LOG_TABLE).path
        )

    def add(self, generation: int, survivors: DataFrame) -> None:
        """Log a generation idempotently. ``survivors`` covers all restarts, each with its best so far in slot 0."""

        def write_log_file(staging: Location) -> None:
            members = sorted(
                survivors.select(
                    "restart", "slot", "fitness", "features", "reals", "params"
                ).collect()
            )
            lines: dict[int, str] = {}
            for restart in range(members[-1].restart + 1):
                lines |= self._lines(
                    restart,
                    generation,
                    [row for row in members if row.restart == restart],
                )
            columns = {
                "search_id": [zlib.crc32(self.name.encode())] * len(lines),
                "line_no": list(lines),
                "line_text": list(lines.values()),
                "logged_at": [datetime.now(timezone.utc)] * len(lines),
            }
            pq.write_table(pa.table(columns), buffer := pa.BufferOutputStream())
            staging.write_bytes(buffer.getvalue().to_pybytes())

        (self.folder / LOG_TABLE / f"generation-{generation}.parquet").publish(
            write_log_file
        )

    def _lines(
        self, restart: int, generation: int, members: Sequence[Row]
    ) -> dict[int, str]:
        best = members[0]
        bits = [int(name in best.features) for name in self.features_in_file_order]
        lines = [
            *(
                _format_line("trial", _format_number(member.fitness))
                for member in members
            ),
            _format_line("generation", generation),
            _format_line("score", _format_number(best.fitness)),
            f"gene : {bits + best.reals}",
            _format_line(
                "cols", ", ".join(str(index) for index, bit in enumerate(bits) if bit)
            ),
            _format_line(
                "params",
                ", ".join(
                    f"'{name}': {_format_number(value)}"
                    for name, value in sorted(best.params.items())
                ),
            ),
        ]
        restart_line_no = 1 + restart * (1 + self.n_generations * len(lines))
        numbered_lines = dict(
            enumerate(lines, restart_line_no + 1 + generation * len(lines))
        )
        return (
            numbered_lines
            if generation
            else {restart_line_no: _format_line("restart", restart)} | numbered_lines
        )


def _format_line(kind: str, value: object) -> str:
    prefix, _, suffix = LINE_FORMATS[kind]
    return f"{prefix}{value}{suffix}"


def _format_number(value: float | None) -> str:
    return "nan" if value is None else repr(value).removesuffix(".0")
