"""Command-line entry point: ``python -m foldsmith.llm JOB --tables FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldsmith.llm import queries
from foldsmith.runtime import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a ready-made job and store its result as Parquet."""
    parser = argparse.ArgumentParser(prog="foldsmith.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        job_parser.add_argument(
            "--tables", required=True, help="folder that holds the standard tables"
        )
        job_parser.add_argument(
            "--out", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
