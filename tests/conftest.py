from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldsmith.sources.outputs import OutputFolder
from tests.made_tables import write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The suite runs thousands of tiny queries, so the optimising JIT compiler would cost more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Directory of sample tables with a few thousand labelled rows, enough to evaluate a learner's accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def made_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("made")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))
