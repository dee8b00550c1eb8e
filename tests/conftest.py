"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import make_frame
from tillworks.core.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small tables into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST and a large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tillworks-tests", master="local[*]", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: make_frame(spark, schema, rows)


@pytest.fixture(scope="session")
def sample():
    """Return a function that resolves a sample dataset's directory, e.g. ``sample("sf0.01")``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda name: str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))
