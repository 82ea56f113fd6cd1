"""Shared fixtures for the Spark session and test data folders."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from gradewell.session import build_session, overridden
from tests import awkward
from tests.support import lowered_size_limits, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny queries, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a folder with small, realistic samples of all input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a folder of small edge-case tables with nulls, ties, hot keys and unusual strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    """Return a folder of tables whose nullable columns are null in every row."""
    return write_tables(tmp_path_factory.mktemp("blank"), **awkward.make_null_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a folder in which every table has its schema but no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in awkward.tables()}
    )


@pytest.fixture
def output(tmp_path):
    """Return a temporary output path for a job to publish to."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def as_if_large(spark):
    """Lower the size limits for one test to exercise the large-table code paths."""
    with lowered_size_limits(spark):
        yield
