"""Shared Spark session and data directory fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from reelwright.session import build_session
from reelwright.sources.stores import JdbcStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import to_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark():
    # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema or input table name."""
    return lambda rows, schema: spark.createDataFrame(to_arrow_table(rows, schema))


@pytest.fixture
def database(spark):
    """Create a fresh in-memory Derby database embedded in the driver JVM."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return JdbcStore(spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
