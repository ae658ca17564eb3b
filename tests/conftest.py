"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from barwright.scale.hot_keys import MIN_BLOCK_ROWS_SETTING
from barwright.session import build_session, with_settings
from tests.awkward import write_edge_case_tables

# Treat keys with only a few rows as hot and disable auto-broadcast joins to exercise the plans for very large tables.
SPLIT_SETTINGS = {
    MIN_BLOCK_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # Use a zone with daylight saving to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def split(spark):
    with with_settings(spark, SPLIT_SETTINGS):
        yield


@pytest.fixture(params=[{}, SPLIT_SETTINGS], ids=["plain", "split"])
def either_plan(request, spark):
    """Run a test twice: once with the query plans for small tables, and once with those for large, skewed tables."""
    with with_settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
