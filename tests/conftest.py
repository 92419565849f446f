"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_tables
from tollkeep.operators.joins import BROADCAST_BYTES_SETTING
from tollkeep.operators.skew import MIN_HOT_ROWS_SETTING
from tollkeep.runtime import override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, where the JVM's optimising JIT compiler only adds overhead.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    )
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -Dderby.stream.error.file={derby_log}",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to expose code that applies the session time zone to local timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of realistic sample tables covering 1,000 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small data by lowering the hot-key threshold and disabling broadcast joins."""
    overrides = {
        MIN_HOT_ROWS_SETTING: 2,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with override_spark_conf(spark, overrides):
        yield
