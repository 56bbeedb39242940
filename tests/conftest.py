"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from playledger.session import build_session, session_settings
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries a failed task once, to mimic task retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Without its native library, Hadoop starts a process for every local file that it writes.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small inputs use the same salted shuffle joins as large ones."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def daylight_saving_zone(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
