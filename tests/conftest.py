"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from holdfast.runtime import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    SESSION_SETTINGS,
)
from tests.awkward import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = SparkConf().setAll(
        [
            *SESSION_SETTINGS.items(),
            ("spark.sql.shuffle.partitions", "8"),
            ("spark.driver.memory", "8g"),
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
        ]
    )
    # Start Spark in a temporary directory so its workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = (
            SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(spark):
    """Lower size thresholds so small tables take the large-table code paths, and use a non-UTC time zone."""
    overrides = {
        ROWS_PER_TASK_SETTING: "40",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with settings(spark, overrides):
        yield
