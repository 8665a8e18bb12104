"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendlens.session import CHECKPOINT_DIR_KEY, build_session
from tests import samples

# Disable small-data optimizations: AQE partition coalescing and automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("odd"), samples.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
