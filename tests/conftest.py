"""Fixtures for the shared Spark session and the test snapshots."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postroom.session import build_session
from postroom.sources.datasets import get_message_table
from postroom.sources.table import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.samples import LARGE_SCALE_CONF, write_snapshot

# Results must not depend on the session time zone, so use one with a half-hour offset and DST.
TEST_SPARK_CONF = {
    "spark.master": "local[4]",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("postroom tests", **TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_SCALE_CONF:
        spark.conf.unset(name)
    spark.conf.set(
        "spark.sql.shuffle.partitions", TEST_SPARK_CONF["spark.sql.shuffle.partitions"]
    )


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> StoredTable:
    """Return a message table that has not been created yet."""
    return get_message_table(spark, str(tmp_path / "root"))


@pytest.fixture
def landing(tmp_path: Path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_dir: Path) -> str:
    """Return the path to a realistic snapshot on the order of a thousand messages."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small snapshot full of ties, duplicates, nulls and malformed data."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a snapshot with no rows."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))
