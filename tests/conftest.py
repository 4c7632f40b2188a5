"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokehouse.operators import sizing
from spokehouse.session import build_session, session_settings
from tests.awkward_feeds import EDGE_CASE_FEEDS
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so tests exercise the join strategies used at scale."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_tasks(no_broadcasts: None, monkeypatch: pytest.MonkeyPatch) -> int:
    """Lower the rows-per-task limit so a few thousand rows are partitioned as millions would be."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000, raising=False)
    return 1000


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample feeds at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_feeds(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), EDGE_CASE_FEEDS)


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})
