from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from graphgauge.operators.block_search import SUBGRAPH_ROWS_SETTING
from graphgauge.plans.broadcast import BROADCAST_ROWS_SETTING
from graphgauge.plans.scratch import CHECKPOINT_SETTING
from graphgauge.plans.skew import HOT_ROWS_SETTING
from graphgauge.session import build_session
from tests.awkward import edge_case_tables, empty_tables, write_tables

_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "graphgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Thousands of tiny tasks don't benefit from the C2 JIT compiler or large memory pages.
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session whose low thresholds force skew handling and shuffle joins on small data."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "12")
    session.conf.set(BROADCAST_ROWS_SETTING, "2")
    session.conf.set(SUBGRAPH_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_path() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_path(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_path(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables())


@pytest.fixture(scope="session")
def settings(
    spark, strained, sample_path, awkward_path, empty_path
) -> dict[str, tuple]:
    """Map each query test scenario to its Spark session and tables path."""
    return {
        "sample": (spark, sample_path),
        "awkward": (strained, awkward_path),
        "empty": (spark, empty_path),
    }
