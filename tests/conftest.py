"""Shared fixtures for the local Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ringlake.operators.ordered import SLICE_ROWS_SETTING
from ringlake.scratch import CHECKPOINT_DIR_SETTING
from ringlake.session import configure, session_builder
from ringlake.tables.merge import BUCKET_BYTES_SETTING
from tests.awkward import generate_edge_case_tables
from tests.rows import write_extracts

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session that retries failed tasks once, to mimic a cluster."""
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        # The tests run many small plans once each, so full JIT optimization is not worth the cost.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark: SparkSession) -> Callable[[dict], SparkSession]:
    """A factory that creates a new session with the given config overrides."""

    def create_session(overrides: dict) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return configure(session)

    return create_session


@pytest.fixture(scope="session")
def cramped(session_with: Callable[[dict], SparkSession]) -> SparkSession:
    """A session that forces large-table code paths: tiny slices and buckets, no auto-broadcast."""
    return session_with(
        {
            SLICE_ROWS_SETTING: 2,
            BUCKET_BYTES_SETTING: 3_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small edge-case extracts with ties, nulls and boundary values."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_dir(tmp_path: Path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def inbox(tmp_path: Path) -> str:
    """A directory of initially empty extracts that a test can add input files to."""
    return write_extracts(tmp_path / "inbox")


@pytest.fixture
def landing(tmp_path: Path) -> str:
    """An empty landing zone."""
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")
