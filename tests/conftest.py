"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changeflow.session import build_session
from changeflow.sources.datasets import Dataset
from tests.messy_tables import generate_messy_tables, write_tables
from tests.streams import Topic

LIGHTWEIGHT_JVM_OPTIONS = [
    "-XX:+UseSerialGC",
    "-Xmn200m",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]

# Without Hadoop's native library, the default manager spawns several processes per local file.
CHECKPOINT_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # These settings reduce per-job overhead, since the tests run thousands of tiny jobs.
            "spark.driver.extraJavaOptions": " ".join(LIGHTWEIGHT_JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_FILE_MANAGER_CLASS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a half-hour UTC offset and a DST transition within the sample data,
            # which exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    """Return the realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def messy(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Return a dataset with ties, duplicates, nulls and malformed values."""
    return Dataset(
        spark,
        str(write_tables(generate_messy_tables(1), tmp_path_factory.mktemp("messy"))),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """Return a dataset of empty tables."""
    return Dataset(spark, str(write_tables({}, tmp_path_factory.mktemp("empty"))))


@pytest.fixture(params=["sample", "messy"])
def data(request: pytest.FixtureRequest) -> Dataset:
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> Topic:
    return Topic(spark, tmp_path / "topic")
