"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.joins import BROADCAST_LIMIT_SETTING
from shelfrank.runtime import RECOMMENDED_SETTINGS
from shelfrank.sources.tables import create_small_dataframe
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.make_tables(seed=1)
    )


@pytest.fixture
def small_splits(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a function that limits input splits to 500 bytes for the rest of the test."""
    setting = "spark.sql.files.maxPartitionBytes"
    yield lambda: spark.conf.set(setting, 500)
    spark.conf.unset(setting)


@pytest.fixture
def limit_broadcasts(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a function that lowers the broadcast limit for one test, so small inputs exercise large-data code paths."""
    auto_broadcast_setting = "spark.sql.autoBroadcastJoinThreshold"

    def set_limit(size: int) -> None:
        spark.conf.set(BROADCAST_LIMIT_SETTING, size)
        spark.conf.set(auto_broadcast_setting, -1)

    yield set_limit
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
    spark.conf.unset(auto_broadcast_setting)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_scale(
    request: pytest.FixtureRequest, limit_broadcasts: Callable[[int], None]
) -> None:
    """Run a test twice: once with broadcast joins allowed and once with shuffle joins forced."""
    if request.param == "shuffled":
        limit_broadcasts(1)
