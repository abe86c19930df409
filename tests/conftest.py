"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchform.settings import BROADCAST_BYTES, GROUP_CELLS, SLICE_ROWS, STATE_ROWS
from matchform.workspace import Workspace
from tests import made_up
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone far from UTC with daylight saving exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_shared_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest shared dataset."""
    return get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset ten times the size of ``small_dir``, large enough to evaluate model accuracy."""
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    """Path to synthetic tables skewed towards one league, team, match and request, with many edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("crowded"), **made_up.generate_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def small_tasks(spark):
    """Lower the size thresholds so that a few dozen rows trigger hot-key and large-group handling."""
    with session_settings(
        spark, {SLICE_ROWS.key: 24, STATE_ROWS.key: 24, GROUP_CELLS.key: 400}
    ):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Set the broadcast thresholds so that no lookup table is broadcast."""
    with session_settings(
        spark, {BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
