"""Shared Spark session, and fixtures that force the code paths for large data."""

import os
from pathlib import Path

import pytest

from comarca import settings
from comarca.session import build_session
from tests.helpers import override_spark_conf, instrument_actions


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    with instrument_actions():
        yield session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(request, spark):
    """Run a test twice: with defaults, and with a row limit that forces the large-group path."""
    overrides = {settings.MAX_GROUP_ROWS: 5} if request.param == "large groups" else {}
    with override_spark_conf(spark, overrides):
        yield


@pytest.fixture(params=["whole files", "split files"])
def any_file_size(request, spark):
    """Run a test twice: with defaults, and with every file read in splits of a few lines."""
    overrides = {settings.WHOLE_FILE_BYTES: 0, "spark.sql.files.maxPartitionBytes": 100}
    with override_spark_conf(
        spark, overrides if request.param == "split files" else {}
    ):
        yield
