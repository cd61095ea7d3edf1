"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from cabrank.session import get_session
from cabrank.workspace import Workspace
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not shift wall-clock timestamps."""
    session = get_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # The status tracker must report completed tasks immediately, or short stages can't be interrupted.
            "spark.ui.liveUpdate.period": "0",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["data_dir", "odd_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark):
    return Workspace(spark)
