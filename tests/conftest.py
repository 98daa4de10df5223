from __future__ import annotations

import os

import pytest

from snapmart.session import get_local_session
from snapmart.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose timestamp logic that depends on the session time zone.
    session = get_local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
