"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from tests import made_up
from tillroll.operators.skew import HOT_KEY_ROWS_SETTING
from tillroll.session import get_session

SPARK_CONF = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a low hot-key threshold, no auto-broadcast and a large UTC offset."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    """Run a test once with the default session and once with hot-key splitting forced."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})
