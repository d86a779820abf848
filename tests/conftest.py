import os
from pathlib import Path

import pytest

from tests.support.shop import Dataset, write_dataset, write_edge_case_dataset
from tillstream.plans.joins import BROADCAST_LIMIT_SETTING
from tillstream.session import build_session, fallback_settings, get_local_settings

pytest.register_assert_rewrite("tests.support.bounds", "tests.support.jobs")

SETTINGS = {
    # Allow one retry per task, as would be needed after an executor loss.
    "spark.master": "local[3,2]",
    # Use a time zone far from UTC to catch code that assumes a UTC session.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillstream-tests", get_local_settings(3) | SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd-shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture(scope="session")
def sample_shop():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample data")
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join uses the large-table code path."""
    with fallback_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
