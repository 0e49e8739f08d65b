"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from shoptrail.operators import timeline
from shoptrail.operators.skew import STRIDE_SETTING, THRESHOLD_SETTING
from shoptrail.session import build_session, settings
from shoptrail.sources.store import BUCKETS_SETTING
from tests.support.shops import generate_edge_case_tables, write_shop

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # This zone has a DST transition within the test data; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            BUCKETS_SETTING: "3",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def sliced(spark):
    """Treat nearly every key as a hot key so that small tables exercise skew handling."""
    with settings(spark, {STRIDE_SETTING: 3, THRESHOLD_SETTING: 1}):
        yield


@pytest.fixture
def cut_inside_runs(sliced, monkeypatch):
    """Force skew handling and treat every run of views as too long for a single task."""
    monkeypatch.setattr(timeline, "_LONG_GAP", 1)


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty_shop"))
