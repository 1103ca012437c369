"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from citeflow.operators.hot_keys import ROWS_PER_SHARD_SETTING
from citeflow.session import build_session
from tests import building, odd_rows
from tests.comparing import collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a non-UTC session that forces shuffle joins and skew handling on small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SHARD_SETTING, "3")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a helper that runs a job with the given tables and options and collects its rows."""

    def run_job(job, options=None, **tables):
        data_dir = building.write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return collect_rows(job(spark, data_dir, **(options or {})))

    return run_job


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return building.write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return building.write_tables(tmp_path_factory.mktemp("empty"))
