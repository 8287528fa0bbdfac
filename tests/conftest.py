import os
from functools import partial
from pathlib import Path

import pytest

from caretrail import build_session
from caretrail.operators import skew
from tests.support import TINY_TASK_ROWS, write_tables


def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the path to the smallest realistic dataset."""
    return data_folder() / "sf0.001"


@pytest.fixture(scope="session")
def larger_sample() -> Path:
    """Return the path to a dataset large enough for statistical checks."""
    return data_folder() / "sf0.1"


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the rows-per-task threshold so that small tables exercise the skew-handling paths."""
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", TINY_TASK_ROWS)


@pytest.fixture
def set_conf(spark, request):
    """Override a Spark config value for the duration of the test."""

    def override_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable automatic broadcast joins. Explicit broadcast hints still apply."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
