import os
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reknock.operators.skew import HOT_KEY_ROWS_CONF
from reknock.session import STARTUP_SETTINGS
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic cluster retries."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def frozen_time(monkeypatch):
    """Freeze the current time seen by jobs at ``made_up.CLOCK``."""
    monkeypatch.setattr("reknock.sources.workspace.now", lambda: made_up.CLOCK)


@pytest.fixture
def months(monkeypatch):
    """Advance the clock by 30 days between jobs so that default run ids are unique."""
    timestamps = (made_up.CLOCK + timedelta(30 * n) for n in count())
    monkeypatch.setattr("reknock.sources.workspace.now", lambda: next(timestamps))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans on small tables, in a session time zone that observes DST."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            HOT_KEY_ROWS_CONF: 10,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the sample data directory, which has one subdirectory per scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return made_up.make_adversarial_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), n_files=3, **awkward_rows
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {name: [] for name in made_up.SCHEMAS}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def tables(tmp_path):
    """Provide a function that creates or appends to input tables and returns their directory."""
    return lambda **rows: made_up.write_tables(tmp_path / "data", **rows)


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")
