"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from natalytics import Study, build_session
from natalytics.operators.skew import (
    MAX_ANCHORS_PER_ENTITY,
    MAX_GROUP_ROWS,
    MAX_INTERVALS_PER_KEY,
    MAX_JOIN_ROWS,
)
from tests.hostile import generate_adversarial_tables
from tests.warehouses import write_warehouse

LOW_LIMITS = {
    MAX_GROUP_ROWS.setting: 6,
    MAX_ANCHORS_PER_ENTITY.setting: 2,
    MAX_INTERVALS_PER_KEY.setting: 3,
}
# Force small tables through the large-table code paths: key filters, salted joins and bucketing.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_JOIN_ROWS.setting: 20,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Query planning dominates test time, so the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the generated warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir):
    """A realistic warehouse of about 650 deliveries."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory):
    """A small adversarial warehouse with many nulls, ties, duplicates and hot keys."""
    return write_warehouse(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A warehouse in which every table is empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def study_of(spark):
    """Return a function that opens and caches one study per folder."""
    return cache(lambda folder: Study.open(spark, folder))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given table data to a warehouse and runs a job on it."""
    return lambda job, *table_data: job(spark, write_warehouse(tmp_path, *table_data))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def low_limits(settings):
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling code paths."""
    settings(LOW_LIMITS)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_path(request):
    """Run a test with both the default thresholds and `low_limits`."""
    if request.param == "hot keys":
        request.getfixturevalue("low_limits")
