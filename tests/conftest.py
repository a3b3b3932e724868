"""Shared fixtures, including a session-scoped SparkSession and a fresh warehouse per test."""

import uuid
from random import Random

import pytest

from ratehouse.session import build_session
from ratehouse.warehouse.layout import Warehouse
from tests.random_tables import random_snapshot, write_snapshot
from tests.snapshots import snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a non-UTC, non-market time zone with DST, to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Skipping checksum files makes writing many small files much faster.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    test_warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}_"
    )
    test_warehouse.create()
    return test_warehouse


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session", params=["shared", "random", "empty"])
def any_snapshot(request, tmp_path_factory):
    """Return the shared snapshot, a random one with many edge cases, or an empty one."""
    if request.param == "shared":
        return snapshot("sf0.01")
    tables = random_snapshot(Random(7)) if request.param == "random" else {}
    return write_snapshot(tmp_path_factory.mktemp(request.param), tables)
