"""Shared fixtures: a session-scoped SparkSession and the snapshots under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from tallylake.plans.lake import Lake
from tallylake.session import build_session
from tests.builders import Folder, write_dimensions
from tests.odd_rows import write_empty_snapshot, write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tables are tiny, so the JVM's optimising JIT compiler would only slow the tests down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    # Results must not depend on the time zone. Allow one retry per task, as after executor loss.
    session = build_session("tests", "local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config and restore it after the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(tmp_path):
    return Folder(tmp_path / "store")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def dimension_tables(tmp_path_factory):
    return write_dimensions(tmp_path_factory.mktemp("dimensions"))


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory):
    """Return paths to the provided snapshots, a small one with edge cases, and an empty one."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    tmp_dir = tmp_path_factory.mktemp("snapshots")
    return {
        "small": str(data_dir / "sf0.001"),
        "usual": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": write_edge_case_snapshot(str(data_dir / "sf0.001"), tmp_dir / "odd"),
        "empty": write_empty_snapshot(tmp_dir / "empty"),
    }


@pytest.fixture(params=["usual", "odd"])
def snapshot(request, snapshots):
    return snapshots[request.param]


@pytest.fixture(params=["usual", "odd", "large"])
def any_snapshot(request, snapshots):
    return snapshots[request.param]
