"""SparkSession setup for the CLI and tests, and helpers for running actions."""

import contextvars
import logging
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from tallylake.errors import JobError

# These settings don't affect results, so jobs can run on any session.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or the caller.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# In local mode, opening and listing files costs far less than Spark assumes.
LOCAL_DEFAULT_CONF = DEFAULT_CONF | {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# Report lines expand to 30x their Parquet size when sorted in memory.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def build_session(
    app_name: str = "tallylake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = (
        LOCAL_DEFAULT_CONF if is_local(spark.sparkContext.master) else DEFAULT_CONF
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(master: str) -> bool:
    """Return whether the master URL runs all tasks on the local machine."""
    return master.startswith("local")


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that each task can sort its input in memory.

    A partitioned write sorts all rows in each task. Existing lower limits are preserved.
    """
    original_conf = {name: spark.conf.get(name, None) for name in _SMALL_TASK_BYTES}
    conf_to_override = {
        name: value
        for name, value in original_conf.items()
        if value is None or _parse_bytes(value) > _SMALL_TASK_BYTES[name]
    }
    for name in conf_to_override:
        spark.conf.set(name, _SMALL_TASK_BYTES[name])
    try:
        yield
    finally:
        for name, value in conf_to_override.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(-?[0-9]+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides isolated from concurrent jobs."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]


def log_row_warnings(log: logging.Logger, message: str, df: DataFrame) -> None:
    """Log a warning for each row, fetching one partition at a time to bound driver memory."""
    if log.isEnabledFor(logging.WARNING):
        for row in df.hint("rebalance").toLocalIterator():
            log.warning("%s: %.2000s", message, row.asDict())


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings. Raise JobError if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise JobError(f"expected at most {limit} {description}, but there are more")
    return rows
