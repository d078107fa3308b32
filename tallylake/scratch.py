"""Shared scratch storage for intermediate results, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallylake.errors import JobError
from tallylake.session import is_local
from tallylake.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPED_PATHS: ContextVar[list[HadoopPath]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(sc.master):
            raise JobError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when its scope or the application exits."""
    folder = HadoopPath(spark, shared_folder(spark)) / f"scratch-{uuid.uuid4().hex}"
    folder.make_temporary()
    _SCOPED_PATHS.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Streams need this per micro-batch."""
    created_folders: list[HadoopPath] = []
    token = _SCOPED_PATHS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch Parquet table and reading it back.

    Downstream plans get column pruning and accurate size statistics for deciding whether to
    broadcast the table.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate lineage. Cheaper than ``materialize`` for narrow rows."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
