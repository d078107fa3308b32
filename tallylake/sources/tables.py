"""Parquet tables with a declared schema, and the write operations that jobs use on them.

A table supports one writer at a time. Row counts and metrics are observed during the write,
so jobs do not recompute their output to report on it.
"""

import datetime as dt
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType, TimestampType

from tallylake.errors import JobError
from tallylake.operators.layout import Partitioner
from tallylake.schemas import BINARY, LONG, STRING, merge_schemas, make_schema
from tallylake.sources.filesystem import HadoopPath, for_each_concurrently, escape_glob

Counts = dict[str, int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OPEN_REWRITES_GLOB = "_rewrites/*/_OPEN"
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
# Codes and names overflow Parquet's dictionaries in large files, and Snappy compresses them poorly.
_CODEC = "zstd"
_BINARY_FILE_SCHEMA = make_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BINARY
)


@dataclass(frozen=True)
class Table:
    """A Parquet table. If it is partitioned, the last partition column is a date."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    _own_writes: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    @property
    def folder(self) -> HadoopPath:
        """The table's root folder."""
        return HadoopPath(self.spark, self.path)

    def read(self, dates: Collection[dt.date | None] | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet.

        Columns are resolved by name, and missing columns are null. With ``dates``, other
        partitions are pruned before file listing. Raises if a rewrite is incomplete.
        """
        self.require_whole()
        if dates is None:
            paths = [self.folder] if self.folder.exists() else []
        else:
            paths = self.date_folders(dates)
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema)
        if dates is not None:
            reader = reader.option("basePath", self.path)
        escaped_paths = [escape_glob(str(path)) for path in paths]
        return reader.parquet(*escaped_paths).select(self.schema.names)

    def files(self) -> DataFrame:
        """List data files with length and partition. Files are opened only to read content."""
        schema = merge_schemas(
            _BINARY_FILE_SCHEMA, [self.schema[name] for name in self.partition_by]
        )
        if not self.folder.glob(f"{self.partition_by[0]}=*"):
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.format("binaryFile")
            .schema(schema)
            .load(escape_glob(self.path))
        )

    def date_folders(
        self, dates: Collection[dt.date | None] | None = None
    ) -> list[HadoopPath]:
        """Return the existing partition folders for ``dates``, or for all dates if None."""
        if dates is not None and not dates:
            return []
        return self.folder.glob(self._partitions(dates))

    def append(
        self, rows: DataFrame, partitioner: Partitioner | None = None, **metrics: Column
    ) -> Counts:
        """Append rows. Not idempotent: rerunning a load duplicates them."""
        self.recover()
        return self._write(rows, partitioner, metrics, "append")

    def append_once(
        self,
        rows: DataFrame,
        idempotency_key: str,
        partitioner: Partitioner | None = None,
        commit_marker: HadoopPath | None = None,
    ) -> None:
        """Append rows exactly once per ``idempotency_key``, even if interrupted and retried.

        Files are staged and then moved into the table. An empty ``commit_marker`` is written last.
        """
        self.recover()
        staging = self._at(self.folder / "_appends" / idempotency_key)
        commit_marker = (
            commit_marker or staging.folder.parent / f"{idempotency_key}.done"
        )
        if commit_marker.exists():
            return
        is_first_attempt = not staging.folder.exists()
        written_marker = staging.folder / "_WRITTEN"
        if not written_marker.exists():
            staging.overwrite(rows, partitioner)
            written_marker.create()
        self._take_from(
            staging, staging._names("*=*/" * len(self.partition_by) + "part-*")
        )
        commit_marker.create()
        if is_first_attempt:
            staging.folder.discard()

    def overwrite(
        self, rows: DataFrame, partitioner: Partitioner | None = None, **metrics: Column
    ) -> Counts:
        """Overwrite all rows. For a table with concurrent readers, see ``PublishedTable``."""
        return self._write(
            rows, partitioner, metrics, "overwrite", partitionOverwriteMode="static"
        )

    def overwrite_partitions(
        self, rows: DataFrame, partitioner: Partitioner | None = None, **metrics: Column
    ) -> Counts:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Use this for rows that can be recomputed from other tables; otherwise see
        ``rewrite_partitions``.
        """
        self.recover()
        return self._write(
            rows, partitioner, metrics, "overwrite", **_DYNAMIC_OVERWRITE_OPTIONS
        )

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitioner: Partitioner | None = None,
        dates: Collection[dt.date | None] = (),
        verify: Callable[[DataFrame], None] | None = None,
        **metrics: Column,
    ) -> Counts:
        """Replace the partitions present in ``rows``, which may be derived from this table.

        The rows are staged once and passed to ``verify``, which can raise to abort the rewrite.
        The partitions are then swapped under a marker file, so ``recover`` can resume after a crash.
        Partitions for ``dates`` are removed even if no new rows replace them. Old partitions are
        archived under ``_replaced``, except those that this same instance wrote earlier.
        """
        self.recover()
        with (self.folder / "_rewrites").work_folder() as work_dir:
            staging = self._at(work_dir / "rows")
            counts = staging.overwrite(rows, partitioner, **metrics)
            if verify:
                verify(staging.read())
            partitions = {
                *staging._names(self._partitions()),
                *self._names(self._partitions(dates)),
            }
            (work_dir / "_PARTITIONS").create("\n".join(partitions))
            (work_dir / "_OPEN").create()
            self._exchange(work_dir)
        return counts

    def recover(self) -> None:
        """Complete any interrupted rewrite. Only the table's writer may call this."""
        for marker in self.folder.glob(_OPEN_REWRITES_GLOB):
            self._exchange(marker.parent)
            self._own_writes.clear()

    def require_whole(self) -> None:
        """Raise if a rewrite is incomplete, since rows may be missing."""
        if self.folder.glob(_OPEN_REWRITES_GLOB):
            raise JobError(
                f"a rewrite of {self.path} is running, or was stopped and must be rerun"
            )

    def _exchange(self, work_dir: HadoopPath) -> None:
        """Move the old partitions out and then the staged ones in. Every step is idempotent."""
        staging = self._at(work_dir / "rows")
        archive_dir = self.folder / "_replaced" / uuid.uuid4().hex

        def archive_or_discard(partition: str) -> None:
            files = (
                self._names(f"{escape_glob(partition)}/*") if self._own_writes else []
            )
            if files and {_parse_write_id(file) for file in files} <= self._own_writes:
                (self.folder / partition).discard()
            else:
                (self.folder / partition).move_to(archive_dir / partition)

        if (work_dir / "_CLEARED").exists():
            # Object stores move a folder file by file, so an earlier move may be incomplete.
            remaining = staging._names(f"{self._partitions()}/part-*")
            self._take_from(
                staging,
                [path for path in remaining if not (self.folder / path).exists()],
            )
        else:
            partitions = set((work_dir / "_PARTITIONS").read_text().split("\n"))
            for_each_concurrently(
                archive_or_discard,
                partitions.intersection(self._names(self._partitions())),
            )
            (work_dir / "_CLEARED").create()
            staged_partitions = staging._names(self._partitions())
            for partition in staged_partitions[:1]:
                self._own_writes.update(
                    map(
                        _parse_write_id,
                        staging._names(f"{escape_glob(partition)}/part-*"),
                    )
                )
            self._take_from(staging, staged_partitions)
        (work_dir / "_OPEN").move_to(work_dir / "_CLOSED")

    def _at(self, folder: HadoopPath) -> "Table":
        return Table(self.spark, str(folder), self.schema, self.partition_by)

    def _take_from(self, source: "Table", paths: Collection[str]) -> None:
        for_each_concurrently(
            lambda path: (source.folder / path).move_to(self.folder / path), paths
        )

    def _names(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the table root."""
        depth = pattern.count("/") + 1
        return [
            "/".join(str(path).split("/")[-depth:])
            for path in self.folder.glob(pattern)
        ]

    def _partitions(self, dates: Collection[dt.date | None] | None = None) -> str:
        """Build a glob for the partition folders of ``dates``, or of all dates if None."""
        *parent_columns, date_column = self.partition_by
        values = (
            "*"
            if dates is None
            else ",".join(str(day or _NULL_PARTITION) for day in dates)
        )
        return "/".join(
            [*[f"{name}=*" for name in parent_columns], f"{date_column}={{{values}}}"]
        )

    def _write(
        self,
        rows: DataFrame,
        partitioner: Partitioner | None,
        metrics: dict[str, Column],
        mode: str,
        **options: str,
    ) -> Counts:
        # Rebalance data of unknown size: one file per small partition, many tasks for a large one.
        partitioned_df = (
            partitioner(rows)
            if partitioner
            else rows.hint("rebalance", *self.partition_by)
        )
        # Observe in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        all_metrics = {"rows": count("*"), **metrics}
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or _CODEC
        )
        (
            partitioned_df.observe(
                observation, *[expr.alias(name) for name, expr in all_metrics.items()]
            )
            .select(self.schema.names)
            .write.options(compression=codec, **options)
            .parquet(self.path, mode=mode, partitionBy=list(self.partition_by))
        )
        return dict(observation.get)


@dataclass(frozen=True)
class PublishedTable:
    """A versioned table that can be replaced atomically while it is being read.

    Versions alternate between two folders, and a marker file, written last, identifies the latest.
    A failed write therefore leaves the previous version current. Folders are never renamed,
    because renames are not atomic on object stores.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._newest() > 0

    def current(self) -> Table:
        """Return the current version."""
        return self._edition(self._newest())

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.current().read()

    def replace(
        self, rows: DataFrame, partitioner: Partitioner | None = None, **metrics: Column
    ) -> Counts:
        """Publish ``rows`` as the next version."""
        version = self._newest() + 1
        table = self._edition(version)
        counts = table.overwrite(rows, partitioner, **metrics)
        (table.folder / f"_EDITION-{version}").create()
        return counts

    def _newest(self) -> int:
        markers = HadoopPath(self.spark, self.path).glob("slot-*/_EDITION-*")
        return max(
            (int(marker.name.rpartition("-")[2]) for marker in markers), default=0
        )

    def _edition(self, version: int) -> Table:
        return Table(
            self.spark,
            f"{self.path}/slot-{version % 2}",
            self.schema,
            self.partition_by,
        )


def _parse_write_id(file: str) -> str:
    """Extract the UUID that Spark puts in the name of every file from the same write."""
    return re.sub(r".*/part-[0-9]+-([0-9a-f-]{36}).*", r"\1", file)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read back the published version."""
    table = PublishedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
