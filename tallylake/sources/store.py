"""The file store that distributors upload to. Spark tasks list, fetch, write and move its files.

Spark's ``binaryFile`` source is unsuitable here: it skips empty files and names that begin
with ``_`` or ``.``, and one unreadable file fails the whole read, whereas every delivery has to
be accounted for. Tasks access the store through ``pyarrow.fs``, so its root may be on a shared
mount, HDFS or an object store.
"""

import datetime as dt
import io
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error

from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.tasks import repartition_across_cores, flat_map
from tallylake.schemas import BINARY, LISTING_SCHEMA, STRING, merge_schemas, make_schema
from tallylake.scratch import materialize
from tallylake.sources.filesystem import HadoopPath

_ERROR_SCHEMA = make_schema(error=STRING)
_ARROW_SCHEMES = {"s3a": "s3"}
# Cap the splits per folder, because each split scans all of the folder's file names.
_MAX_SPLITS = 32


class FileStore:
    """Distributed file operations under a root. Every ``file_path`` is relative to that root."""

    def __init__(
        self, spark: SparkSession, root: str, layout: StoreLayout = DEFAULT_LAYOUT
    ):
        self.spark = spark
        self.root = HadoopPath(spark, root).qualified()
        self.layout = layout

    def listing(self, *folders: str, recursive: bool = True) -> DataFrame:
        """List the files in ``folders`` with their size and upload time, recursively by default.

        Subfolders are distributed across tasks. On a mount, where each file needs its own stat
        call, the files within a folder are split across tasks too. The result is materialized, so
        it does not change when files are later added or removed.
        """
        client = _FileClient(self.root)
        cores = self.spark.sparkContext.defaultParallelism
        scans = [(folder, False) for folder in folders]
        if recursive:
            scans += [
                (child, True)
                for folder in folders
                for child in client.subfolders(folder)
            ]
        num_splits = (
            min(-(-cores // max(len(scans), 1)), _MAX_SPLITS) if client.is_mount else 1
        )
        scans = [
            (*scan, split, num_splits) for scan in scans for split in range(num_splits)
        ]
        tasks_df = self.spark.range(
            len(scans), numPartitions=min(len(scans), cores) or 1
        )
        return materialize(
            flat_map(tasks_df, lambda index: client.walk(*scans[index]), LISTING_SCHEMA)
        )

    def opener(self) -> Callable[[str], io.BufferedReader]:
        """Return a function that tasks can use to open a file_path for random-access reads."""
        return _FileClient(self.root).open

    def fetch(self, listing: DataFrame) -> DataFrame:
        """Read the listed files as file_path, binary content and error (set if content is null)."""
        client = _FileClient(self.root)

        def fetch_file(path: str) -> Iterator[tuple]:
            try:
                yield path, client.read(path), None
            except OSError as error:
                yield path, None, repr(error)

        paths_df = repartition_across_cores(listing.select("file_path"), "file_path")
        return flat_map(
            paths_df,
            fetch_file,
            make_schema(file_path=STRING, content=BINARY, error=STRING),
        )

    def contents(self, listing: DataFrame) -> DataFrame:
        """Return the file_path and binary content of the listed files. Fails on any read error."""
        content = coalesce("content", raise_error(col("error")))
        return self.fetch(listing).select("file_path", content.alias("content"))

    def write(self, files_df: DataFrame) -> DataFrame:
        """Eagerly write each (path, bytes, ...) row as a file. Returns the other columns and error.

        Readers never see a partial file, and a retried task rewrites the same files.
        """
        client = _FileClient(self.root)
        schema = merge_schemas(files_df.schema[:1], files_df.schema[2:], _ERROR_SCHEMA)

        def write_file(path: str, content: bytes, *extra_values) -> Iterator[tuple]:
            yield path, *extra_values, _capture_error(client.write, path, content)

        return materialize(flat_map(files_df, write_file, schema))

    def move(self, plan_df: DataFrame, destination_column: str) -> DataFrame:
        """Eagerly move each file_path to the path in ``destination_column``.

        Returns file_path and error. A retried task treats an already moved file as a success.
        """
        return _transfer(plan_df, destination_column, _FileClient(self.root).move)

    def copy(self, plan_df: DataFrame, destination_column: str) -> DataFrame:
        """Like ``move``, but keep the source files."""
        return _transfer(plan_df, destination_column, _FileClient(self.root).copy)


def _transfer(
    plan_df: DataFrame, destination_column: str, operation: Callable[[str, str], None]
) -> DataFrame:
    def transfer_file(source: str, target: str) -> Iterator[tuple]:
        yield source, _capture_error(operation, source, target)

    paths_df = repartition_across_cores(
        plan_df.select("file_path", destination_column), "file_path"
    )
    return materialize(
        flat_map(
            paths_df,
            transfer_file,
            merge_schemas(make_schema(file_path=STRING), _ERROR_SCHEMA),
        )
    )


def _capture_error(operation, *args) -> str | None:
    try:
        operation(*args)
    except OSError as error:
        return repr(error)
    return None


class _FileClient:
    """Single-file operations under a root; small enough to serialize with every task."""

    def __init__(self, root: str):
        self._made_folders: set[str] = set()
        scheme, _, location = root.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            base = location
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            self._system, base = fs.FileSystem.from_uri(uri)
        self._base = base.rstrip("/")
        self.is_mount = scheme == "file"

    def subfolders(self, folder: str) -> list[str]:
        return [path for path, info in self._entries(folder, False) if not info.is_file]

    def walk(
        self, folder: str, recursive: bool, split: int, num_splits: int
    ) -> Iterator[tuple]:
        """Yield the path, size and upload time of each file in one split of a folder."""
        if self.is_mount:
            entries = self._share_of_entries(
                self._absolute(folder), recursive, split, num_splits
            )
        else:
            entries = self._entries(folder, recursive)
        for path, info in entries:
            if info.is_file:
                yield path, info.size, info.mtime.astimezone(dt.UTC).replace(
                    tzinfo=None
                )

    def open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(self._system.open_input_file(self._absolute(path)))

    def read(self, path: str) -> bytes:
        with self._system.open_input_stream(
            self._absolute(path), compression=None
        ) as stream:
            return stream.read()

    def write(self, path: str, content: bytes) -> None:
        target_path = self._with_folder(path)
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.part"
        try:
            with self._system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            self._system.move(temp_path, target_path)
        except OSError:
            with suppress(OSError):
                self._system.delete_file(temp_path)
            raise

    def copy(self, source: str, destination: str) -> None:
        self.write(destination, self.read(source))

    def move(self, source: str, destination: str) -> None:
        """Rename a file. Stores without native rename delete the source only after copying it."""
        source_path = self._absolute(source)
        target_path = self._with_folder(destination)
        try:
            self._system.move(source_path, target_path)
        except OSError:
            source_info, target_info = self._system.get_file_info(
                [source_path, target_path]
            )
            if source_info.is_file or not target_info.is_file:
                raise

    def _entries(
        self, folder: str, recursive: bool
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        selector = fs.FileSelector(self._absolute(folder), True, recursive)
        for info in self._system.get_file_info(selector):
            yield info.path[len(self._base) + 1 :], info

    def _share_of_entries(
        self, folder: str, recursive: bool, split: int, num_splits: int
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            folder
        ) as entries:
            for entry in entries:
                if recursive and entry.is_dir():
                    yield from self._share_of_entries(
                        entry.path, True, split, num_splits
                    )
                elif zlib.crc32(os.fsencode(entry.name)) % num_splits == split:
                    yield entry.path[len(self._base) + 1 :], self._system.get_file_info(
                        entry.path
                    )

    def _with_folder(self, path: str) -> str:
        absolute_path = self._absolute(path)
        if (folder := posixpath.dirname(absolute_path)) not in self._made_folders:
            self._system.create_dir(folder)
            self._made_folders.add(folder)
        return absolute_path

    def _absolute(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")) or "\0" in path:
            raise OSError(f"{path!r} is not a plain path inside the store")
        return f"{self._base}/{path}"
