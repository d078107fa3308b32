"""Hadoop FileSystem access to folders and marker files, using Spark's connectors and credentials."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def for_each_concurrently(action: Callable[[Any], None], items: Iterable) -> None:
    """Apply ``action`` to each item in a thread pool, for small I/O-bound file system calls."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(action, items))


class HadoopPath:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "HadoopPath":
        return HadoopPath(self._spark, f"{self._text}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "HadoopPath":
        """The parent folder."""
        return HadoopPath(self._spark, self._text.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark would resolve it."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. Errors other than a missing path are propagated."""
        fs, path = self._resolve()
        return fs.exists(path)

    def glob(self, pattern: str) -> list["HadoopPath"]:
        """Return the fully qualified paths under this folder that match ``pattern``."""
        fs, path = (
            HadoopPath(self._spark, escape_glob(self._text)) / pattern
        )._resolve()
        statuses = fs.globStatus(path) or []
        return [
            HadoopPath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def make_folder(self) -> None:
        """Create this folder and its parents if they don't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self._text)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    @contextmanager
    def work_folder(self) -> Iterator["HadoopPath"]:
        """Yield a new subfolder that is deleted on success and kept on failure."""
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        yield folder
        folder.discard()

    def discard(self) -> None:
        """Recursively delete this folder. Use only on folders created by the current run."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "HadoopPath") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"cannot move {self} to {target}")

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
