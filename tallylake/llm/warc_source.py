"""The ``warc`` Spark data source, for reading and writing web archives as tables of records.

Column names are derived from header names by lowercasing, dropping ``WARC-`` and replacing ``-``
with ``_``: ``WARC-Target-URI`` becomes target_uri. WARC-Type maps to record_type. Header columns
are strings or integers, and are null if the header is missing or fails integer parsing. The
non-header columns are ``headers`` (a map of all headers), ``file``, ``http_head`` and ``payload``.

Filters on header columns are applied as soon as a record's headers are parsed. The block is read
only if the record passes and the schema includes http_head or payload. Python data sources do not
support column pruning, so list only the required columns in the schema. Tasks access files through
``pyarrow.fs``.
"""

import bisect
import io
import itertools
import operator
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.llm.warc_format import pack_record, read_records, split_http

RECORD_SCHEMA = """record_type string, record_id string, date string, target_uri string,
    content_type string, content_length long, payload_digest string, refers_to string,
    headers map<string, string>, file string, http_head string, payload binary"""

_BLOCK_COLUMNS = ("http_head", "payload")
_NON_HEADER_COLUMNS = ("headers", "file", *_BLOCK_COLUMNS)
_ACRONYMS = {"id": "ID", "uri": "URI", "ip": "IP"}

# Each archive written by this source has a sidecar file listing its record offsets, one per line.
_OFFSETS_SUFFIX = ".offsets"
_IN_PROGRESS_SUFFIX = ".open"
_OPEN_COST_BYTES = 256 * 1024
_BUFFER_SIZE = 256 * 1024
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 * 1024 * 1024

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, values: value in values or (None if None in values else False),
}


class WarcDataSource(ds.DataSource):
    """Read options: ``partition_bytes`` and ``min_partitions``. Write option: ``file_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        return WarcWriter(self.options)


@dataclass
class FileRanges(ds.InputPartition):
    """A task's files, each with the byte range its records start in, or None for the whole file."""

    ranges: list[tuple[str, tuple[int, int] | None]]


class WarcReader(ds.DataSourceReader):
    """Reads a ``.warc`` or ``.warc.gz`` file, or all such files under a directory, recursively."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._options = dict(options)
        self._schema = to_arrow_schema(schema)
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[FileRanges]:
        """Bin-pack small files into partitions and split large files that have an offsets file."""
        filesystem, root = _resolve_filesystem(self._options["path"])
        file_infos = [
            filesystem.get_file_info(root),
            filesystem.get_file_info(root + _OFFSETS_SUFFIX),
        ]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        archives = sorted(
            path for path in sizes if path.endswith((".warc", ".warc.gz"))
        )
        target_bytes = sum(sizes[path] for path in archives) // int(
            self._options.get("min_partitions", 1)
        )
        max_bytes = min(
            int(self._options.get("partition_bytes", 2**27)),
            max(target_bytes, 4 * _OPEN_COST_BYTES),
        )

        partitions, current_bytes = [FileRanges([])], 0
        for path in archives:
            can_split = sizes[path] > max_bytes and path + _OFFSETS_SUFFIX in sizes
            for start in range(
                0, sizes[path], max_bytes if can_split else sizes[path] + 1
            ):
                if current_bytes >= max_bytes:
                    partitions.append(FileRanges([]))
                    current_bytes = 0
                partitions[-1].ranges.append(
                    (path, (start, start + max_bytes) if can_split else None)
                )
                current_bytes += sizes[path] - start + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, byte_range in partition.ranges:
            try:
                for row, row_bytes in self._rows(path, byte_range):
                    rows.append(row)
                    batch_bytes += row_bytes
                    if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=self._schema)
                        rows, batch_bytes = [], 0
            except (ValueError, zlib.error) as error:
                raise OSError(f"{path} is damaged: {error}") from error
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=self._schema)

    def _rows(
        self, path: str, byte_range: tuple[int, int] | None
    ) -> Iterator[tuple[list, int]]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        start, count = (
            _locate_records_in_range(filesystem, path, byte_range)
            if byte_range
            else (0, None)
        )
        columns = self._schema.names
        getters = {
            f.name: _make_header_getter(f)
            for f in self._schema
            if f.name not in _NON_HEADER_COLUMNS
        }
        needs_block = any(name in columns for name in _BLOCK_COLUMNS)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_SIZE) as file:
            file.seek(start)
            for headers, read_block in itertools.islice(read_records(file), count):
                row = {name: getter(headers) for name, getter in getters.items()}
                if not all(
                    _evaluate_filter(condition, row) for condition in self._filters
                ):
                    continue
                row.update(headers=headers, file=path, http_head=None, payload=b"")
                if needs_block and headers.get("content-type", "").startswith(
                    "application/http"
                ):
                    head, row["payload"] = split_http(read_block())
                    row["http_head"] = head.decode(errors="replace")
                elif needs_block:
                    row["payload"] = read_block()
                yield [row[name] for name in columns], len(row["payload"])


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Commit message with the final paths of the files a task wrote under temporary names."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes one record per row. Files are renamed on commit, so failed tasks add no records."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 10**9))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        records = itertools.chain.from_iterable(map(_iter_packed_records, iterator))
        written_paths = []
        for first_record in records:
            path, offsets = posixpath.join(
                output_dir, f"part-{uuid.uuid4().hex}.warc.gz"
            ), [0]
            with filesystem.open_output_stream(
                path + _IN_PROGRESS_SUFFIX, None, _BUFFER_SIZE
            ) as file:
                for record in itertools.chain([first_record], records):
                    offsets.append(offsets[-1] + file.write(record))
                    if offsets[-1] >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                path + _OFFSETS_SUFFIX + _IN_PROGRESS_SUFFIX, None
            ) as file:
                file.write(b"".join(b"%d\n" % offset for offset in offsets[:-1]))
            written_paths += [path + _OFFSETS_SUFFIX, path]
        return WrittenFiles(written_paths)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        _for_each_file(
            messages, lambda path: filesystem.move(path + _IN_PROGRESS_SUFFIX, path)
        )

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        _for_each_file(
            messages, lambda path: filesystem.delete_file(path + _IN_PROGRESS_SUFFIX)
        )


def header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    words = ["type"] if column == "record_type" else column.split("_")
    name = "-".join(_ACRONYMS.get(word, word.capitalize()) for word in words)
    return name if column in ("content_type", "content_length") else f"WARC-{name}"


def _make_header_getter(
    field: pa.Field,
) -> Callable[[dict[str, str]], str | int | None]:
    name = header_name(field.name).lower()
    if not pa.types.is_integer(field.type):
        return lambda headers: headers.get(name)
    limit = 2 ** (field.type.bit_width - 1)

    def parse_int_header(headers: dict[str, str]) -> int | None:
        try:
            return value if -limit <= (value := int(headers[name])) < limit else None
        except (KeyError, ValueError):
            return None

    return parse_int_header


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] not in _NON_HEADER_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, returning None for UNKNOWN."""
    if isinstance(condition, ds.Not):
        return (
            None
            if (result := _evaluate_filter(condition.child, row)) is None
            else not result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _locate_records_in_range(
    filesystem: fs.FileSystem, path: str, byte_range: tuple[int, int]
) -> tuple[int, int]:
    """Return the first offset and the count of the records that start within a byte range."""
    with filesystem.open_input_stream(path + _OFFSETS_SUFFIX, None) as file:
        offsets = list(map(int, file.read().split()))
    start, stop = (bisect.bisect_left(offsets, bound) for bound in byte_range)
    return (offsets[start], stop - start) if start < stop else (0, 0)


def _iter_packed_records(batch: pa.RecordBatch) -> Iterator[bytes]:
    excluded_cols = (*_NON_HEADER_COLUMNS, "content_length")
    headers = {
        name: header_name(name)
        for name in batch.schema.names
        if name not in excluded_cols
    }
    for start in range(0, len(batch), 256):
        for row in batch.slice(start, 256).to_pylist():
            block = row.get("payload") or b""
            if row.get("http_head") is not None:
                block = b"%s\r\n\r\n%s" % (row["http_head"].encode(), block)
            yield pack_record(
                {header: row[name] for name, header in headers.items()}, block
            )


def _for_each_file(
    messages: list[WrittenFiles | None], action: Callable[[str], None]
) -> None:
    with ThreadPoolExecutor(32) as pool:
        list(
            pool.map(
                action,
                [path for message in messages if message for path in message.paths],
            )
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return fs.LocalFileSystem(), "/" + (rest if scheme == "file" else uri).strip(
            "/"
        )
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
    )
