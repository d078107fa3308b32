"""WARC 1.1 encoding and parsing: uncompressed, or gzipped with one or more records per member."""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_SIZED_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"

_CHUNK_SIZE = 16 * 1024
_HEADER_READ_SIZE = 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_COMPRESSION_LEVEL = 1


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a gzip member that stores its own length, so readers can skip it.

    Headers set to None are omitted, and control characters in values are percent-encoded.
    """
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    if _CONTROL_CHARS.search("".join(lines)):
        lines = [
            _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
            for line in lines
        ]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([head, _BLANK_LINE, block, _BLANK_LINE])
    compressed = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    lengths = struct.pack(
        "<II",
        len(_SIZED_MEMBER_HEADER) + 8 + len(compressed) + len(trailer),
        len(record),
    )
    return b"".join([_SIZED_MEMBER_HEADER, lengths, compressed, trailer])


def read_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers and a function that reads its block, from the current offset.

    Header names are lowercased. A block that is not read before advancing to the next record is
    skipped, without decompression if its size on disk is known.
    """
    magic = file.read(len(_GZIP_MAGIC))
    file.seek(-len(magic), 1)
    reader = (
        _GzipMemberReader(file) if magic == _GZIP_MAGIC else _UncompressedReader(file)
    )
    while head := reader.read_head():
        version, _, fields = head.partition(b"\r\n")
        headers = parse_fields(fields)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdigit()
        ):
            raise ValueError(f"not a WARC record: {head[:60]!r}")
        reader.unread = int(headers["content-length"])
        yield headers, reader.read_block
        if reader.unread:
            reader.skip_block()


def parse_fields(fields: bytes) -> dict[str, str]:
    """Parse ``Name: value`` lines, including folded ones, into a dict keyed by lowercase name."""
    text = fields.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section and its dechunked, decompressed body.

    A body that does not match its declared encoding is returned as is.
    """
    head, _, body = block.partition(_BLANK_LINE)
    if b"-encoding" not in head.lower():
        return head, body
    fields = parse_fields(head)
    try:
        if "chunked" in fields.get("transfer-encoding", "").lower():
            body = b"".join(_iter_http_chunks(body))
        if fields.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, 32 + zlib.MAX_WBITS)
    except (ValueError, zlib.error):
        pass
    return head, body


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    pos = 0
    while (
        size := int(
            body[pos : (end := body.index(b"\r\n", pos))].partition(b";")[0], 16
        )
    ) > 0:
        yield body[end + 2 : end + 2 + size]
        pos = end + size + 4


class _UncompressedReader:
    """Reader for uncompressed files. ``unread`` is the byte count left in the current block."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._buffer = b""
        self.unread = 0

    def read_head(self) -> bytes:
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            head, separator, rest = self._buffer.partition(_BLANK_LINE)
            if separator:
                self._buffer = rest
                return head
            chunk = self._more(max(_HEADER_READ_SIZE, len(head)))
            if not chunk and not head:
                return b""
            if not chunk or len(head) > _MAX_HEADER_BYTES:
                raise ValueError("a record's header does not end")
            self._buffer += chunk

    def read_block(self) -> bytes:
        return b"".join(self._block_parts())

    def skip_block(self) -> None:
        if (bytes_to_skip := self.unread - len(self._buffer) - 1) > 0:
            self._file.seek(bytes_to_skip, 1)
            self._buffer, self.unread = b"", 1
        self.read_block()

    def _block_parts(self) -> Iterator[bytes]:
        chunk, self._buffer = self._buffer[: self.unread], self._buffer[self.unread :]
        while True:
            self.unread -= len(chunk)
            yield chunk
            if not self.unread:
                return
            if not (chunk := self._more(min(self.unread, 64 * _CHUNK_SIZE))):
                raise ValueError("the file ends inside a record")

    def _more(self, size: int) -> bytes:
        return self._file.read(size)


class _GzipMemberReader(_UncompressedReader):
    """Reader for gzipped files that decompresses members lazily, only as far as requested."""

    def __init__(self, file: BinaryIO):
        super().__init__(file)
        self._inflater = None
        self._input = b""
        self._member_end = None

    def skip_block(self) -> None:
        if self._member_end is None:
            for _ in self._block_parts():
                pass
            return
        self._file.seek(self._member_end - 1)
        if not self._file.read(1):
            raise ValueError("the file ends inside a record")
        self._inflater, self._input, self._buffer, self.unread = None, b"", b"", 0

    def _more(self, size: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._input or self._file.read(_CHUNK_SIZE)
            data = self._inflater.decompress(compressed, size)
            self._input = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._inflater, self._input = None, self._inflater.unused_data
            elif not compressed and not data:
                raise ValueError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        start = self._file.seek(-len(self._input), 1)
        self._input, self._member_end = self._file.read(4 * _HEADER_READ_SIZE), None
        if self._input.startswith(_SIZED_MEMBER_HEADER):
            compressed_size = self._input[len(_SIZED_MEMBER_HEADER) :][:4]
            self._member_end = start + int.from_bytes(compressed_size, "little")
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if self._input else None
        )
        return bool(self._input)
