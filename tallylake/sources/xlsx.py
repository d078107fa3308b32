"""Read Office Open XML cells as text. Numbers are not parsed, so barcodes keep every digit."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Raised by the zip and XML readers on truncated, corrupt, encrypted or non-XLSX files.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 16_384
# Matches _xHHHH_ escapes of XML-invalid characters. Lone surrogates are invalid, so are excluded.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Cells = list[str | None]


class Workbook:
    """An XLSX reader. Opening or reading invalid input raises one of ``CORRUPT_WORKBOOK_ERRORS``."""

    def __init__(self, content: bytes):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._related("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        rels = self._related(workbook_part)
        self._sheet_parts = {}
        for sheet in self._parse(workbook_part).iterfind("{*}sheets/{*}sheet"):
            rel_id = next(
                (value for name, value in sheet.items() if name.endswith("}id")), None
            )
            self._sheet_parts[sheet.attrib["name"]] = (
                rels[rel_id][1] if rel_id in rels else ""
            )
        shared_strings_part = dict(rels.values()).get("sharedStrings")
        items = (
            self._parse(shared_strings_part).iterfind("{*}si")
            if shared_strings_part
            else ()
        )
        self._shared = {
            str(index): _extract_text(item) for index, item in enumerate(items)
        }

    @property
    def sheet_names(self) -> list[str]:
        """The names of all sheets, in workbook order."""
        return list(self._sheet_parts)

    def rows(self, sheet_name: str) -> dict[int, Cells]:
        """Return the cells of each non-empty row, keyed by row number. Empty cells are None."""
        rows, row_num = {}, 0
        with self._package.open(self._sheet_parts[sheet_name]) as stream:
            for row in _iter_row_elements(stream):
                row_num = int(row.get("r") or row_num + 1)
                if not 0 < row_num < 2**31:
                    raise ValueError(f"row number {row_num} is out of range")
                if cells := self._cells(row):
                    rows[row_num] = cells
        return rows

    def _cells(self, row: Element) -> Cells:
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_string_tag = f"{namespace}is"
        text_by_column, column = {}, -1
        for cell in row:
            address = cell.get("r")
            column = (
                _column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if text := cell.findtext(value_tag):
                text = self._shared[text.strip()] if cell.get("t") == "s" else text
            elif (item := cell.find(inline_string_tag)) is not None:
                text = _extract_text(item)
            if text:
                text_by_column[column] = text
        return list(map(text_by_column.get, range(max(text_by_column, default=-1) + 1)))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as (type, target part name), keyed by relationship ID."""
        folder, name = posixpath.split(part)
        rels_part = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_part not in self._package.namelist():
            return {}
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(rels_part)
        }

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._package.read(part))


def _iter_row_elements(stream: IO[bytes]) -> Iterator[Element]:
    """Yield a sheet's row elements, parsing incrementally so the full tree is never in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        if (rows := document.find("*/{*}sheetData")) is not None:
            # The last row may be only partially parsed.
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _extract_text(item: Element) -> str:
    """Extract the plain text or rich text runs of a string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    elements = [item, *item.findall(f"{namespace}r")]
    text = "".join(element.findtext(f"{namespace}t", "") for element in elements)
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a zero-based index."""
    column_num = 0
    for letter in letters:
        column_num = column_num * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_num <= _MAX_COLUMNS:
        raise ValueError(f"there is no column {letters!r}")
    return column_num - 1
