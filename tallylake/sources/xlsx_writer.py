"""Write Office Open XML workbooks. Spark expressions render the row XML, and tasks only zip it."""

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    replace,
    when,
)

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_PACKAGE_NS = f"{_SCHEMA_BASE_URL}/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"

_MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# These characters are invalid in XML, so workbooks escape them as _xHHHH_.
_INVALID_XML_CODEPOINTS = [*range(0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0xFFFE, 0xFFFF]
_ESCAPES = _MARKUP_ESCAPES | {
    chr(code): f"_x{code:04X}_" for code in _INVALID_XML_CODEPOINTS
}
_NEEDS_ESCAPE_PATTERN = r"[&<>_\x00-\x1F\x{FFFE}\x{FFFF}]"


def text_cell(text: Column) -> Column:
    """Build the XML for a text cell, escaping it losslessly. Null produces an empty cell."""
    pre_escaped = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    escapes = from_json(lit(json.dumps(list(_ESCAPES.items()))), "array<array<string>>")
    escaped = aggregate(
        escapes, pre_escaped, lambda acc, pair: replace(acc, pair[0], pair[1])
    )
    content = when(text.rlike(_NEEDS_ESCAPE_PATTERN), escaped).otherwise(text)
    return _build_cell_xml(
        '<c t="inlineStr"><is><t xml:space="preserve">', content, "</t></is></c>"
    )


def number_cell(number: Column) -> Column:
    """Build the XML for a numeric cell. Null produces an empty cell."""
    return _build_cell_xml("<c><v>", number.cast("string"), "</v></c>")


def build_row_xml(*cells: Column) -> Column:
    """Build the XML for a row of cells."""
    return concat(lit("<row>"), *cells, lit("</row>"))


def build_header_xml(column_names: Sequence[str]) -> Column:
    """Build the XML for a header row."""
    cells = [
        f'<c t="inlineStr"><is><t>{escape(name)}</t></is></c>' for name in column_names
    ]
    return build_row_xml(lit("".join(cells)))


def pack_workbook(sheets: Mapping[str, str]) -> bytes:
    """Build an XLSX file from each sheet's row XML. The output is byte-for-byte deterministic."""
    sheet_paths = [
        f"xl/worksheets/sheet{number}.xml" for number in range(1, len(sheets) + 1)
    ]
    part_types = {"xl/workbook.xml": "sheet.main"} | dict.fromkeys(
        sheet_paths, "worksheet"
    )
    content_types = [
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
    ] + [
        f'<Override PartName="/{path}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
        for path, part_type in part_types.items()
    ]
    sheet_elements = [
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="link{number}"/>'
        for number, name in enumerate(sheets, 1)
    ]
    parts = {
        "[Content_Types].xml": _build_xml_document(
            "Types", f"{_PACKAGE_NS}/content-types", *content_types
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", sheet_paths
        ),
        "xl/workbook.xml": _build_xml_document(
            "workbook", _SPREADSHEET_NS, "<sheets>", *sheet_elements, "</sheets>"
        ),
    }
    for path, rows_xml in zip(sheet_paths, sheets.values()):
        parts[path] = _build_xml_document(
            "worksheet", _SPREADSHEET_NS, "<sheetData>", rows_xml, "</sheetData>"
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for path, text in parts.items():
            package.writestr(
                zipfile.ZipInfo(path), text, zipfile.ZIP_DEFLATED, compresslevel=3
            )
    return buffer.getvalue()


def _build_cell_xml(start_tags: str, content: Column, end_tags: str) -> Column:
    return coalesce(concat(lit(start_tags), content, lit(end_tags)), lit("<c/>"))


def _build_relationships_xml(rel_type: str, targets: list[str]) -> str:
    rels = [
        f'<Relationship Id="link{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="/{target}"/>'
        for number, target in enumerate(targets, 1)
    ]
    return _build_xml_document("Relationships", f"{_PACKAGE_NS}/relationships", *rels)


def _build_xml_document(root_tag: str, namespace: str, *content: str) -> str:
    rels_xmlns = (
        f' xmlns:r="{_RELATIONSHIPS_NS}"' if namespace == _SPREADSHEET_NS else ""
    )
    header = f'<?xml version="1.0" encoding="UTF-8"?><{root_tag} xmlns="{namespace}"{rels_xmlns}>'
    return "".join([header, *content, f"</{root_tag}>"])
