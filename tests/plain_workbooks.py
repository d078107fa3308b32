"""Plain Python reference parser for snapshot workbooks, independent of the library's reader."""

import csv
import io
import re
import zipfile
import zlib
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.comparison import run_sql

_CORRUPT_WORKBOOK_ERRORS = (zipfile.BadZipFile, zlib.error, ExpatError, LookupError)


def folders(snapshot):
    entries = run_sql(snapshot, "FROM sheet_folders").to_pylist()
    return {entry["sheet"]: entry["folder"] for entry in entries}


def parse_workbooks(snapshot):
    """Map path -> sheet -> row number -> column letter -> text, using None where unreadable."""
    landing_files = run_sql(
        snapshot, "FROM landing_files ORDER BY file_path"
    ).to_pylist()
    return {
        file["file_path"]: _parse_sheets(file["content"])
        for file in landing_files
        if re.fullmatch(r"landing/.*/.*(?i:\.xlsx|\.xls|\.xlsm)", file["file_path"])
    }


def compute_expected_conversion(snapshot):
    """Return the expected outcome for each brand sheet and all CSV files after conversion."""
    folder_by_sheet, outcomes = folders(snapshot), []
    existing_csv_files = run_sql(snapshot, "FROM csv_files").to_pylist()
    files = {file["file_path"]: file["content"] for file in existing_csv_files}
    for path, sheets in parse_workbooks(snapshot).items():
        if sheets is None:
            outcomes.append((path, None, None, "unreadable", None))
        for name in sorted(set(sheets or ()) & set(folder_by_sheet)):
            rows = sheets[name]
            stem = path.split("/")[-1].rpartition(".")[0]
            target = (
                f"transformed/{folder_by_sheet[name]}/{stem}.csv"
                if folder_by_sheet[name]
                else None
            )
            if rows is None:
                outcomes.append((path, name, target, "unreadable", None))
            elif target is None or target in files:
                outcomes.append(
                    (path, name, target, "exists" if target else "unmapped", None)
                )
            else:
                outcomes.append((path, name, target, "written", len(set(rows) - {1})))
                files[target] = _rows_to_csv(rows)
    return outcomes, files


def _rows_to_csv(rows):
    buffer = io.StringIO()
    for row in rows.values():
        csv.writer(buffer).writerow(
            row.get(chr(code)) for code in range(65, ord(max(row)) + 1)
        )
    return buffer.getvalue()


def _parse_sheets(content):
    def read_elements(part, tag):
        return minidom.parseString(package.read(part)).getElementsByTagName(tag)

    def parse_rows(part):
        rows = {}
        try:
            for cell in read_elements(
                part if part.startswith("xl/") else f"xl/{part}", "c"
            ):
                column, row_number = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                text = _text(cell, "t") or _text(cell, "v")
                if text := (
                    shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
                ):
                    rows.setdefault(int(row_number), {})[column] = text
        except _CORRUPT_WORKBOOK_ERRORS:
            return None
        return rows

    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        rels = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        parts = {
            rel.getAttribute("Id"): rel.getAttribute("Target").lstrip("/")
            for rel in rels
        }
        shared_strings = [
            _text(item, "t")
            for rel in rels
            if rel.getAttribute("Type").endswith("sharedStrings")
            for item in read_elements(f"xl/{rel.getAttribute('Target')}", "si")
        ]
        sheets = read_elements("xl/workbook.xml", "sheet")
    except _CORRUPT_WORKBOOK_ERRORS:
        return None
    return {
        sheet.getAttribute("name"): parse_rows(parts[sheet.getAttribute("r:id")])
        for sheet in sheets
    }


def _text(element, tag):
    matches = element.getElementsByTagName(tag)
    return "".join(node.data for match in matches for node in match.childNodes)
