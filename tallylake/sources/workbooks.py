"""Parse workbooks into DataFrames of sheets or report rows.

Both readers take rows of file_path and content, with an optional ``error`` column that explains
null content. Unreadable input produces a row with ``problem`` set instead of failing the job.
"""

import csv
import io
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallylake.operators.conform import conform_to_schema
from tallylake.operators.tasks import flat_map
from tallylake.schemas import (
    BINARY,
    INT,
    LONG,
    REPORT_COLUMNS,
    RAW_REPORT_SCHEMA,
    STRING,
    merge_schemas,
    make_schema,
)
from tallylake.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Cells, Workbook

NOT_FETCHED = "not_fetched"
BAD_FILE = "bad_file"
BAD_SHEET = "bad_sheet"

SHEET_SCHEMA = make_schema(
    file_path=STRING, sheet=STRING, problem=STRING, detail=STRING
)
_FILE_SCHEMA = make_schema(file_path=STRING, content=BINARY, error=STRING)


class _Sheet(NamedTuple):
    name: str | None
    problem: str | None = None
    detail: str | None = None
    header: Cells | None = None
    data: dict[int, Cells] | None = None


def read_sheets(
    workbooks_df: DataFrame, sheet_names: Collection[str], as_csv: bool = False
) -> DataFrame:
    """Return one row per sheet, or a single row with a null sheet for an unreadable workbook.

    Only sheets in ``sheet_names`` are parsed. For these, row_count counts the non-empty rows below
    the header. With ``as_csv``, content holds the sheet as CSV, and ``detail`` reports line breaks
    inside cells, which cause the bronze load to split a row into several.
    """
    sheet_names = frozenset(sheet_names)

    def parse_sheets(
        path: str, content: bytes | None, error: str | None
    ) -> Iterator[tuple]:
        for sheet in _iter_sheets(content, error, sheet_names):
            is_parsed = sheet.data is not None
            csv_bytes = _sheet_to_csv_bytes(sheet) if is_parsed and as_csv else None
            if csv_bytes and (
                line_breaks := csv_bytes.count(b"\n") - len(sheet.data) - 1
            ):
                sheet = sheet._replace(
                    detail=f"{line_breaks} line break(s) inside cells"
                )
            yield path, *sheet[:3], len(sheet.data) if is_parsed else None, csv_bytes

    schema = merge_schemas(SHEET_SCHEMA, make_schema(row_count=LONG, content=BINARY))
    return flat_map(conform_to_schema(workbooks_df, _FILE_SCHEMA), parse_sheets, schema)


def read_rows(workbooks_df: DataFrame, sheet_names: Collection[str]) -> DataFrame:
    """Return the report rows of the given sheets as strings, plus one row for each problem.

    Columns are matched by header, ignoring case and surrounding spaces; missing columns are null.
    """
    sheet_names = frozenset(sheet_names)
    null_row = (None,) * (1 + len(REPORT_COLUMNS))

    def parse_rows(
        path: str, content: bytes | None, error: str | None
    ) -> Iterator[tuple]:
        for sheet in _iter_sheets(content, error, sheet_names):
            if sheet.problem:
                yield path, *sheet[:3], *null_row
            elif sheet.data:
                yield from (
                    (path, sheet.name, None, None, *row)
                    for row in _iter_sheet_rows(sheet)
                )

    schema = merge_schemas(SHEET_SCHEMA, make_schema(row_num=INT), RAW_REPORT_SCHEMA)
    return flat_map(conform_to_schema(workbooks_df, _FILE_SCHEMA), parse_rows, schema)


def _iter_sheets(
    content: bytes | None, error: str | None, sheet_names: frozenset[str]
) -> Iterator[_Sheet]:
    if content is None:
        yield _Sheet(None, NOT_FETCHED, error)
        return
    try:
        workbook = Workbook(content)
    except CORRUPT_WORKBOOK_ERRORS as parse_error:
        yield _Sheet(None, BAD_FILE, repr(parse_error))
        return
    for name in workbook.sheet_names:
        yield _read_sheet(workbook, name) if name in sheet_names else _Sheet(name)


def _read_sheet(workbook: Workbook, name: str) -> _Sheet:
    try:
        rows = workbook.rows(name)
    except CORRUPT_WORKBOOK_ERRORS as parse_error:
        return _Sheet(name, BAD_SHEET, repr(parse_error))
    return _Sheet(name, header=rows.pop(1, []), data=rows)


def _iter_sheet_rows(sheet: _Sheet) -> Iterator[tuple]:
    headers = [(cell or "").strip(" ").lower() for cell in sheet.header]
    indices = [
        headers.index(column) if column in headers else None
        for column in REPORT_COLUMNS
    ]
    for row_num, cells in sheet.data.items():
        yield row_num, *map(dict(enumerate(cells)).get, indices)


def _sheet_to_csv_bytes(sheet: _Sheet) -> bytes:
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer)
    writer.writerow(sheet.header)
    num_columns = len(sheet.header)
    writer.writerows(
        cells + [None] * (num_columns - len(cells)) for cells in sheet.data.values()
    )
    return buffer.getvalue().encode()
