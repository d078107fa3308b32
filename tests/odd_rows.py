"""Synthetic test snapshots with deliberately malformed rows and files."""

import datetime as dt
import random

import pyarrow.parquet as pq

from tallylake.schemas import BUSINESS_KEY, DIMENSION_SCHEMAS, REPORT_HEADER
from tallylake.sources.snapshot import TABLE_SCHEMAS, table_path
from tests.builders import (
    HEADER,
    LOAD_TIMESTAMP,
    make_report_cells,
    make_csv_file,
    make_csv_line,
    line,
    make_report_sheet,
    make_sheet_xml,
    workbook,
    write_table,
)

_NON_NULLABLE_COLUMNS = ("brand_folder", "file_name", "load_timestamp")
_INT32_MAX = 2**31 - 1

_EDGE_CASE_ROWS = [
    line(store_code="", brand="", model="", currency=""),
    line(distributor_code="V", retailer_code=" ", model="\u200b\t a  b\x01"),
    line(distributor_code="😀é😀DST00", brand="\U0001f600", ean_code=-1),
    line(store_code="VLDDST001RET0100ST01", price=_INT32_MAX, sale_units=1_000_000),
    line(
        store_code="VLDDST01RET01ST01\n",
        price=1,
        stock_units=_INT32_MAX,
        sale_units=-_INT32_MAX,
    ),
    line(date_reported=dt.date(2024, 2, 29), distributor_code="VLDDST01\n"),
]
_CSV_FILES = {
    "transformed/arvenq/a+b %20 [1]{x}#_20260227.csv": make_csv_file(
        make_csv_line(), HEADER, "  ", ",,"
    ),
    "transformed/arvenq/blank first_20260230.csv": "\ufeff\r\n\n"
    + make_csv_file(make_csv_line(price="1.5")),
    "transformed/belquo/20260227.csv": make_csv_file(
        make_csv_line(model='"a, ""b"""', price=2**31)
    )[:-1],
    "transformed/belquo/nothing_20260227.csv": "",
    "transformed/belquo/_hidden_20260226.csv": make_csv_file(make_csv_line()),
    "transformed/belquo/at 10:30_20260225.csv": make_csv_file(make_csv_line()),
    "transformed/belquo/twice_20260227.csv": "Brand, MODEL ,Model,x,x\nBelquo,first,second\n",
}
_WORKBOOKS = {
    "landing/VELDARA/odd_20260227.XLSM": workbook(
        Arvenq=make_report_sheet(
            make_report_cells(model=' a, "b" '),
            [],
            make_report_cells(brand=None, price=None),
        ),
        Belquo="<row>",
        Cindrel=make_sheet_xml(REPORT_HEADER[::-1], make_report_cells()[::-1]),
        Dovrani="",
        Fyrello=make_report_sheet(make_report_cells()),
        Notes=make_sheet_xml(["hello"]),
    ),
    "landing/VELDARA/again/odd_20260227.xlsx": workbook(
        Arvenq=make_report_sheet(make_report_cells()),
        Belquo=make_report_sheet(make_report_cells(brand="Belquo")),
    ),
    "landing/VELDARA/_cut_20260227.xlsx": workbook(
        Arvenq=make_report_sheet(make_report_cells())
    )[:100],
}
_OBJECT_PATHS = [
    *_CSV_FILES,
    *_WORKBOOKS,
    "landing/x.xlsx",
    "transformed/arvenq/odd_20260227.csv",
    "archive_transformed/2026-02-30/arvenq/a.csv",
    "archive_transformed/2026-03-07/belquo/20260227.csv",
    "archive_landing/2026-03-01/VELDARA/lost_20260227.xls",
]


def write_edge_case_snapshot(source, folder):
    """Copy a snapshot, adding nulls, duplicate rows and keys, a hot key and extreme values."""
    tables = {
        name: pq.read_table(table_path(source, name)).to_pylist()
        for name in TABLE_SCHEMAS
    }
    rng = random.Random(7)

    def inject_nulls(row):
        null_columns = [
            name
            for name in row
            if name not in _NON_NULLABLE_COLUMNS and rng.random() < 0.03
        ]
        return row | dict.fromkeys(null_columns)

    for name in ("bronze_rows", *DIMENSION_SCHEMAS):
        rows = tables[name]
        tables[name] = [
            inject_nulls(row) for row in rows + rng.sample(rows, len(rows) // 10)
        ]
    hot_key_rows = [
        line(sale_units=i % 7) for i in range(len(tables["bronze_rows"]) // 2)
    ]
    tables["bronze_rows"] += _EDGE_CASE_ROWS + hot_key_rows

    silver_rows = tables["silver_rows"]
    other_retailer_rows = [
        row | {"retailer_code": "OTHER"} for row in rng.sample(silver_rows, 200)
    ]
    rows_by_key = {
        tuple(map(row.get, BUSINESS_KEY)): row
        for row in map(inject_nulls, silver_rows + other_retailer_rows)
    }
    rows_by_key |= {tuple(map(row.get, BUSINESS_KEY)): row for row in _EDGE_CASE_ROWS}
    tables["silver_rows"] = list(rows_by_key.values())

    for name, files in {"csv_files": _CSV_FILES, "landing_files": _WORKBOOKS}.items():
        tables[name] += [
            {"file_path": path, "content": content, "uploaded_at": LOAD_TIMESTAMP}
            for path, content in files.items()
        ]
    tables["bucket_objects"] += [
        {"file_path": path, "size_bytes": 0, "uploaded_at": LOAD_TIMESTAMP}
        for path in _OBJECT_PATHS
    ]
    tables["sheet_folders"] += [
        {"sheet": "Arvenq 2", "folder": "arvenq", "load_order": 70},
        {"sheet": "Blank", "folder": "", "load_order": 80},
    ]
    return _write(tables, folder)


def write_empty_snapshot(folder):
    """Write a snapshot in which every table is empty."""
    return _write(dict.fromkeys(TABLE_SCHEMAS, []), folder)


def _write(tables, folder):
    folder.mkdir()
    for name, rows in tables.items():
        write_table(table_path(folder, name), TABLE_SCHEMAS[name], rows)
    return str(folder)
