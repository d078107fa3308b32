"""Builders for test rows, files and tables. All brands, codes and values are synthetic."""

import datetime as dt
import io
import zipfile
from collections import Counter
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallylake.schemas import (
    BRONZE_SCHEMA,
    DIMENSION_SCHEMAS,
    REPORT_HEADER,
    SILVER_SCHEMA,
)

HEADER = ",".join(REPORT_HEADER)
# Odd and above 2^53, so an accidental cast to double would change the value.
EAN = 9_007_199_254_740_993
STORE = "VLDDST01RET01ST01"
DAY = dt.date(2026, 2, 1)
NEXT_DAY = dt.date(2026, 2, 2)
LOAD_TIMESTAMP = dt.datetime(2026, 2, 3, 1)
LATER_LOAD_TIMESTAMP = dt.datetime(2026, 2, 4, 1)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def line(**overrides):
    """Build a valid bronze or silver row, with optional field overrides."""
    return {
        "market_code": "VLD",
        "brand_folder": "arvenq",
        "brand": "Arvenq",
        "model": "Brisa 1",
        "distributor_code": "VLDDST01",
        "retailer_code": "VLDDST01RET01",
        "store_code": STORE,
        "ean_code": EAN,
        "currency": "VLR",
        "price": 100,
        "stock_units": 10,
        "sale_units": 2,
        "date_reported": DAY,
        "file_name": "VLDDST01_20260201.csv",
        "load_timestamp": LOAD_TIMESTAMP,
        **overrides,
    }


def make_report_cells(**overrides):
    """Return the ten report fields of a ``line`` row, in header order."""
    return [line(**overrides)[name.lower()] for name in REPORT_HEADER]


def make_csv_line(**overrides):
    return ",".join(map(str, make_report_cells(**overrides)))


def make_csv_file(*lines):
    return "".join(f"{text}\n" for text in [HEADER, *lines])


def make_df(spark, schema, *rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def bronze(spark, *rows):
    return make_df(spark, BRONZE_SCHEMA, *rows)


def silver(spark, *rows):
    return make_df(spark, SILVER_SCHEMA, *rows)


def values(rows, *columns):
    """Collect rows in a deterministic order, as tuples or as scalars if one column is given."""
    collected = rows.select(*columns or rows.columns).collect()
    return sorted(
        (row[0] if len(columns) == 1 else tuple(row) for row in collected), key=repr
    )


def has_same_rows(left, right):
    return Counter(map(tuple, left.collect())) == Counter(map(tuple, right.collect()))


class Folder:
    """Reads and writes a local directory as a mapping of relative paths to file contents."""

    def __init__(self, path):
        self.path, self.root = Path(path), str(path)

    def put(self, files):
        for name, content in files.items():
            file = self.path / name
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(content.encode() if isinstance(content, str) else content)

    def files(self, pattern="**/*"):
        matches = [file for file in self.path.glob(pattern) if file.is_file()]
        return {str(file.relative_to(self.path)): file.read_bytes() for file in matches}


def make_sheet_xml(*rows):
    """Build worksheet row XML from lists of strings and numbers, with None for missing cells."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number, row_values):
        cells = [
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row_values)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return "".join(
        render_row(row_number, row_values)
        for row_number, row_values in enumerate(rows, 1)
    )


def make_report_sheet(*rows):
    return make_sheet_xml(REPORT_HEADER, *rows)


def workbook(shared_strings="", **sheets):
    """Build an XLSX file as bytes from each sheet's row XML."""
    targets = {f"s{i}": "worksheet" for i in range(len(sheets))} | {
        "ss": "sharedStrings"
    }
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="parts/{name}.xml"/>'
        for name, rel_type in targets.items()
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{i}"/>' for i, name in enumerate(sheets)
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/parts/ss.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for i, rows in enumerate(sheets.values()):
        sheet_data = f"<sheetData>{rows}</sheetData>"
        parts[f"xl/parts/s{i}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{sheet_data}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def write_table(path, schema, rows):
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_dimensions(folder):
    """Write dimension tables matching the default row. NEXT_DAY is duplicated in ``dim_date``."""
    rows = {
        "dim_market": [
            {"market_code3": "VLD", "market_name": "Veldara"},
            {"market_name": "None"},
        ],
        "dim_date": [
            {"date_code": code, "year": 2026} for code in (20260201, 20260202, 20260202)
        ],
        "dim_product": [
            {
                "brand": "Arvenq",
                "ean_code": EAN,
                "front_camera": "8 MP",
                "back_camera": "50 MP",
            }
        ],
        "dim_customer": [
            {"store_code": STORE, "store_name": "Quay"},
            {"store_name": "No code"},
        ],
    }
    return {
        name: write_table(folder / name, DIMENSION_SCHEMAS[name], rows[name])
        for name in rows
    }
