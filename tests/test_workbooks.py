"""Tests for reading, converting and writing workbooks."""

import pytest
from tallylake.plans import queries
from tallylake.plans.convert import convert_workbooks, extract_workbook_rows
from tallylake.plans.export import export_workbooks
from tallylake.schemas import REPORT_COLUMNS, SILVER_SCHEMA
from tallylake.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook
from tests import plain_workbooks
from tests.builders import (
    EAN,
    make_report_cells,
    make_report_sheet,
    make_sheet_xml,
    silver,
    values,
    workbook,
)

VALID_WORKBOOK = workbook(Arvenq=make_report_sheet(make_report_cells()))


def test_all_cell_types_preserve_text_and_position():
    shared_strings = (
        "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    markup = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        f'<c><f>A1</f><v>{EAN}</v></c><c r="AA2"><v>1.50E+3</v></c></row><row><c r="A3"/></row>'
        '<row><c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c></row>'
    )
    assert Workbook(workbook(shared_strings, One=markup)).rows("One") == {
        2: [None, "rich ", None, str(EAN), *[None] * 22, "1.50E+3"],
        4: ["a\r_x0041_"],
    }


def test_sheet_spanning_multiple_chunks_is_read_completely():
    rows = [[f"é{number}", "x" * (number % 90 + 1)] for number in range(3_000)]
    assert (
        list(Workbook(workbook(Long=make_sheet_xml(*rows))).rows("Long").values())
        == rows
    )


@pytest.mark.parametrize(
    "markup", ["<row>", '<row><c t="s"><v>5</v></c></row>', '<row r="x"/>']
)
def test_corrupt_sheet_leaves_other_sheets_readable(markup):
    reader = Workbook(workbook(Bad=markup, Good=make_sheet_xml(["a"])))
    with pytest.raises(CORRUPT_WORKBOOK_ERRORS):
        reader.rows("Bad")
    assert reader.rows("Good") == {1: ["a"]}


def test_snapshot_conversion_matches_python_reference(spark, snapshot):
    expected, _ = plain_workbooks.compute_expected_conversion(snapshot)
    assert values(queries.workbooks_to_csv(spark, snapshot)) == sorted(
        expected, key=repr
    )


def test_snapshot_rows_match_python_reference(spark, snapshot):
    target_sheets = set(plain_workbooks.folders(snapshot))
    expected = []
    for path, sheets in plain_workbooks.parse_workbooks(snapshot).items():
        for sheet_name in target_sheets & set(sheets or ()):
            rows = sheets[sheet_name] or {}
            header = reversed(rows.pop(1, {}).items())
            column_letters = {
                text.strip(" ").lower(): letter for letter, text in header
            }
            expected += [
                (
                    path,
                    sheet_name,
                    row_number,
                    *[row.get(column_letters.get(column)) for column in REPORT_COLUMNS],
                )
                for row_number, row in rows.items()
            ]
    assert values(queries.workbook_rows(spark, snapshot)) == sorted(expected, key=repr)
