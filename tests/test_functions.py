"""Tests for column expressions on typical and edge-case values."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql.functions import lit

from tallylake.functions import casts, codes, dates, pricing, text
from tallylake.functions.hashing import row_hash
from tallylake.functions.measures import safe_ratio, monetary_value
from tallylake.functions.paths import DEFAULT_LAYOUT
from tallylake.schemas import INT, LONG
from tests.builders import DAY, EAN


@pytest.fixture
def gives(spark):
    """Assert that a function applied to column ``value`` maps each input to its expected output."""

    def assert_outputs(column_fn, expected, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn("value")).collect()) == expected

    return assert_outputs


def test_parse_integer_truncates_decimals_and_returns_null_if_invalid(gives):
    valid = {
        "12": 12,
        " 12 ": 12,
        "12.0": 12,
        "12.": 12,
        "-12.9": -12,
        "+007": 7,
        "-0.5": 0,
    }
    invalid = [
        "",
        "12 pcs",
        "1,299.00",
        "9.369E+15",
        ".5",
        "12\n",
        "\t12",
        "١٢",
        "2147483648",
        None,
    ]
    gives(lambda value: casts.parse_integer(value, INT), valid | dict.fromkeys(invalid))


def test_barcodes_parse_without_precision_loss(gives):
    expected = {
        f"{EAN}.0": EAN,
        "0" * 50 + "1": 1,
        str(2**63): None,
        str(-(2**63)): -(2**63),
    }
    gives(lambda value: casts.parse_integer(value, LONG), expected)


def test_classify_cast_loss(gives):
    expected = {
        "1.00": None,
        "1.01": "fraction",
        "3000000000.5": "overflow",
        " ": "not_number",
    }
    gives(lambda value: casts.classify_cast_loss(value, INT), expected | {None: None})


def test_report_date_is_parsed_after_last_underscore(gives):
    dated = ["A_20260201.csv", "20260201.csv", "A_v2_20260201.new.csv"]
    undated = [
        "A.csv",
        "A_20260230.csv",
        "A_2026021.csv",
        "A_20260201_v2.csv",
        "20260201 (1).csv",
    ]
    gives(dates.report_date_of, dict.fromkeys(dated, DAY) | dict.fromkeys(undated))


def test_date_keys_and_week_start(gives):
    gives(
        dates.date_key,
        {DAY: "20260201", dt.date(202, 6, 2): "02020602", None: None},
        "date",
    )
    gives(dates.date_code, {DAY: 20260201, None: None}, "date")
    gives(dates.week_start, {dt.date(2026, 1, 4): dt.date(2025, 12, 29)}, "date")


def test_timestamps_are_utc_regardless_of_session_timezone(spark):
    aware_timestamp = dt.datetime(
        1970, 1, 1, 2, 0, 0, 5, dt.timezone(dt.timedelta(hours=2))
    )
    before = dates.utc_now()
    columns = (
        dates.epoch_micros(dates.timestamp_literal(aware_timestamp)),
        dates.query_start_time(),
    )
    micros, now = spark.range(1).select(*columns).first()
    assert micros == 5
    assert before <= now <= dates.utc_now()


def test_codes(gives):
    gives(codes.market_of, {"VLDDST01": "VLD", "VL": "VL", None: None})
    gives(
        codes.is_distributor_code,
        {"VLDDST123": True, "VLDDST1": False, "VLDDST01\n": False},
    )
    child_codes = {7: "VLDDST07", 123: "VLDDST123", None: None}
    gives(
        lambda number: codes.build_child_code(lit("VLD"), "DST", number),
        child_codes,
        "int",
    )


def test_local_price_rounds_half_even_with_minimum_of_one(gives):
    expected = {2.5: 2, 3.5: 4, 0.2: 1}
    gives(lambda fx: pricing.local_price(lit(1), fx, lit(1.0)), expected, "double")


def test_price_tier_lower_bounds_are_inclusive(gives):
    expected = {
        100_000: 1,
        99_999: 2,
        25_000: 3,
        15_000: 4,
        14_999: 5,
        -1: 5,
        None: None,
    }
    gives(pricing.price_tier, expected, "int")


def test_measures(gives):
    gives(
        lambda units: monetary_value(units, units), {100_000: 10**10, None: None}, "int"
    )
    gives(
        lambda divisor: safe_ratio(lit(1), divisor), {4: 0.25, 0: None, -4: None}, "int"
    )


def test_paths(gives):
    accepted = {"landing/A/b.XLSX": True, "landing/A/old/b.xls": True}
    rejected = [
        "landing/b.xlsx",
        "landing/A/b.xlsx.part",
        "Landing/A/b.xlsx",
        "landing/A/b.xlsx/",
    ]
    gives(DEFAULT_LAYOUT.is_convertible, accepted | dict.fromkeys(rejected, False))
    gives(
        DEFAULT_LAYOUT.csv_name,
        {"landing/A/b.xls.XLSM": "b.xls.csv", "landing/A/b": "b.csv"},
    )
    archived = {
        "landing/A/old/b.xls": "archive_landing/2026-02-01/A/b.xls",
        "landing/b.xls": None,
    }
    gives(lambda path: DEFAULT_LAYOUT.archive_path(DAY, path), archived)


def test_csv_fields_round_trips_csv_writer_output(gives):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a", \\$é', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    gives(
        text.csv_fields,
        expected | {'7.6",x': ['7.6"', "x"], '6"" w,"a"b': ['6"" w', '"a"b']},
    )


def test_text_cleaning(gives):
    # Synthetic text, deliberately corrupted for the test.
    expected = {
        " a\t\u200b b\x00\u00a0": "a b",
        "\ufeff\ufffd": None,
        "Élan 5": "Élan 5",
    }
    gives(text.clean_text, expected)
    gives(lambda value: text.clean_text(text.clean_text(value)), expected)
    gives(text.clean_code, {" vld\x85é": "VLDé", "VLD01": "VLD01"})


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a")], ["x", "y"]
    )
    assert df.select(row_hash(["x", "y"])).distinct().count() == 4
