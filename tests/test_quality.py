"""Boundary tests for the quality gate, quarantine and data quality checks."""

import datetime as dt

import pytest

from tallylake.errors import NoInputError
from tallylake.intake.deliveries import find_delivery_gaps, find_stale_files
from tallylake.quality import gates, profiles
from tallylake.sales.rankings import abc_classes
from tallylake.stock.series import fill_gaps, stockout_spells
from tests.builders import (
    DAY,
    LATER_LOAD_TIMESTAMP,
    LOAD_TIMESTAMP,
    NEXT_DAY,
    Folder,
    bronze,
    line,
    silver,
    values,
)


def day(offset):
    return DAY + dt.timedelta(days=offset)


def test_gate_accepts_load_at_threshold_and_holds_entire_load_above_it(spark, tmp_path):
    at_limit = [line()] * 99 + [line(ean_code=None, date_reported=None)]
    over_limit = [
        row | {"load_timestamp": LATER_LOAD_TIMESTAMP} for row in at_limit[1:]
    ]
    result = gates.run_gate(bronze(spark, *at_limit, *over_limit), str(tmp_path))
    assert result.counts == {"accepted_rows": 100, "held_loads": 1, "held_rows": 99}
    load_results = values(result.findings, "bad_rows", "repeated_keys", "passed")
    assert load_results == [(1, 97, False), (1, 98, True)]
    accepted_df = gates.read_passed(spark, f"{tmp_path}/accepted")
    assert values(accepted_df, "load_timestamp") == [LOAD_TIMESTAMP] * 100


def test_quarantine_reports_all_rule_violations_and_preserves_all_rows(spark, tmp_path):
    valid = [line(), line(price=None, stock_units=None)]
    invalid = line(
        distributor_code=" ", ean_code=1, date_reported=day(9), price=0, stock_units=-1
    )
    df = bronze(
        spark, *valid, invalid, line(date_reported=None), line(date_reported=None)
    )
    result = gates.run_quarantine(df, str(tmp_path))
    assert values(result.findings, "reasons") == [
        "no_date",
        "no_date",
        "no_distributor,bad_ean,future_date,bad_price,negative_units,oversold",
    ]
    assert values(gates.read_passed(spark, f"{tmp_path}/valid")) == values(
        bronze(spark, *valid)
    )
    assert Folder(tmp_path).files(f"valid/*/date_reported={DAY}/part-*")


def test_invalid_source_path_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(NoInputError):
        gates.read_passed(spark, str(tmp_path))


def test_stale_file_detection_ignores_order_and_duplicates_but_not_null_position(spark):
    def make_file_rows(offset, *lines):
        return [
            row | {"date_reported": day(offset), "file_name": str(offset)}
            for row in lines
        ]

    first = line(brand=None, model="x")
    second = line(ean_code=2)
    swapped = line(brand="x", model=None)
    empty_brand = line(brand="", model="x")
    rows = make_file_rows(0, first, second) + make_file_rows(1, second, first, first)
    rows += (
        make_file_rows(2, swapped, second)
        + make_file_rows(3, empty_brand, second)
        + make_file_rows(4, second)
    )
    stale_df = find_stale_files(bronze(spark, *rows))
    assert values(stale_df, "file_name", "original_file", "line_count") == [
        ("1", "0", 2)
    ]


def test_delivery_gaps_extend_to_last_due_date(spark):
    df = silver(spark, *[line(date_reported=day(offset)) for offset in (0, 3, 4, 9)])
    gaps = values(
        find_delivery_gaps(df, last_due=day(5)),
        "gap_start",
        "missing_days",
        "still_open",
    )
    assert gaps == [(NEXT_DAY, 2, False), (day(5), 1, True)]


def test_outliers_strictly_exceed_threshold(spark):
    sales = [10] * 6 + [12] * 5 + [5, 17, 18]
    rows = [
        line(date_reported=day(offset), sale_units=units)
        for offset, units in enumerate(sales)
    ]
    assert values(
        profiles.sales_outliers(silver(spark, *rows)), "sale_units", "score"
    ) == [(18, 7)]
    assert profiles.sales_outliers(silver(spark, *rows[1:])).isEmpty()


def test_unreported_day_ends_stockout_period(spark):
    stock = {0: 5, 1: 0, 2: -1, 4: 0, 5: 3, 6: 0}
    rows = [
        line(date_reported=day(offset), stock_units=units)
        for offset, units in stock.items()
    ]
    stockouts_df = stockout_spells(silver(spark, *rows))
    assert values(stockouts_df, "first_date", "restocked_on", "lost_units") == [
        (day(1), day(5), 4),
        (day(4), day(5), 2),
        (day(6), None, 2),
    ]


def test_stock_is_forward_filled_up_to_max_age_and_only_between_reports(spark):
    filled_df = fill_gaps(
        silver(spark, line(), line(date_reported=day(5))), max_age_days=2
    )
    expected = [(day(0), 10), (day(1), 8), (day(2), 8), (day(5), 10)]
    assert values(filled_df, "stock_date", "stock_units") == expected


def test_product_on_abc_boundary_is_assigned_lower_class(spark):
    rows = [line(ean_code=price, price=price) for price in (80, 15, 5)]
    classes = dict(values(abc_classes(silver(spark, *rows)), "ean_code", "abc_class"))
    assert classes == {80: "A", 15: "B", 5: "C"}
