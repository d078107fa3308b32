"""Boundary condition tests for reports, with hand-calculated expected results."""

from datetime import date

from tallylake.sales.prices import find_price_deviations
from tallylake.sales.trends import like_for_like_growth
from tallylake.stock.levels import compute_product_distribution, month_end_stock
from tests.builders import EAN, line, silver, values

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def test_price_at_tolerance_boundary_is_not_a_deviation(spark):
    # 67 * 1.5 = 100.5, which rounds to 100 under half-even rounding.
    catalogue_df = spark.sql(f"SELECT 'Arvenq' brand, {EAN} ean_code, 67 base_price")
    markets_df = spark.sql("SELECT 'VLD' prefix, 'VLR' currency, 1.5D fx, 1D factor")
    rows = [line(price=price) for price in (89, 90, 110, 111, 111, None)]
    rows += [
        line(price=1, currency=None),
        line(price=999, currency="vlr"),
        line(brand="arvenq"),
    ]
    deviations_df = find_price_deviations(
        silver(spark, *rows), catalogue_df, markets_df
    )
    assert values(deviations_df) == [
        ("VLDDST01", "Arvenq", EAN, 100, 7, 2, 1, 2, 89, 111)
    ]


def test_like_for_like_requires_min_days_per_store_in_consecutive_months(spark):
    def make_rows(store, month_start, days, units):
        dates = [month_start.replace(day=day) for day in days]
        return [
            line(store_code=store, date_reported=day, sale_units=units) for day in dates
        ]

    rows = make_rows("both", DECEMBER, [1, 31], 4) + make_rows(
        "both", JANUARY, [30, 31], 5
    )
    rows += make_rows("one day twice", DECEMBER, [1, 1], 9) + make_rows(
        "one day twice", JANUARY, [1, 2], 9
    )
    rows += make_rows("gap", DECEMBER, [1, 2], 9) + make_rows(
        "gap", FEBRUARY, [1, 2], 9
    )
    rows += make_rows("returns", JANUARY, [1, 2], -1) + make_rows(
        "returns", FEBRUARY, [1, 2], 3
    )
    assert values(like_for_like_growth(silver(spark, *rows), min_days=2)) == [
        ("VLDDST01", JANUARY, 1, 10, 8, 0.25),
        ("VLDDST01", FEBRUARY, 1, 6, -2, None),
    ]


def test_month_end_stock_uses_last_non_null_value_per_series(spark):
    def make_row(day, units, **overrides):
        return line(
            date_reported=JANUARY.replace(day=day), stock_units=units, **overrides
        )

    rows = [
        make_row(5, 50),
        make_row(30, 3),
        make_row(30, 4, price=None),
        make_row(31, None),
    ]
    rows += [make_row(2, -1, ean_code=1), line(date_reported=FEBRUARY, stock_units=7)]
    assert values(month_end_stock(silver(spark, *rows))) == [
        (JANUARY, "VLD", "Arvenq", "VLR", 3, 6, 200, date(2026, 1, 2)),
        (FEBRUARY, "VLD", "Arvenq", "VLR", 1, 7, 700, FEBRUARY),
    ]


def test_distribution_counts_distinct_stores_per_week_ending_sunday(spark):
    monday = date(2026, 2, 2)
    rows = [line(store_code="a", sale_units=units) for units in (3, -5)]
    rows += [line(store_code="b", stock_units=0, sale_units=4), line(store_code=None)]
    rows += [
        line(store_code=code, brand=None, sale_units=units)
        for code, units in [("c", 5), ("d", 0)]
    ]
    rows += [line(store_code="a", date_reported=monday, sale_units=0)]
    assert values(compute_product_distribution(silver(spark, *rows))) == [
        ("VLD", date(2026, 1, 26), "Arvenq", EAN, 1, 1 / 4, 3 / 12),
        ("VLD", monday, "Arvenq", EAN, 1, 1.0, None),
    ]
