"""Stock report queries that run against a snapshot."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.snapshot import Snapshot, read_table
from tallylake.stock import levels, series


def days_of_cover(
    spark: SparkSession,
    snapshot: Snapshot,
    as_of: dt.date = dt.date(2026, 2, 1),
    days: int = 28,
) -> DataFrame:
    """Estimate how many days each store's stock of a product will last."""
    return series.days_of_cover(read_table(spark, snapshot, "silver_rows"), as_of, days)


def stockout_spells(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Find out-of-stock periods per store and product, and estimate the lost sales."""
    return series.stockout_spells(read_table(spark, snapshot, "silver_rows"))


def implied_stock_receipts(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Infer stock receipts and shrinkage at stores from consecutive reports."""
    return series.compute_implied_receipts(read_table(spark, snapshot, "silver_rows"))


def daily_stock_fill(
    spark: SparkSession, snapshot: Snapshot, max_age_days: int = 7
) -> DataFrame:
    """Fill short gaps in daily stock so that totals do not dip when a file is missing."""
    return series.fill_gaps(read_table(spark, snapshot, "silver_rows"), max_age_days)


def month_end_stock(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compute the value of each month's last reported stock by market and brand."""
    return levels.month_end_stock(read_table(spark, snapshot, "silver_rows"))


def stock_band_check(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Check reported stock against the expected band for the price tier and distributor scale."""
    return levels.check_stock_bands(read_table(spark, snapshot, "silver_rows"))


def retailer_sell_through(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compare each retailer's weekly sell-through per brand with that of its distributor."""
    return levels.sell_through(read_table(spark, snapshot, "silver_rows"))


def product_distribution(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compute the share of a market's stores that stock each product."""
    return levels.compute_product_distribution(
        read_table(spark, snapshot, "silver_rows")
    )
