"""Daily stock time series per store and product.

Every report here builds on ``aggregate_daily_stock_and_sales``. Aggregating first limits each
window partition to one row per calendar day, regardless of the number of input rows.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    unix_date,
    when,
)

from tallylake.functions.measures import safe_ratio, total
from tallylake.operators.conform import filter_not_null
from tallylake.operators.grouping import reduce_in_bounded_partitions

SERIES_KEYS = ["store_code", "ean_code"]


def aggregate_daily_stock_and_sales(
    silver: DataFrame, required: tuple[str, ...] = ("stock_units", "sale_units")
) -> DataFrame:
    """Sum stock and sales per series and day, skipping rows with a null key or required column."""

    def sum_by_day(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*SERIES_KEYS, col("date_reported").alias("day"))
        return grouped.agg(
            F.sum("stock_units").alias("stock"), F.sum("sale_units").alias("sales")
        )

    valid_df = filter_not_null(silver, *SERIES_KEYS, "date_reported", *required)
    return reduce_in_bounded_partitions(valid_df, SERIES_KEYS, sum_by_day)


def days_of_cover(silver: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Compute days of cover per series: latest closing stock divided by average daily sales.

    Uses the trailing ``days`` up to ``as_of``. Stock with no sales is flagged as dead stock.
    """
    in_period = col("date_reported").between(as_of - dt.timedelta(days=days - 1), as_of)
    return (
        aggregate_daily_stock_and_sales(silver.filter(in_period))
        .groupBy(SERIES_KEYS)
        .agg(
            F.max("day").alias("stock_date"),
            max_by(col("stock") - col("sales"), "day").alias("units_left"),
            avg("sales").alias("daily_sales"),
        )
        .withColumn("cover_days", safe_ratio("units_left", "daily_sales"))
        .withColumn("dead_stock", (col("units_left") > 0) & isnull("cover_days"))
    )


def stockout_spells(silver: DataFrame) -> DataFrame:
    """Find each run of consecutive days reported out of stock and estimate its lost sales.

    Lost sales are the stockout duration times the series' average sales on in-stock days.
    """
    in_stock = col("stock") > 0
    desc_window = Window.partitionBy(SERIES_KEYS).orderBy(desc("day"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_df = aggregate_daily_stock_and_sales(silver).withColumns(
        {
            "next_stocked": F.min(when(in_stock, col("day"))).over(desc_window),
            "usual_sales": avg(when(in_stock, col("sales"))).over(full_window),
        }
    )
    # Gaps and islands: in descending order, date + row number is constant over consecutive days.
    spell_id = unix_date("day") + row_number().over(desc_window)
    return (
        daily_df.filter(~in_stock)
        .withColumn("spell", spell_id)
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("spell_days"),
            F.min("next_stocked").alias("restocked_on"),
            (count("*") * F.min("usual_sales")).alias("lost_units"),
        )
        .drop("spell")
    )


def compute_implied_receipts(silver: DataFrame) -> DataFrame:
    """Infer receipts and losses per series from daily stock changes not explained by sales."""
    window = Window.partitionBy(SERIES_KEYS).orderBy("day")
    prev_closing_stock = lag(col("stock") - col("sales")).over(window)
    is_consecutive = datediff("day", lag("day").over(window)) == 1
    daily_df = aggregate_daily_stock_and_sales(silver).withColumn(
        "movement", when(is_consecutive, col("stock") - prev_closing_stock)
    )
    is_receipt = col("movement") > 0
    return (
        filter_not_null(daily_df, "movement")
        .groupBy(SERIES_KEYS)
        .agg(
            count("*").alias("day_pairs"),
            count_if(is_receipt).alias("receipts"),
            total("movement", is_receipt).alias("received_units"),
            total(-col("movement"), ~is_receipt).alias("lost_units"),
            F.max(when(is_receipt, col("day"))).alias("last_receipt"),
        )
    )


def fill_gaps(silver: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return daily stock, forward-filling gaps between reports with the last closing stock.

    ``age_days`` is 0 on a reported day, and otherwise the number of days since the last report.
    """
    next_report_date = lead("day").over(Window.partitionBy(SERIES_KEYS).orderBy("day"))
    gap_days = coalesce(datediff(next_report_date, "day") - 1, lit(0))
    closing_stock = greatest(col("stock") - col("sales"), lit(0))
    return (
        aggregate_daily_stock_and_sales(silver)
        .withColumn("filled_days", least(gap_days, lit(max_age_days)))
        .withColumn("age_days", explode(sequence(lit(0), "filled_days")))
        .select(
            *SERIES_KEYS,
            date_add("day", "age_days").alias("stock_date"),
            when(col("age_days") == 0, col("stock"))
            .otherwise(closing_stock)
            .alias("stock_units"),
            "age_days",
        )
    )
