"""Sales trends. Rows are pre-aggregated by day or month to bound the size of window partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    lit,
    month,
    unix_date,
    year,
)

from tallylake.functions.dates import month_start
from tallylake.functions.measures import safe_ratio, total
from tallylake.operators.conform import filter_not_null


def running_sales(silver: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, rolling 28-day and month-to-date units per store and brand."""
    series_keys = ["store_code", "brand"]
    daily_sales = (
        filter_not_null(silver, *series_keys, "date_reported")
        .groupBy(*series_keys, "date_reported")
        .agg(total("sale_units").alias("units_sold"))
    )
    base_window = Window.partitionBy(series_keys).orderBy("day")
    window_7d = base_window.rangeBetween(-6, 0)
    window_28d = base_window.rangeBetween(-27, 0)
    window_mtd = Window.partitionBy(*series_keys, month_start("date_reported")).orderBy(
        "day"
    )
    return daily_sales.withColumn("day", unix_date("date_reported")).select(
        *daily_sales.columns,
        F.sum("units_sold").over(window_7d).alias("units_7d"),
        F.sum("units_sold").over(window_28d).alias("units_28d"),
        F.sum("units_sold").over(window_mtd).alias("units_month_to_date"),
        count("*").over(window_28d).cast("int").alias("days_reported_28d"),
    )


def like_for_like_growth(silver: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute month-on-month growth per distributor, excluding store openings and closures.

    Only stores that reported on at least ``min_days`` days in each of the two months are included.
    """
    store_keys = ["distributor_code", "store_code"]
    # Use a day-of-month bitmask to count distinct dates without a second aggregation.
    day_bit = call_function("shiftleft", lit(1), dayofmonth("date_reported") - 1)
    eligible_months = (
        filter_not_null(silver, *store_keys, "date_reported", "sale_units")
        .groupBy(*store_keys, month_start("date_reported").alias("month_start"))
        .agg(
            F.sum("sale_units").alias("units"), bit_count(bit_or(day_bit)).alias("days")
        )
        .filter(col("days") >= min_days)
    )
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy(store_keys).orderBy(month_index).rangeBetween(-1, -1)
    )
    with_prev_units = eligible_months.withColumn(
        "units_before", F.max("units").over(prev_month_window)
    )
    totals = (
        filter_not_null(with_prev_units, "units_before")
        .groupBy("distributor_code", "month_start")
        .agg(
            count("*").alias("store_count"),
            F.sum("units").alias("units_sold"),
            F.sum("units_before").alias("previous_units"),
        )
    )
    units_delta = col("units_sold") - col("previous_units")
    return totals.withColumn("growth", safe_ratio(units_delta, "previous_units"))
