"""Approximate selling store counts per brand, from daily sketches mergeable over any period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tallylake.functions.dates import month_start, week_start
from tallylake.operators.conform import filter_not_null

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13


def daily_store_sketches(silver: DataFrame) -> DataFrame:
    """Count rows with sales and build a HyperLogLog store sketch per day, market and brand."""
    group_cols = "date_reported", "market_code", "brand"
    # Hash the store code first, because the sketch ignores empty strings.
    store_sketch = hll_sketch_agg(xxhash64("store_code"), _HLL_LG_CONFIG_K)
    return (
        filter_not_null(silver, *group_cols, "store_code")
        .filter(col("sale_units") > 0)
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), store_sketch.alias("stores"))
    )


def estimate_selling_stores(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores per day, week and month using only ``daily_store_sketches``."""
    day = col("date_reported")
    periods = {"day": day, "week": week_start(day), "month": month_start(day)}
    return (
        sketches.withColumns(periods)
        .unpivot(sketches.columns, list(periods), "grain", "period_start")
        .groupBy("grain", "period_start", "market_code", "brand")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("stores")).alias("store_estimate"),
        )
    )
