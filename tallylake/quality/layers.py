"""Reconciliation of row counts and units across the bronze, silver and gold layers."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, first, lit

from tallylake.functions.measures import total
from tallylake.operators.conform import filter_not_null
from tallylake.operators.dedup import keep_latest
from tallylake.operators.joins import Dimension, star_join
from tallylake.plans.dimensions import with_date_code
from tallylake.plans.silver import with_market_code
from tallylake.schemas import BRAND_KEY, BUSINESS_KEY, PRECEDENCE


def reconcile_layers(bronze: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Count rows and units per date in bronze and in the silver and gold derived from it.

    Gold is not built. Instead, each silver row is weighted by its join fan-out, the product of
    its match counts across dimensions.
    """
    silver = keep_latest(
        bronze.select(*BUSINESS_KEY, *PRECEDENCE),
        BUSINESS_KEY,
        PRECEDENCE,
        bronze_count=count("*"),
        bronze_units=F.sum("sale_units"),
    )
    match_counts = [
        replace(dim, rows=dim.rows.groupBy(*dim.key).agg(count("*").alias(dim.name)))
        for dim in dimensions
    ]
    fan_out = math.prod(coalesce(dim.name, lit(1)) for dim in dimensions)
    return (
        star_join(with_date_code(with_market_code(silver)), match_counts)
        .groupBy("date_reported")
        .agg(
            total("bronze_count").alias("bronze_count"),
            count("*").alias("silver_count"),
            total(fan_out).alias("gold_count"),
            total("bronze_units").alias("bronze_units"),
            total("sale_units").alias("silver_units"),
            total(fan_out * col("sale_units")).alias("gold_units"),
        )
    )


def shared_barcode_losses(bronze: DataFrame) -> DataFrame:
    """Sum the rows, sales and stock lost in deduplication because silver's key excludes brand."""
    records = filter_not_null(bronze, "ean_code").select(*BUSINESS_KEY, *PRECEDENCE)
    # Deduplicating per brand first keeps each window small, however often a key was reported.
    precedence_window = Window.partitionBy(*BUSINESS_KEY).orderBy(
        *map(desc, PRECEDENCE)
    )
    latest_per_brand = keep_latest(records, BRAND_KEY, PRECEDENCE).withColumns(
        {
            "kept_brand": first("brand").over(precedence_window),
            "lost_brand": col("brand"),
        }
    )
    return (
        latest_per_brand.filter(~col("lost_brand").eqNullSafe(col("kept_brand")))
        .groupBy("ean_code", "kept_brand", "lost_brand")
        .agg(
            count("*").alias("lost_rows"),
            total("sale_units").alias("lost_units"),
            total("stock_units").alias("lost_stock"),
        )
    )
