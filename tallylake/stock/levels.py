"""Stock metrics across stores: valuation, band checks, sell-through and product distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from tallylake.functions.dates import month_start, week_start
from tallylake.functions.measures import safe_ratio, total, monetary_value
from tallylake.functions.pricing import distributor_scale, price_tier, stock_band
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import null_safe_join, lookup_join
from tallylake.scratch import materialize
from tallylake.stock.series import SERIES_KEYS


def month_end_stock(silver_df: DataFrame) -> DataFrame:
    """Aggregate stock by month, market, brand and currency from each series' last report that month.

    Daily stock figures are snapshots, so summing them over a month would count units many times.
    """
    group_keys = ["market_code", "brand", "currency"]
    daily_df = (
        filter_not_null(silver_df, *SERIES_KEYS, "date_reported", "stock_units")
        .groupBy(*SERIES_KEYS, "date_reported", *group_keys)
        .agg(
            count("*").alias("rows"),
            F.sum("stock_units").alias("units"),
            F.sum(monetary_value("stock_units")).alias("value"),
        )
        .withColumn("month_start", month_start("date_reported"))
    )
    recency_window = Window.partitionBy(*SERIES_KEYS, "month_start").orderBy(
        desc("date_reported")
    )
    return (
        daily_df.withColumn("recency", rank().over(recency_window))
        .filter(col("recency") == 1)
        .groupBy("month_start", *group_keys)
        .agg(
            total("rows").alias("row_count"),
            total("units").alias("stock_units"),
            total("value").alias("stock_value"),
            F.min("date_reported").alias("oldest_date"),
        )
    )


def check_stock_bands(silver_df: DataFrame) -> DataFrame:
    """Count rows below, within and above the expected stock band per distributor and price tier."""
    scale = distributor_scale("distributor_code")
    stock = col("stock_units")
    lower_bound, upper_bound = (
        (bound * scale).cast("int") for bound in stock_band("tier")
    )
    is_below = stock < col("stock_low")
    is_above = stock > col("stock_high")
    return (
        filter_not_null(silver_df, "price", "stock_units")
        .groupBy("distributor_code", price_tier("price").alias("tier"), stock)
        .agg(count("*").alias("rows"))
        .filter(scale.isNotNull())
        .withColumns({"stock_low": lower_bound, "stock_high": upper_bound})
        .groupBy("distributor_code", "tier", "stock_low", "stock_high")
        .agg(
            total("rows", is_below).alias("rows_below"),
            total("rows", ~is_below & ~is_above).alias("rows_within"),
            total("rows", is_above).alias("rows_above"),
        )
    )


def sell_through(silver_df: DataFrame) -> DataFrame:
    """Compute weekly sell-through (sales / stock) per brand at retailer and distributor level."""
    distributor_keys = ["week_start", "distributor_code", "brand"]
    retailers_df = (
        filter_not_null(silver_df, "date_reported", "stock_units", "sale_units")
        .withColumn("week_start", week_start("date_reported"))
        .groupBy("week_start", "distributor_code", "retailer_code", "brand")
        .agg(
            F.sum("sale_units").alias("units_sold"),
            F.sum("stock_units").alias("units_offered"),
        )
        .withColumn("sell_through", safe_ratio("units_sold", "units_offered"))
    )
    distributors_df = retailers_df.groupBy(distributor_keys).agg(
        safe_ratio(F.sum("units_sold"), F.sum("units_offered")).alias(
            "distributor_sell_through"
        )
    )
    return null_safe_join(retailers_df, distributors_df, distributor_keys)


def compute_product_distribution(silver_df: DataFrame) -> DataFrame:
    """Compute the weekly numeric and sales-weighted share of a market's stores stocking a product.

    Store weights are aggregated and joined back, so no task needs all the products of one store.
    """
    market_week_keys = ["market_code", "week_start"]
    product_keys = ["brand", "ean_code"]
    store_keys = [*market_week_keys, "store_code"]
    store_products_df = materialize(
        filter_not_null(silver_df, "market_code", "store_code", "date_reported")
        .withColumn("week_start", week_start("date_reported"))
        .groupBy(*store_keys, *product_keys)
        .agg(
            total("sale_units", col("sale_units") > 0).alias("sold"),
            F.max(col("stock_units") > 0).alias("stocked"),
        )
    )
    store_weights_df = store_products_df.groupBy(store_keys).agg(
        F.sum("sold").alias("store_weight")
    )
    market_totals_df = store_weights_df.groupBy(market_week_keys).agg(
        count("*").alias("active_stores"), F.sum("store_weight").alias("market_weight")
    )
    in_stock_df = (
        null_safe_join(
            filter_not_null(store_products_df, *product_keys).filter("stocked"),
            store_weights_df,
            store_keys,
        )
        .groupBy(*market_week_keys, *product_keys)
        .agg(count("*").alias("store_count"), F.sum("store_weight").alias("weight"))
    )
    return lookup_join(in_stock_df, market_totals_df, market_week_keys).select(
        *market_week_keys,
        *product_keys,
        "store_count",
        safe_ratio("store_count", "active_stores").alias("numeric_share"),
        safe_ratio("weight", "market_weight").alias("weighted_share"),
    )
