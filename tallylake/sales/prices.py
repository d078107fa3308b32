"""Price lists, reported price analysis and currency conversion."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, percentile_approx, when

from tallylake.functions.codes import market_of
from tallylake.functions.dates import month_start
from tallylake.functions.measures import total, monetary_value
from tallylake.functions.pricing import local_price, price_tier, stock_band
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import broadcast_if_small, lookup_join
from tallylake.schemas import BUSINESS_KEY

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def build_price_list(catalogue: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Compute each catalogue product's local price, price tier and stock band in every market.

    Returns one row per product and market. The market rates are broadcast if small enough.
    """
    rates = market_rates.select("prefix", "currency", "fx", "factor")
    stock_min, stock_max = stock_band("tier")
    return (
        catalogue.crossJoin(broadcast_if_small(rates))
        .withColumn("local_price", local_price("base_price", "fx", "factor"))
        .select("prefix", "brand", "ean_code", "model", "currency", "local_price")
        .withColumn("tier", price_tier("local_price"))
        .withColumns({"stock_min": stock_min, "stock_max": stock_max})
    )


def find_price_deviations(
    silver: DataFrame,
    catalogue: DataFrame,
    market_rates: DataFrame,
    margin: float = 0.1,
) -> DataFrame:
    """Count rows that deviate from the ``build_price_list`` prices, per distributor and product.

    Rows in the wrong currency are counted separately. The rest count as under or over if their
    price differs from the list price by more than the relative ``margin``.
    """
    group_cols = ["distributor_code", "brand", "ean_code"]
    reported_prices = (
        filter_not_null(silver, *group_cols, "price")
        .groupBy(*group_cols, "currency", "price")
        .agg(count("*").alias("rows"))
        .withColumn("prefix", market_of("distributor_code"))
    )
    matched_prices = lookup_join(
        reported_prices, catalogue, ["brand", "ean_code"], "inner"
    )
    markets = market_rates.withColumnRenamed("currency", "list_currency")
    currency_matches = col("currency").eqNullSafe(col("list_currency"))
    price = when(currency_matches, col("price"))
    tolerance = col("list_price") * lit(Decimal(str(margin)))
    return (
        lookup_join(matched_prices, markets, ["prefix"], "inner")
        .withColumn("list_price", local_price("base_price", "fx", "factor"))
        .groupBy(*group_cols, "list_price")
        .agg(
            total("rows").alias("row_count"),
            total("rows", ~currency_matches).alias("wrong_currency"),
            total("rows", price < col("list_price") - tolerance).alias("rows_under"),
            total("rows", price > col("list_price") + tolerance).alias("rows_over"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )


def price_periods(silver: DataFrame) -> DataFrame:
    """Group reported days into periods of constant price for each store and product.

    Each day uses its minimum price. Gaps in reporting do not end a period.
    """
    series_key = ["store_code", "ean_code", "currency"]
    daily = (
        filter_not_null(silver, *series_key, "date_reported")
        .filter(col("price") > 0)
        .groupBy(*series_key, "date_reported")
        .agg(F.min("price").alias("price"), F.sum("sale_units").alias("units"))
    )
    date_window = Window.partitionBy(series_key).orderBy("date_reported")
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    return (
        daily.withColumn("price_before", lag("price").over(date_window))
        .withColumn(
            "first_date",
            F.max(when(price_changed, col("date_reported"))).over(date_window),
        )
        .groupBy(*series_key, "first_date")
        .agg(
            F.max("date_reported").alias("last_date"),
            F.min("price").alias("price"),
            F.max(when(price_changed, col("price_before"))).alias("previous_price"),
            count("*").cast("int").alias("reported_days"),
            total("units").alias("units_sold"),
        )
    )


def price_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate quantiles of reported prices per brand, currency and month."""
    estimates = percentile_approx("price", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        filter_not_null(silver, "brand", "currency", "date_reported")
        .filter(col("price") > 0)
        .groupBy("brand", "currency", month_start("date_reported").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def euro_values(silver: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Convert each row's sales and stock value to euros, or null if there is no exchange rate."""
    rates = (
        market_rates.filter(col("fx") > 0)
        .groupBy("currency")
        .agg(F.min("fx").alias("fx"))
    )
    euro_rate = rates.filter(col("currency") == "EUR").select("fx").scalar()
    conversion_rates = rates.select(
        "currency", (euro_rate / col("fx")).alias("conversion_rate")
    )
    rate = col("conversion_rate")
    facts = silver.select(
        *BUSINESS_KEY, "currency", "price", "sale_units", "stock_units"
    )
    return lookup_join(facts, conversion_rates, ["currency"]).select(
        *BUSINESS_KEY,
        "currency",
        rate,
        (monetary_value("sale_units") * rate).alias("total_sale_price_eur_value"),
        (monetary_value("stock_units") * rate).alias("total_stock_price_eur_value"),
    )
