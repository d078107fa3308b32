"""Query entry points that run the models against a snapshot."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallylake.models import assortment, channels, demand, stores
from tallylake.sources.snapshot import Snapshot, read_table, read_tables

LAST_KNOWN_DAY = dt.date(2026, 1, 25)


def similar_stores(
    spark: SparkSession, snapshot: Snapshot, count: int = 5
) -> DataFrame:
    """Find each store's most similar stores by product sales."""
    return stores.find_similar_stores(read_table(spark, snapshot, "silver_rows"), count)


def store_segments(
    spark: SparkSession, snapshot: Snapshot, segments: int = 5
) -> DataFrame:
    """Segment stores by the mix of brands they sell."""
    silver, catalogue = read_tables(spark, snapshot, "silver_rows", "catalogue")
    return stores.segment_stores(silver, catalogue, segments)


def store_channel_prediction(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Predict each store's sales channel, to fill gaps in the customer dimension."""
    return channels.predict_channels(
        *read_tables(spark, snapshot, "silver_rows", "dim_customer")
    )


def frequent_product_ranges(
    spark: SparkSession,
    snapshot: Snapshot,
    min_stores: int = 3,
    min_support: float = 0.01,
) -> DataFrame:
    """Find sets of two to four products that stores commonly stock together."""
    silver = read_table(spark, snapshot, "silver_rows")
    return assortment.find_frequent_itemsets(silver, min_stores, min_support)


def store_product_demand_factors(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Fit store and product demand factors to show where a product underperforms."""
    return assortment.fit_demand_factors(read_table(spark, snapshot, "silver_rows"))


def store_range_recommendations(
    spark: SparkSession, snapshot: Snapshot, count: int = 5
) -> DataFrame:
    """Recommend products that each store does not stock but is likely to sell."""
    silver, catalogue = read_tables(spark, snapshot, "silver_rows", "catalogue")
    return assortment.recommend_products(silver, catalogue, count)


def store_range_backtest(
    spark: SparkSession, snapshot: Snapshot, count: int = 5
) -> DataFrame:
    """Compare the held-out hit rate of the recommendations with a best-seller baseline."""
    silver, catalogue = read_tables(spark, snapshot, "silver_rows", "catalogue")
    return assortment.backtest_recommendations(silver, catalogue, count)


def demand_forecast(
    spark: SparkSession, snapshot: Snapshot, cutoff: dt.date = LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast daily sales per store and product for the week after ``cutoff``."""
    return demand.forecast_week(read_table(spark, snapshot, "silver_rows"), cutoff)


def stockout_risk(
    spark: SparkSession, snapshot: Snapshot, scoring_day: dt.date = LAST_KNOWN_DAY
) -> DataFrame:
    """Estimate the probability of a stock-out within three days, per store and product."""
    return demand.stockout_risk(read_table(spark, snapshot, "silver_rows"), scoring_day)


def price_elasticity(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Estimate each product's price elasticity from within-store price changes."""
    return demand.price_elasticity(read_table(spark, snapshot, "silver_rows"))
