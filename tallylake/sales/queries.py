"""Sales and price reports that run on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.queries import gold_refresh
from tallylake.sales import prices, rankings, reach, summaries, trends
from tallylake.scratch import create_scratch_folder
from tallylake.sources.snapshot import Snapshot, read_table, read_tables
from tallylake.sources.tables import publish


def brand_daily_sales(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Publish the daily summary of sales, stock and average price per market and brand."""
    summary = summaries.summarize_brand_daily(
        read_table(spark, snapshot, "silver_rows")
    )
    return publish(summary, create_scratch_folder(spark))


def gold_units_by_country(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Publish gold, then aggregate the stored table's sales by country, month and currency."""
    return summaries.summarize_by_country(gold_refresh(spark, snapshot))


def sales_hierarchy_rollup(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Roll up units sold from store to market level, with each member's share of its parent."""
    return summaries.hierarchy_rollup(read_table(spark, snapshot, "silver_rows"))


def channel_quarter_cube(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Count units and stores for every combination of brand, sales channel and quarter."""
    tables = read_tables(spark, snapshot, "silver_rows", "dim_customer", "dim_date")
    return summaries.channel_quarter_cube(*tables)


def sales_mix_by_specification(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Break down each market's monthly units by memory, refresh rate, processor and launch year."""
    silver, products = read_tables(spark, snapshot, "silver_rows", "dim_product")
    return summaries.mix_by_specification(silver, products)


def brand_share_weekly(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compute each brand's weekly market share and rank."""
    return rankings.weekly_brand_share(read_table(spark, snapshot, "silver_rows"))


def top_products_per_distributor(
    spark: SparkSession, snapshot: Snapshot, count: int = 10
) -> DataFrame:
    """Return the best-selling products per distributor and month."""
    return rankings.top_products(read_table(spark, snapshot, "silver_rows"), count)


def product_abc_classes(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Classify each market's products as A, B or C by cumulative share of sales value."""
    return rankings.abc_classes(read_table(spark, snapshot, "silver_rows"))


def store_running_sales(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compute daily sales per store and brand, with trailing and month-to-date totals."""
    return trends.running_sales(read_table(spark, snapshot, "silver_rows"))


def like_for_like_growth(
    spark: SparkSession, snapshot: Snapshot, min_days: int = 20
) -> DataFrame:
    """Compute month-over-month growth per distributor for stores active in both months."""
    return trends.like_for_like_growth(
        read_table(spark, snapshot, "silver_rows"), min_days
    )


def approx_selling_stores(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Publish daily sketches and use them to estimate selling store counts per brand and period."""
    sketches = reach.daily_store_sketches(read_table(spark, snapshot, "silver_rows"))
    return reach.estimate_selling_stores(
        publish(sketches, create_scratch_folder(spark))
    )


def local_price_list(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return every catalogue product's price in each market's local currency."""
    return prices.build_price_list(
        *read_tables(spark, snapshot, "catalogue", "market_rates")
    )


def price_list_deviations(
    spark: SparkSession, snapshot: Snapshot, margin: float = 0.1
) -> DataFrame:
    """Compare reported prices and currencies with the local price list."""
    tables = read_tables(spark, snapshot, "silver_rows", "catalogue", "market_rates")
    return prices.find_price_deviations(*tables, margin)


def price_periods(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return constant-price periods per store and product, to show promotions and markdowns."""
    return prices.price_periods(read_table(spark, snapshot, "silver_rows"))


def approx_price_quantiles(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compute approximate quantiles of reported prices per brand, currency and month."""
    return prices.price_quantiles(read_table(spark, snapshot, "silver_rows"))


def euro_sales_values(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Compute the conversion rate and euro values that gold does not populate."""
    return prices.euro_values(
        *read_tables(spark, snapshot, "silver_rows", "market_rates")
    )
