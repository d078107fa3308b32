"""Sales aggregations by day, country, distribution hierarchy level, channel and specification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    when,
)

from tallylake.functions.dates import month_start
from tallylake.functions.measures import safe_ratio, total, monetary_value
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import null_safe_join, lookup_join
from tallylake.plans.dimensions import with_date_code
from tallylake.scratch import materialize

HIERARCHY_LEVELS = ("market_code", "distributor_code", "retailer_code", "store_code")
SPECIFICATIONS = ("ram_gb", "refresh_rate_hz", "processor_chipset", "launch_year")


def summarize_brand_daily(silver: DataFrame) -> DataFrame:
    """Aggregate stores, sales, stock and average selling price by day, market, brand and currency."""
    sale_value = total(monetary_value("sale_units"))
    priced_units = total("sale_units", where=col("price").isNotNull())
    return silver.groupBy("date_reported", "market_code", "brand", "currency").agg(
        count_distinct("store_code").alias("store_count"),
        total("sale_units").alias("units_sold"),
        total("stock_units").alias("stock_units"),
        sale_value.alias("sale_value"),
        total(monetary_value("stock_units")).alias("stock_value"),
        safe_ratio(sale_value, priced_units).alias("average_price"),
    )


def summarize_by_country(gold: DataFrame) -> DataFrame:
    """Aggregate sales by country, month and currency, reading only six nested fields from gold."""
    group_cols = (
        "geography.country_name",
        "transaction_date.month_year",
        "currency.currency",
    )
    return gold.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_distinct("customer.store_code").alias("store_count"),
        total("fact_value.units_sold").alias("units_sold"),
        total("fact_value.sale_value").alias("sale_value"),
    )


def hierarchy_rollup(silver: DataFrame) -> DataFrame:
    """Roll up sales over the distribution hierarchy, with each node's share of its parent.

    Depth 0 is the grand total and depth 4 is a store. The depth distinguishes subtotal rows from
    rows with a null code.
    """
    # Pre-aggregate across dates, because the rollup expands each row into five grouping sets.
    product_totals = silver.groupBy(*HIERARCHY_LEVELS, "ean_code").agg(
        count("*").alias("rows"), F.sum("sale_units").alias("units")
    )
    totals = materialize(
        product_totals.rollup(*HIERARCHY_LEVELS).agg(
            (len(HIERARCHY_LEVELS) - bit_count(grouping_id())).alias("depth"),
            total("rows").alias("row_count"),
            count_distinct("ean_code").alias("product_count"),
            total("units").alias("units_sold"),
        )
    )
    path = array(*HIERARCHY_LEVELS)
    parent_totals = totals.filter(col("depth") < len(HIERARCHY_LEVELS)).select(
        F.slice(path, 1, col("depth")).alias("parent"),
        col("units_sold").alias("parent_units"),
    )
    parent_path = when(col("depth") > 0, F.slice(path, 1, col("depth") - 1))
    return lookup_join(
        totals.withColumn("parent", parent_path), parent_totals, ["parent"]
    ).select(
        "depth",
        *HIERARCHY_LEVELS,
        "row_count",
        "product_count",
        "units_sold",
        safe_ratio("units_sold", "parent_units").alias("parent_share"),
    )


def channel_quarter_cube(
    silver: DataFrame, dim_customer: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build a cube of row counts, store counts and units sold over brand, channel and quarter.

    ``totals_mask`` is the grouping ID: a bitmask of the aggregated dimensions (brand = 4,
    channel = 2, quarter = 1). Dimension keys are deduplicated by taking the minimum value.
    """
    quarters = dim_date.groupBy("date_code").agg(
        F.min("quarter_year").alias("quarter_year")
    )
    channels = dim_customer.groupBy("store_code").agg(
        F.min("channel_mode").alias("channel_mode")
    )
    facts = with_date_code(silver).select(
        "brand", "store_code", "date_code", "sale_units"
    )
    store_totals = (
        lookup_join(facts, quarters, ["date_code"])
        .groupBy("brand", "store_code", "quarter_year")
        .agg(count("*").alias("rows"), F.sum("sale_units").alias("units"))
    )
    cube_cols = "brand", "channel_mode", "quarter_year"
    return (
        store_totals.join(channels, "store_code", "left")
        .cube(*cube_cols)
        .agg(
            grouping_id().cast("int").alias("totals_mask"),
            total("rows").alias("row_count"),
            count_distinct("store_code").alias("store_count"),
            total("units").alias("units_sold"),
        )
        .select("totals_mask", *cube_cols, "row_count", "store_count", "units_sold")
    )


def mix_by_specification(silver: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Break down each market's monthly unit sales by RAM, refresh rate, processor and launch year."""
    product_keys = ["brand", "ean_code"]
    market_month_keys = ["market_code", "month_start"]
    specifications = (
        filter_not_null(dim_product, *product_keys)
        .groupBy(product_keys)
        .agg(*[F.min(name).cast("string").alias(name) for name in SPECIFICATIONS])
    )
    monthly_sales = (
        filter_not_null(silver, "market_code", "date_reported")
        .filter(col("sale_units") > 0)
        .groupBy(
            "market_code",
            month_start("date_reported").alias("month_start"),
            *product_keys,
        )
        .agg(F.sum("sale_units").alias("units"))
    )
    sales_mix = (
        null_safe_join(monthly_sales, specifications, product_keys)
        .unpivot(
            [*market_month_keys, "units"],
            list(SPECIFICATIONS),
            "spec_name",
            "spec_value",
        )
        .groupBy(*market_month_keys, "spec_name", "spec_value")
        .agg(F.sum("units").alias("units_sold"))
    )
    total_units = F.sum("units_sold").over(
        Window.partitionBy(*market_month_keys, "spec_name")
    )
    return sales_mix.withColumn("unit_share", col("units_sold") / total_units)
