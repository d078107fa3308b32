"""Brand and product sales rankings.

Rows are aggregated by brand or product before any window function is applied, so window size
scales with the number of products rather than the number of stores or days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, struct, unix_date, when

from tallylake.functions.dates import month_start, week_start
from tallylake.functions.measures import safe_ratio, monetary_value
from tallylake.operators.conform import filter_not_null
from tallylake.operators.ranking import running_totals, top_per_group


def weekly_brand_share(silver: DataFrame) -> DataFrame:
    """Compute each brand's weekly market share and rank by units, plus its prior-week share."""
    weekly = (
        filter_not_null(silver, "market_code", "brand", "date_reported", "sale_units")
        .groupBy(
            "market_code", week_start("date_reported").alias("week_start"), "brand"
        )
        .agg(F.sum("sale_units").alias("units_sold"))
    )
    week_window = Window.partitionBy("market_code", "week_start")
    shares = weekly.withColumns(
        {
            "unit_share": safe_ratio(
                "units_sold", F.sum("units_sold").over(week_window)
            ),
            "brand_rank": rank().over(week_window.orderBy(desc("units_sold"))),
        }
    )
    previous_week_window = (
        Window.partitionBy("market_code", "brand")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_share = (
        F.max("unit_share").over(previous_week_window).alias("previous_share")
    )
    return shares.select(*weekly.columns, "unit_share", previous_share, "brand_rank")


def top_products(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top sellers per distributor and month, each with its most frequent model name."""
    group_cols = ["distributor_code", "month_start"]
    product_key = ["brand", "ean_code"]
    model_variants = (
        filter_not_null(
            silver, "distributor_code", *product_key, "date_reported", "sale_units"
        )
        .withColumn("month_start", month_start("date_reported"))
        .groupBy(*group_cols, *product_key, "model")
        .agg(F.count("*").alias("rows"), F.sum("sale_units").alias("units"))
    )
    most_frequent = F.min(when(col("model").isNotNull(), struct(-col("rows"), "model")))
    products = (
        model_variants.groupBy(*group_cols, *product_key)
        .agg(most_frequent["model"].alias("model"), F.sum("units").alias("units_sold"))
        .filter(col("units_sold") > 0)
    )
    ranked = top_per_group(
        products, group_cols, [desc("units_sold"), *product_key], count, "sales_rank"
    )
    return ranked.select(*group_cols, "sales_rank", *product_key, "model", "units_sold")


def abc_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per market by the total sales value share of higher-ranked products."""
    market_key = ["market_code", "currency"]
    product_key = ["brand", "ean_code"]
    products = (
        filter_not_null(silver, *market_key, *product_key, "price", "sale_units")
        .groupBy(*market_key, *product_key)
        .agg(F.sum(monetary_value("sale_units")).alias("sale_value"))
        .filter(col("sale_value") > 0)
    )
    # Use integer arithmetic so that a product exactly on a class boundary is classified correctly.
    running_total = col("running")
    market_total = col("overall")
    scaled_prior_total = (running_total - col("sale_value")) * 100
    abc_class = when(scaled_prior_total < market_total * a_percent, "A").when(
        scaled_prior_total < market_total * b_percent, "B"
    )
    return running_totals(products, market_key, "sale_value", product_key).select(
        *products.columns,
        (running_total.cast("double") / market_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )
