"""Live sales totals and stock positions from a stream of bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.measures import total, monetary_value
from tallylake.operators.conform import filter_not_null
from tallylake.plans.lake import silver_table
from tallylake.plans.silver import merge_into_silver
from tallylake.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP_NTZ, make_schema
from tallylake.sources.tables import Table
from tallylake.stock.series import SERIES_KEYS
from tallylake.streaming.runner import ChangeLog, StreamRun

_BRAND_TOTALS_SCHEMA = make_schema(
    date_reported=DATE,
    market_code=STRING,
    brand=STRING,
    currency=STRING,
    row_count=LONG,
    units_sold=LONG,
    sale_value=LONG,
)
_STOCK_POSITIONS_SCHEMA = make_schema(
    store_code=STRING,
    ean_code=LONG,
    date_reported=DATE,
    load_timestamp=TIMESTAMP_NTZ,
    units_left=LONG,
    sold_out=BOOLEAN,
)


def brand_totals(spark: SparkSession, root: str) -> Table:
    """Return the table that ``start_brand_totals_stream`` maintains under ``root``."""
    return Table(spark, f"{root}/totals", _BRAND_TOTALS_SCHEMA, ("date_reported",))


def start_brand_totals_stream(
    bronze: Table, root: str, run: StreamRun
) -> StreamingQuery:
    """Maintain daily totals per market, brand and currency, with corrections replacing old values.

    Corrections can arrive arbitrarily late, so the current row for a key can never be evicted.
    These rows are stored in a date-partitioned table instead of streaming state, and each
    micro-batch re-aggregates only the affected dates.
    """
    state_table = silver_table(bronze.spark, f"{root}/counting_rows")
    totals_table = brand_totals(bronze.spark, root)

    def update_totals(batch_df: DataFrame, _: int) -> None:
        affected_dates = merge_into_silver(batch_df, state_table).dates
        grouped = state_table.read(affected_dates).groupBy(
            "date_reported", "market_code", "brand", "currency"
        )
        totals_table.overwrite_partitions(
            grouped.agg(
                count("*").alias("row_count"),
                total("sale_units").alias("units_sold"),
                total(monetary_value("sale_units")).alias("sale_value"),
            )
        )

    return run.start(run.read(bronze), update_totals)


def get_stock_positions_log(spark: SparkSession, path: str) -> ChangeLog:
    """Return the change log that ``start_stock_positions_stream`` writes to ``path``."""
    return ChangeLog(spark, path, _STOCK_POSITIONS_SCHEMA, SERIES_KEYS)


def start_stock_positions_stream(
    bronze: Table, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the closing stock per store and product as of its latest reported date.

    A late correction to an earlier date never overwrites a later date. Rows dated after their
    load date are ignored, since a mistyped year would otherwise block further updates.
    """
    order_cols = (
        "date_reported",
        "load_timestamp",
        "file_name",
        "stock_units",
        "sale_units",
    )
    positions_df = (
        filter_not_null(run.read(bronze), *SERIES_KEYS, "stock_units", "sale_units")
        .filter(col("date_reported") <= col("load_timestamp").cast("date"))
        .groupBy(SERIES_KEYS)
        .agg(F.max(struct(*order_cols)).alias("newest"))
        .select(*SERIES_KEYS, "newest.*")
        .withColumn("units_left", col("stock_units").cast("long") - col("sale_units"))
        .withColumn("sold_out", col("units_left") <= 0)
    )
    return run.start(
        positions_df, get_stock_positions_log(bronze.spark, path).write, "update"
    )
