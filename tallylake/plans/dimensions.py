"""The four dimensions of the star schema and their join keys to silver."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.errors import JobError
from tallylake.functions.dates import date_code, date_key
from tallylake.operators.conform import (
    conform_to_schema,
    union_by_name,
    filter_not_null,
)
from tallylake.operators.joins import DEFAULT_SALT_BUCKETS, Dimension, lookup_join
from tallylake.schemas import DIMENSION_SCHEMAS
from tallylake.scratch import materialize
from tallylake.sources.snapshot import Snapshot, read_tables
from tallylake.sources.tables import Counts
from tallylake.sources.warehouse import PARQUET, Warehouse


def star_dimensions(
    market: DataFrame, calendar: DataFrame, product: DataFrame, customer: DataFrame
) -> list[Dimension]:
    """Return the dimensions with their join keys. Apply ``with_date_code`` to silver before joining."""
    market = market.withColumn("market_code", col("market_code3"))
    return [
        Dimension("dim_market", market, ("market_code",)),
        Dimension("dim_date", calendar, ("date_code",)),
        Dimension("dim_product", product, ("brand", "ean_code")),
        Dimension("dim_customer", customer, ("store_code",)),
    ]


def read_dimensions(
    spark: SparkSession, tables: Mapping[str, str], warehouse: Warehouse = PARQUET
) -> list[Dimension]:
    """Read the tables configured for dim_market, dim_date, dim_product and dim_customer.

    Fails if a table is unreadable or is missing a required column.
    """
    dimension_dfs = []
    for name, schema in DIMENSION_SCHEMAS.items():
        df = warehouse.read(spark, tables[name])
        if missing_columns := set(schema.names) - {
            column.lower() for column in df.columns
        }:
            raise JobError(
                f"{tables[name]} lacks the {name} columns {sorted(missing_columns)}"
            )
        df = conform_to_schema(df, schema)
        # Views and remote tables have no size statistics. Materialize them so they can be broadcast.
        dimension_dfs.append(df if warehouse is PARQUET else materialize(df))
    return star_dimensions(*dimension_dfs)


def snapshot_dimensions(spark: SparkSession, snapshot: Snapshot) -> list[Dimension]:
    """Read the dimensions from a snapshot."""
    return star_dimensions(*read_tables(spark, snapshot, *DIMENSION_SCHEMAS))


def with_date_code(facts: DataFrame) -> DataFrame:
    """Add date_code, the date dimension's join key, derived from the report date."""
    return facts.withColumn("date_code", date_code("date_reported"))


def count_duplicate_keys(dimensions: Sequence[Dimension]) -> Counts:
    """Count the duplicate keys in each dimension, which cause join fan-out."""
    keys = [
        filter_not_null(dim.rows, *dim.key).select(
            lit(dim.name).alias("dimension"), *dim.key
        )
        for dim in dimensions
    ]
    keys = union_by_name(*keys)
    duplicate_counts = (
        keys.groupBy(keys.columns)
        .count()
        .filter("count > 1")
        .groupBy("dimension")
        .count()
    )
    return {dim.name: 0 for dim in dimensions} | dict(duplicate_counts.collect())


def with_calendar(
    facts: DataFrame, calendar: DataFrame, salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Add date_key and the calendar attributes, avoiding join skew.

    Nearly all facts in a nightly load share one date, so a plain shuffle would send them to one
    task. The calendar is broadcast if it fits; otherwise the join is salted over ``salt_buckets``.
    """
    date_lookup = calendar.withColumn("date_key", col("date_code").cast("string")).drop(
        "date_code"
    )
    facts = facts.withColumn("date_key", date_key("date_reported"))
    return lookup_join(facts, date_lookup, ["date_key"], spread=salt_buckets)
