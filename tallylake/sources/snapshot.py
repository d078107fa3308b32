"""Readers for snapshots: Parquet copies of an environment's tables and file store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallylake import schemas
from tallylake.schemas import (
    BINARY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from tallylake.settings import BrandSheets

# Either a folder containing each table as ``<name>.parquet``, or a mapping of table name to path.
Snapshot = str | Mapping[str, str]

TABLE_SCHEMAS = {
    "landing_files": make_schema(
        file_path=STRING, content=BINARY, uploaded_at=TIMESTAMP_NTZ
    ),
    "csv_files": make_schema(
        file_path=STRING, content=STRING, uploaded_at=TIMESTAMP_NTZ
    ),
    "bucket_objects": schemas.TAGGED_LISTING_SCHEMA,
    "bronze_rows": schemas.BRONZE_SCHEMA,
    "silver_rows": schemas.SILVER_SCHEMA,
    **schemas.DIMENSION_SCHEMAS,
    "catalogue": make_schema(brand=STRING, model=STRING, base_price=INT, ean_code=LONG),
    "market_rates": make_schema(
        country=STRING,
        prefix=STRING,
        currency=STRING,
        fx=DOUBLE,
        factor=DOUBLE,
        folder=STRING,
    ),
    "sheet_folders": make_schema(sheet=STRING, folder=STRING, load_order=INT),
}


def table_path(snapshot: Snapshot, name: str) -> str:
    """Return the path of a snapshot table."""
    if isinstance(snapshot, Mapping):
        return snapshot[name]
    return f"{str(snapshot).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, snapshot: Snapshot, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(snapshot, name))
    # Spark puts partition columns last regardless of the schema, so restore the declared order.
    return df if df.columns == schema.names else df.select(schema.names)


def read_tables(
    spark: SparkSession, snapshot: Snapshot, *names: str
) -> list[DataFrame]:
    """Read the named snapshot tables in the given order."""
    return [read_table(spark, snapshot, name) for name in names]


def read_brand_sheets(spark: SparkSession, snapshot: Snapshot) -> BrandSheets:
    """Read the brand sheet settings from a snapshot."""
    return BrandSheets.from_table(read_table(spark, snapshot, "sheet_folders"))


def dimension_paths(snapshot: Snapshot) -> dict[str, str]:
    """Return the paths of the snapshot's four dimension tables, keyed by table name."""
    return {name: table_path(snapshot, name) for name in schemas.DIMENSION_SCHEMAS}
