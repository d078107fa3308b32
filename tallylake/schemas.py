"""Schemas and keys for the source reports and the tables derived from them."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
# Timestamps are UTC and stored without a zone, so results don't depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas."""
    return StructType([field for schema in schemas for field in schema])


# The header row of every brand sheet and CSV file.
REPORT_HEADER = (
    "Brand",
    "Model",
    "Price",
    "Distributor_code",
    "Retailer_code",
    "Store_code",
    "EAN_code",
    "Currency",
    "Stock_units",
    "Sale_units",
)
REPORT_COLUMNS = tuple(name.lower() for name in REPORT_HEADER)
RAW_REPORT_SCHEMA = make_schema(**dict.fromkeys(REPORT_COLUMNS, STRING))

# Silver holds one row per business key. The key excludes brand, so brands that share a barcode
# are deduplicated to a single row; BRAND_KEY keeps one row per brand.
BUSINESS_KEY = (
    "distributor_code",
    "retailer_code",
    "store_code",
    "ean_code",
    "date_reported",
)
BRAND_KEY = ("brand", *BUSINESS_KEY)

# Identifies a load: the rows appended from one brand folder in one run.
LOAD_KEY = ("brand_folder", "load_timestamp")

# The non-key columns of a report line.
VALUE_COLUMNS = ("brand", "model", "currency", "price", "stock_units", "sale_units")

# Deduplication keeps the row with the highest values in this order for each key. The value columns
# are only tie-breakers, which make the result deterministic regardless of read order.
PRECEDENCE = ("load_timestamp", "file_name", *VALUE_COLUMNS)

LOADED_LINE_SCHEMA = make_schema(
    brand=STRING,
    model=STRING,
    distributor_code=STRING,
    retailer_code=STRING,
    store_code=STRING,
    ean_code=LONG,
    currency=STRING,
    price=INT,
    stock_units=INT,
    sale_units=INT,
    date_reported=DATE,
    file_name=STRING,
    load_timestamp=TIMESTAMP_NTZ,
)
BRONZE_SCHEMA = merge_schemas(make_schema(brand_folder=STRING), LOADED_LINE_SCHEMA)
SILVER_SCHEMA = merge_schemas(make_schema(market_code=STRING), LOADED_LINE_SCHEMA)

LISTING_SCHEMA = make_schema(
    file_path=STRING, size_bytes=LONG, uploaded_at=TIMESTAMP_NTZ
)
TAGGED_LISTING_SCHEMA = merge_schemas(
    LISTING_SCHEMA,
    make_schema(tags=make_schema(run_date=STRING, country=STRING, distributor=STRING)),
)

DIMENSION_SCHEMAS = {
    "dim_market": make_schema(
        market_code3=STRING,
        market_code2=STRING,
        market_name=STRING,
        hub_currency=STRING,
    ),
    "dim_date": make_schema(
        date_code=LONG,
        year=INT,
        month=INT,
        week_num=INT,
        month_year=STRING,
        quarter=STRING,
        quarter_year=STRING,
    ),
    "dim_product": make_schema(
        brand=STRING,
        ean_code=LONG,
        display_specification=STRING,
        processor_chipset=STRING,
        front_camera=STRING,
        back_camera=STRING,
        ram_gb=STRING,
        rom_options=STRING,
        refresh_rate_hz=STRING,
        launch_year=INT,
    ),
    "dim_customer": make_schema(
        store_code=STRING,
        store_name=STRING,
        retailer_name=STRING,
        distributor_name=STRING,
        channel_mode=STRING,
    ),
}
