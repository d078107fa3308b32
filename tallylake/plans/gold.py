"""Silver to gold: facts enriched with the four dimensions, as nested records for the warehouse."""

import datetime as dt
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import NoInputError
from tallylake.functions.dates import query_start_time, timestamp_literal
from tallylake.functions.measures import monetary_value
from tallylake.operators.conform import nest_columns, nested_schema
from tallylake.operators.joins import Dimension, fits_broadcast, star_join
from tallylake.operators.layout import (
    as_they_are,
    bounded_partitioner,
    join_in_bounded_partitions,
    count_rows_per_date,
)
from tallylake.plans.dimensions import (
    count_duplicate_keys,
    read_dimensions,
    with_date_code,
)
from tallylake.plans.lake import silver_table
from tallylake.schemas import (
    DIMENSION_SCHEMAS,
    LONG,
    SILVER_SCHEMA,
    TIMESTAMP_NTZ,
    merge_schemas,
    make_schema,
)
from tallylake.session import run_concurrently, small_tasks
from tallylake.sources.tables import Counts, PublishedTable, Table
from tallylake.sources.warehouse import PARQUET, Warehouse

log = logging.getLogger(__name__)

# Maps each gold field to its silver or dimension source column. None marks a placeholder string
# field that consumers expect but that is not populated yet.
GOLD_LAYOUT = {
    "tech_brand_name": "brand",
    "brand_segment": None,
    "tech_orga_country_name": "market_name",
    "geography": {
        "country_name": "market_name",
        "market_code2": "market_code2",
        "market_code3": "market_code3",
        "zone_code": None,
        "zone_name": None,
    },
    "transaction_date": {
        "period_date": "date_reported",
        "year": "year",
        "month": "month",
        "week_num": "week_num",
        "month_year": "month_year",
        "quarter": "quarter",
        "quarter_year": "quarter_year",
    },
    "product": {
        "product_code": "ean_code",
        "brand": "brand",
        "model": "model",
        "display": "display_specification",
        "processor": "processor_chipset",
        # Intentional: existing reports read the front camera under this name.
        "rear_camera": "front_camera",
        "back_camera": "back_camera",
        "ram": "ram_gb",
        "rom": "rom_options",
        "refresh_rate": "refresh_rate_hz",
        "year_of_launch": "launch_year",
    },
    "customer": {
        "distributor_code": "distributor_code",
        "distributor_name": "distributor_name",
        "retailer_code": "retailer_code",
        "retailer_name": "retailer_name",
        "store_code": "store_code",
        "store_name": "store_name",
        "channel_mode": "channel_mode",
    },
    "currency": {
        "currency": "currency",
        "hub_currency": "hub_currency",
        "conversion_rate": None,
    },
    "fact_value": {
        "asp_local": "price",
        "units_sold": "sale_units",
        "sale_value": "sale_value",
        "total_sale_price_eur_value": None,
        "stock_units": "stock_units",
        "stock_value": "stock_value",
        "total_stock_price_eur_value": None,
    },
    "metadata_technical": {
        "file_name": "file_name",
        "file_creation_date": "load_timestamp",
        "load_timestamp": "run_time",
    },
}

# A nested field cannot be a partition column, so the date is also stored as a top-level column.
_PARTITION_COLUMN = "date_reported"
_STORED_LAYOUT = {**GOLD_LAYOUT, _PARTITION_COLUMN: _PARTITION_COLUMN}
_DERIVED_SCHEMA = make_schema(sale_value=LONG, stock_value=LONG, run_time=TIMESTAMP_NTZ)
_STORED_SCHEMA = nested_schema(
    merge_schemas(SILVER_SCHEMA, *DIMENSION_SCHEMAS.values(), _DERIVED_SCHEMA),
    _STORED_LAYOUT,
)


def gold_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the Parquet gold table at ``path``, partitioned by report date."""
    return PublishedTable(spark, path, _STORED_SCHEMA, (_PARTITION_COLUMN,))


def gold_stream_table(spark: SparkSession, path: str) -> Table:
    """Return the gold table for streaming appends. It is unversioned, as it is never replaced."""
    return Table(spark, path, _STORED_SCHEMA, (_PARTITION_COLUMN,))


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the published rows of a Parquet gold table."""
    return gold_table(spark, path).read().drop(_PARTITION_COLUMN)


def build_gold_rows(
    silver: DataFrame,
    dimensions: Sequence[Dimension],
    run_time: dt.datetime | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Build gold records from silver rows, clustered by date in evenly sized partitions.

    Rows with no dimension match get null fields; duplicate dimension keys cause join fan-out.
    Shuffles and the sort run before the broadcast joins, while the rows are still narrow. Set
    ``by_date`` if silver is already partitioned by date: it is then shuffled only if a dimension
    is too large to broadcast.
    """
    broadcast_dims = [
        dimension for dimension in dimensions if fits_broadcast(dimension.rows)
    ]
    shuffle_dims = [
        dimension for dimension in dimensions if dimension not in broadcast_dims
    ]
    facts = with_date_code(silver)
    if shuffle_dims or not by_date:
        facts = _join_and_partition_by_date(facts, shuffle_dims)
    if not facts.isStreaming:
        facts = facts.sortWithinPartitions(_PARTITION_COLUMN, "store_code")
        # Without observe(), Spark eliminates the sort below the join and sorts the wide rows instead.
        facts = facts.observe(f"facts-{uuid.uuid4().hex}", F.count("*"))
    enriched_df = star_join(facts, broadcast_dims)
    derived_columns = {
        "sale_value": monetary_value("sale_units"),
        "stock_value": monetary_value("stock_units"),
        "run_time": timestamp_literal(run_time) if run_time else query_start_time(),
    }
    return nest_columns(enriched_df.withColumns(derived_columns), _STORED_LAYOUT)


def _join_and_partition_by_date(
    facts: DataFrame, shuffle_dims: Sequence[Dimension]
) -> DataFrame:
    """Join the dimensions that are too large to broadcast and repartition the facts by date."""
    if facts.isStreaming:
        return star_join(facts, shuffle_dims).hint("rebalance", _PARTITION_COLUMN)
    rows_per_date = count_rows_per_date(facts)
    if not shuffle_dims:
        return bounded_partitioner(rows_per_date)(facts)
    *other_dims, last_dim = shuffle_dims
    return join_in_bounded_partitions(
        star_join(facts, other_dims), rows_per_date, last_dim.rows, last_dim.key
    )


def refresh_gold(
    spark: SparkSession,
    silver_root: str,
    dimension_tables: Mapping[str, str],
    target: str,
    run_time: dt.datetime | None = None,
    warehouse: Warehouse = PARQUET,
) -> Counts:
    """Fully refresh the gold table ``target`` from silver. A failed write leaves it unchanged.

    Returns the number of rows written and the number of duplicate keys per dimension.
    """
    silver = silver_table(spark, silver_root)
    if not silver.folder.exists():
        raise NoInputError(f"there is no silver table at {silver_root}")
    dimensions = read_dimensions(spark, dimension_tables, warehouse)
    gold_df = build_gold_rows(
        silver.read(), dimensions, run_time, bool(silver.date_folders())
    )
    with small_tasks(spark):
        write_counts, duplicate_counts = run_concurrently(
            spark,
            lambda: warehouse.replace(gold_df, target, _PARTITION_COLUMN),
            lambda: count_duplicate_keys(dimensions),
        )
    if any(duplicate_counts.values()):
        log.warning("repeated dimension keys multiply gold rows: %s", duplicate_counts)
    log.info("gold: %d rows written to %s", write_counts["rows"], target)
    return write_counts | {
        f"repeated_keys.{name}": count for name, count in duplicate_counts.items()
    }


def refresh_gold_dates(
    spark: SparkSession,
    silver_root: str,
    dimension_tables: Mapping[str, str],
    target: str,
    dates: Collection[dt.date | None],
    run_time: dt.datetime | None = None,
    warehouse: Warehouse = PARQUET,
) -> Counts:
    """Rebuild the given date partitions of a Parquet gold table, leaving the others untouched.

    Falls back to a full refresh if the table was never published or is accessed via a connector.
    """
    path = warehouse.published_at(target)
    if not path or not gold_table(spark, path).exists():
        return refresh_gold(
            spark, silver_root, dimension_tables, target, run_time, warehouse
        )
    silver = silver_table(spark, silver_root)
    dimensions = read_dimensions(spark, dimension_tables, warehouse)
    gold_df = build_gold_rows(silver.read(dates), dimensions, run_time, by_date=True)
    with small_tasks(spark):
        counts = (
            gold_table(spark, path)
            .current()
            .rewrite_partitions(gold_df, as_they_are, dates)
        )
    log.info(
        "gold: %d rows of %d dates written to %s", counts["rows"], len(dates), target
    )
    return counts
