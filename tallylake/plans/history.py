"""Change feed, point-in-time reads and version history of reported values across loads."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, when

from tallylake.functions.dates import timestamp_literal
from tallylake.operators.conform import union_by_name
from tallylake.operators.dedup import keep_latest, keep_latest_lines
from tallylake.operators.layout import count_rows_per_date
from tallylake.plans.silver import silver_rows
from tallylake.schemas import (
    BUSINESS_KEY,
    VALUE_COLUMNS,
    LOADED_LINE_SCHEMA,
    PRECEDENCE,
)


def change_feed(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the inserts and updates that merging ``bronze`` into ``silver`` would produce.

    Each row has the old and new values. A new file name or load time alone is not a change.
    """
    rows_per_date = count_rows_per_date(bronze)
    date_col = col("date_reported")
    is_affected = date_col.isin([day for day in rows_per_date if day]) | (
        date_col.isNull() & lit(None in rows_per_date)
    )

    def select_versions(df: DataFrame, is_stored: bool) -> DataFrame:
        version = struct(*PRECEDENCE).alias("version")
        return df.select(*BUSINESS_KEY, version, lit(is_stored).alias("stored"))

    versions_df = select_versions(silver.filter(is_affected), True).union(
        select_versions(bronze, False)
    )
    old_version = F.max(when(col("stored"), col("version")))
    latest_df = keep_latest_lines(
        versions_df, BUSINESS_KEY, ["version"], old=old_version
    )
    comparison_df = latest_df.withColumnRenamed("version", "new")

    old_values, new_values = (
        struct(*[f"{side}.{name}" for name in VALUE_COLUMNS]) for side in ("old", "new")
    )
    is_insert = col("old").isNull()
    return comparison_df.filter(is_insert | (old_values != new_values)).select(
        *BUSINESS_KEY,
        when(is_insert, "insert").otherwise("update").alias("change_type"),
        *[
            col(side)[name].alias(f"{side}_{name}")
            for name in VALUE_COLUMNS
            for side in ("old", "new")
        ],
        "new.file_name",
        "new.load_timestamp",
    )


def read_silver_as_of(as_of: dt.datetime, *layers: DataFrame) -> DataFrame:
    """Reconstruct silver from the loads up to and including ``as_of``.

    ``layers`` should be bronze, plus stored silver for older loads no longer retained in bronze.
    """
    combined_df = union_by_name(*[df.select(LOADED_LINE_SCHEMA.names) for df in layers])
    return silver_rows(
        combined_df.filter(col("load_timestamp") <= timestamp_literal(as_of))
    )


def version_history(bronze: DataFrame) -> DataFrame:
    """Return each key's SCD Type 2 history, with each version valid from its load until the next.

    Rows are first deduplicated by key and load, so the size of each window partition is bounded
    by the number of loads.
    """
    latest_per_load = keep_latest(
        bronze.select(*BUSINESS_KEY, *PRECEDENCE),
        [*BUSINESS_KEY, "load_timestamp"],
        PRECEDENCE,
    )
    load_window = Window.partitionBy(*BUSINESS_KEY).orderBy("load_timestamp")
    values = struct(*VALUE_COLUMNS)
    is_unchanged = values.eqNullSafe(lag(values).over(load_window))
    versions_df = latest_per_load.withColumn("repeats", is_unchanged).filter(
        ~col("repeats")
    )
    return versions_df.select(
        *BUSINESS_KEY,
        row_number().over(load_window).alias("version_num"),
        *VALUE_COLUMNS,
        "file_name",
        col("load_timestamp").alias("valid_from"),
        lead("load_timestamp").over(load_window).alias("valid_to"),
    )
