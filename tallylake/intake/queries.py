"""Queries that run the intake checks against a snapshot."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.intake import deliveries, listing
from tallylake.operators.tasks import repartition_across_cores
from tallylake.sandbox import Sandbox
from tallylake.sources.snapshot import (
    Snapshot,
    read_brand_sheets,
    read_table,
    read_tables,
)


def file_manifest(
    spark: SparkSession,
    snapshot: Snapshot,
    country: str = "ibrésia",
    run_date: dt.date = dt.date(2026, 3, 4),
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """List a run's input files, flagging whether each matches the country and run-date filters."""
    objects = read_table(spark, snapshot, "bucket_objects")
    return listing.build_manifest(objects, country, run_date, layout)


def pending_conversions(
    spark: SparkSession, snapshot: Snapshot, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the CSV files not yet generated from landed workbooks."""
    objects = read_table(spark, snapshot, "bucket_objects")
    return listing.find_pending_conversions(
        objects, read_brand_sheets(spark, snapshot), layout
    )


def misfiled_workbooks(
    spark: SparkSession, snapshot: Snapshot, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return workbooks that would be attributed to the wrong country or date."""
    objects, markets = read_tables(spark, snapshot, "bucket_objects", "market_rates")
    return listing.find_misfiled_workbooks(objects, markets, layout)


def archive_replay_list(
    spark: SparkSession, snapshot: Snapshot, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the archived CSV files needed to rebuild bronze after data loss."""
    return listing.build_replay_list(
        read_table(spark, snapshot, "bucket_objects"), layout
    )


def lost_deliveries(
    spark: SparkSession, snapshot: Snapshot, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return archived workbooks with no rows in bronze or silver."""
    tables = read_tables(
        spark, snapshot, "bucket_objects", "bronze_rows", "silver_rows"
    )
    return listing.find_lost_deliveries(*tables, layout=layout)


def delivery_lateness(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Summarise late and re-sent reports per distributor."""
    return deliveries.summarise_lateness(
        *read_tables(spark, snapshot, "bronze_rows", "silver_rows")
    )


def missing_deliveries(
    spark: SparkSession, snapshot: Snapshot, last_due: dt.date = dt.date(2026, 2, 22)
) -> DataFrame:
    """Return the date ranges for which each distributor's reports are missing."""
    layers = read_tables(spark, snapshot, "bronze_rows", "silver_rows")
    return deliveries.find_delivery_gaps(*layers, last_due=last_due)


def stale_file_detection(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return files that duplicate an earlier day's data under a new report date."""
    return deliveries.find_stale_files(read_table(spark, snapshot, "bronze_rows"))


def _repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition file contents only if the table has too few input files for a parallel scan."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if len(files.inputFiles()) >= cores
        else repartition_across_cores(files, "file_path")
    )
