"""Data lineage from stored rows to their run, source workbook and archived file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, when, zeroifnull

from tallylake.errors import CountMismatchError
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.joins import lookup_join
from tallylake.plans.lake import Lake
from tallylake.schemas import LOAD_KEY
from tallylake.scratch import materialize


def build_run_lineage(lake: Lake, layout: StoreLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return bronze and silver row counts, source workbook and archive path per run and loaded file.

    workbook_path is null for a CSV file that existed before the run. Raises CountMismatchError
    unless every bronze row belongs to exactly one run.
    """
    bronze_counts = (
        lake.bronze.read().groupBy(*LOAD_KEY, "file_name").agg(count("*").alias("rows"))
    )
    runs_per_load = (
        lake.loads().groupBy(*LOAD_KEY).agg(collect_set("run_id").alias("runs"))
    )
    bronze_counts = materialize(lookup_join(bronze_counts, runs_per_load, LOAD_KEY))
    if violations := bronze_counts.filter(~size("runs").eqNullSafe(1)).take(1):
        raise CountMismatchError(
            f"bronze rows belong to no run or to several: {violations[0]}"
        )

    # Silver has no brand_folder column, but each folder in a run has a distinct load time.
    join_keys = ["file_name", "load_timestamp"]
    silver_counts = lake.silver.read().groupBy(join_keys).agg(count("*").alias("kept"))
    file_counts = (
        bronze_counts.join(silver_counts, join_keys, "left")
        .groupBy(col("runs")[0].alias("run_id"), "brand_folder", "file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            zeroifnull(F.sum("kept")).alias("silver_count"),
        )
        .withColumn("csv_path", layout.csv_path("brand_folder", "file_name"))
    )

    is_converted = (col("stage") == "convert") & (col("status") == "written")
    is_archived = (col("stage") == "archive") & (col("status") == "moved")
    csv_path = (
        when(is_converted, col("dest_path"))
        .otherwise(col("file_path"))
        .alias("csv_path")
    )
    file_locations = (
        lake.file_outcomes.read()
        .filter(is_converted | is_archived)
        .groupBy("run_id", csv_path)
        .agg(
            F.min(when(is_converted, col("file_path"))).alias("workbook_path"),
            F.max(when(is_archived, col("dest_path"))).alias("archive_path"),
        )
    )
    key_columns = ("run_id", "brand_folder", "file_name")
    path_columns = ("workbook_path", "archive_path")
    lineage_df = file_counts.join(file_locations, ["run_id", "csv_path"], "left")
    return lineage_df.select(*key_columns, *path_columns, "row_count", "silver_count")
