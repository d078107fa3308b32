"""Reader for externally written, date-partitioned Parquet folders with differing schemas."""

import datetime as dt
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.operators.conform import conform_to_schema, union_by_name
from tallylake.schemas import BRONZE_SCHEMA
from tallylake.sources.filesystem import escape_glob
from tallylake.sources.tables import Table

log = logging.getLogger(__name__)


def read_brand_folders(
    spark: SparkSession,
    paths: Sequence[str],
    dates: Collection[dt.date | None] | None = None,
) -> DataFrame:
    """Read bronze rows from one folder per brand, optionally filtered to ``dates``.

    Columns are matched case-insensitively and cast leniently; missing columns are null. Folders
    that are missing or have no matching date partitions are skipped; other errors are propagated.
    """
    brand_dfs = []
    for path in paths:
        table = Table(spark, path, BRONZE_SCHEMA, ("date_reported",))
        if partition_paths := [
            escape_glob(str(folder)) for folder in table.date_folders(dates)
        ]:
            df = spark.read.options(basePath=path, mergeSchema=True).parquet(
                *partition_paths
            )
            brand_dfs.append(
                conform_to_schema(
                    df.withColumn("brand_folder", lit(table.folder.name)), BRONZE_SCHEMA
                )
            )
        else:
            log.warning("skipping %s: it has no rows for %s", path, dates or "any date")
    return (
        union_by_name(*brand_dfs)
        if brand_dfs
        else spark.createDataFrame([], BRONZE_SCHEMA)
    )
