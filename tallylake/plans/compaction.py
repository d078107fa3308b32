"""Compact the small files that nightly appends create in a partitioned table."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallylake.errors import CountMismatchError
from tallylake.functions.measures import total
from tallylake.operators.joins import null_safe_join
from tallylake.scratch import materialize
from tallylake.sources.tables import Counts, Table

log = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

# Each task sorts all its rows. Files are assigned by hash, so extra tasks reduce collisions.
_TASK_BYTES = 2 * 1024 * 1024
_MAX_TASKS_PER_FILE = 4


def compact(table: Table, file_bytes: int = DEFAULT_FILE_BYTES) -> Counts:
    """Rewrite multi-file partitions whose average file size is below half of ``file_bytes``.

    Partitions are selected from the file listing, so no others are read. Row counts are verified
    before a partition is replaced, and the next write to the table completes an interrupted
    compaction, so no rows are lost or duplicated.
    """
    table.recover()
    partition_keys = list(table.partition_by)
    plan = materialize(
        table.files()
        .groupBy(partition_keys)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter((col("files") > 1) & (col("bytes") < col("files") * (file_bytes / 2)))
        .withColumn("wanted", ceil(col("bytes") / file_bytes))
    )
    summary = plan.agg(
        count("*").alias("partitions"),
        total("files").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("wanted").alias("wanted"),
        F.max("wanted").alias("most_wanted"),
        collect_set(struct(partition_keys[-1])).alias("dates"),
    ).first()
    counts = {
        "partitions": summary.partitions,
        "files_replaced": summary.files,
        "rows": 0,
    }
    if not summary.partitions:
        return counts

    source_df = table.read([date for (date,) in summary.dates])
    # Hash the row's position rather than its content, so duplicate rows are distributed too.
    source_df = source_df.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    fragmented_df = null_safe_join(
        source_df, plan.select(*partition_keys, "wanted"), partition_keys, "inner"
    )

    def repartition(df: DataFrame) -> DataFrame:
        cores = table.spark.sparkContext.defaultParallelism
        tasks_by_size = math.ceil(summary.bytes / min(file_bytes, _TASK_BYTES))
        num_tasks = max(
            summary.most_wanted,
            min(tasks_by_size, summary.wanted * _MAX_TASKS_PER_FILE),
            cores,
        )
        return repartition_by_file_number(
            df, partition_keys, pmod("place", "wanted"), num_tasks
        )

    def verify_row_counts(compacted_df: DataFrame) -> None:
        actual, expected = (
            df.groupBy(partition_keys).count() for df in (compacted_df, fragmented_df)
        )
        if mismatches := expected.exceptAll(actual).take(1):
            raise CountMismatchError(
                f"the copy of {table.path} does not hold {mismatches[0]}"
            )

    counts.update(
        table.rewrite_partitions(fragmented_df, repartition, verify=verify_row_counts)
    )
    log.info("compacted %s: %s", table.path, counts)
    return counts


def repartition_by_file_number(
    rows: DataFrame, partition_by: Sequence[str], file_number: Column, num_tasks: int
) -> DataFrame:
    """Repartition so each table partition gets one file per ``file_number`` below ``num_tasks``."""
    first_task = pmod(xxhash64(*partition_by), lit(num_tasks))
    return rows.repartitionById(
        num_tasks, ((first_task + file_number) % num_tasks).cast("int")
    )
