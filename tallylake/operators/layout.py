"""Write partitioning: assign rows to tasks, and therefore to output files."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.operators.joins import null_safe_join
from tallylake.session import collect_bounded

Partitioner = Callable[[DataFrame], DataFrame]
DateSizes = Mapping[dt.date | None, int]

# A task needs about 300 MB to sort or group this many report rows.
TASK_ROWS = 1_000_000
# Files with fewer rows than this are worth merging with a shuffle.
SMALL_FILE_ROWS = 10_000

# Upper bound on the number of dates between the years 1 and 9999.
_MAX_DATES = 4_000_000
_MAX_FILE_ROWS = 5_000_000
# Minimum target rows per file when a date is split only to increase parallelism.
_MIN_FILE_ROWS = 50_000
# Opening a file costs about as much time as writing this many rows.
_FILE_COST_ROWS = 3_000
# A replicated lookup bucket adds at most about this fraction to the rows of a full task.
_PIECE_SHARE = 0.1

_PLAN = pa.schema(
    {"date": pa.date32(), "_first_task": pa.int32(), "_files": pa.int32()}
)


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, skipping the shuffle for data already clustered by partition."""
    return rows


def count_rows_per_date(
    rows: DataFrame, column: str = "date_reported", weight: Column | int = 1
) -> Counter[dt.date | None]:
    """Collect the weighted row count per date. The result size is bounded by the date range."""
    date_counts = rows.groupBy(column).agg(F.sum(lit(weight)))
    return Counter(dict(collect_bounded(date_counts, _MAX_DATES, "dates")))


def fits_in_one_task(rows: int) -> bool:
    """Return whether one task can sort or group this many report rows in memory."""
    return rows <= TASK_ROWS


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to fit this many report rows in memory, at least one per core."""
    return max(math.ceil(rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


def has_enough_rows_for_files(rows: int, files: int) -> bool:
    """Return whether ``files`` is positive and averages at least ``SMALL_FILE_ROWS`` rows each."""
    return rows >= files * SMALL_FILE_ROWS > 0


def balanced_partitioner(
    date_counts: DateSizes,
    column: str = "date_reported",
    task_rows: int = _MAX_FILE_ROWS,
) -> Partitioner:
    """Return a partitioner that balances work across tasks, given approximate row counts per date.

    Large dates are split into equal files, one per task. Small dates get one file each and share
    tasks. A rebalance would leave a hot date in a single task until it fills a shuffle partition.
    """

    def repartition(rows: DataFrame) -> DataFrame:
        assigned, num_tasks = assign_tasks(
            rows, date_counts, column=column, task_rows=task_rows
        )
        return assigned.repartitionById(num_tasks, "_task").drop("_task")

    return repartition


def bounded_partitioner(date_counts: DateSizes) -> Partitioner:
    """Return a ``balanced_partitioner`` capped so write tasks can sort full report rows in memory."""
    return balanced_partitioner(date_counts, task_rows=TASK_ROWS)


def join_in_bounded_partitions(
    rows: DataFrame, date_counts: DateSizes, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a table too large to broadcast, in the same shuffle that partitions rows by date.

    The table is hashed by join key into buckets that fit in a task, and each partition of ``rows``
    gets a copy of the one bucket it needs. Null keys never match, and key types must be the same.
    """
    num_buckets = max(math.ceil(table.count() / (TASK_ROWS * _PIECE_SHARE)), 1)
    bucket = pmod(xxhash64(*on), lit(num_buckets)).cast("int")
    bucket_stats = rows.groupBy(bucket).count().agg(F.max("count") / F.sum("count"))
    # Size the splits for the bucket with the most rows, so hot keys are distributed too.
    max_fraction = (bucket_stats.first()[0] or 1) if num_buckets > 1 else 1
    assigned, num_splits = assign_tasks(
        rows, {day: math.ceil(n * max_fraction) for day, n in date_counts.items()}
    )
    num_tasks = num_splits * num_buckets
    assigned = assigned.withColumn("_task", col("_task") * num_buckets + bucket)
    task_ids = explode(sequence(bucket, lit(num_tasks - 1), lit(num_buckets)))
    replicated = table.withColumn("_task", task_ids).repartitionById(num_tasks, "_task")
    partitioned = assigned.repartitionById(num_tasks, "_task")
    return partitioned.join(
        replicated.hint("shuffle_hash"), ["_task", *on], "left"
    ).drop("_task")


def assign_tasks(
    rows: DataFrame,
    date_counts: DateSizes,
    colocate_by: Sequence[str] = (),
    column: str = "date_reported",
    task_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``rows`` with a load-balanced ``_task`` column, and the number of tasks.

    Rows with the same date and ``colocate_by`` values are assigned to the same task.
    """
    spark = rows.sparkSession
    plan, num_tasks = _plan_tasks(
        date_counts, spark.sparkContext.defaultParallelism, task_rows or TASK_ROWS
    )
    plan_df = spark.createDataFrame(plan).withColumnRenamed("date", column)
    # The partition ID distributes duplicate rows too, and is stable across task retries.
    row_hash = xxhash64(*(colocate_by or [spark_partition_id(), *rows.columns]))
    file_index = when(
        col("_files") > 1, pmod(row_hash, "_files").cast("int")
    ).otherwise(0)
    joined = null_safe_join(rows, broadcast(plan_df), [column])
    return (
        joined.select(
            *rows.columns, (zeroifnull("_first_task") + file_index).alias("_task")
        ),
        num_tasks,
    )


def _plan_tasks(
    date_counts: DateSizes, cores: int, task_rows: int = _MAX_FILE_ROWS
) -> tuple[pa.Table, int]:
    """Return a table of each date's first task ID and file count, and the total task count."""
    target_load = min(
        (sum(date_counts.values()) + len(date_counts) * _FILE_COST_ROWS) / cores,
        task_rows,
    )
    assignments, tasks_used = [], 0.0
    for date, row_count in Counter(date_counts).most_common():
        files_for_parallelism = round(row_count / max(target_load, _MIN_FILE_ROWS))
        num_files = max(math.ceil(row_count / task_rows), files_for_parallelism, 1)
        assignments.append(
            {"date": date, "_first_task": int(tasks_used), "_files": num_files}
        )
        tasks_used += (
            num_files
            if num_files > 1
            else min((row_count + _FILE_COST_ROWS) / target_load, 1)
        )
    return pa.Table.from_pylist(assignments, _PLAN), max(math.ceil(tasks_used), 1)
