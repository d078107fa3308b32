"""Run Python code on executors for work with no Spark built-in, such as file and workbook I/O."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallylake

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 * 1024 * 1024


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tallylake)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Call ``func(*row)`` for each row and return the yielded tuples as a DataFrame.

    Rows are transferred to and from Python in Arrow batches. Output is flushed by row count and
    byte size, so a task holds little more than one file in memory at a time.
    """
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(schema)
    binary_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if pa.types.is_binary(field.type)
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple[Any, ...]] = []
        buffer_bytes = 0
        for batch in batches:
            for row in zip(*batch.columns):
                for result in func(*[value.as_py() for value in row]):
                    buffer.append(result)
                    buffer_bytes += sum(
                        len(result[index] or b"") for index in binary_indices
                    )
                    if len(buffer) >= _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``df`` by ``columns`` across all cores.

    Use this for rows that are small but expensive to process, such as file names. Adaptive query
    execution would otherwise coalesce them into one task based on their size.
    """
    return df.repartition(task_count(df.sparkSession), *columns)


def task_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
