"""Streaming monitors for uploads to the file store."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions import paths
from tallylake.functions.dates import epoch_micros
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.conform import filter_not_null
from tallylake.operators.layout import balanced_partitioner, count_rows_per_date
from tallylake.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP_NTZ, make_schema
from tallylake.sources.tables import Table
from tallylake.streaming.runner import ChangeLog, StreamRun

_HOURLY_UPLOADS_SCHEMA = make_schema(
    window_start=TIMESTAMP_NTZ,
    kind=STRING,
    file_count=LONG,
    empty_files=LONG,
    total_bytes=LONG,
    largest_bytes=LONG,
)
_UPLOADS_SCHEMA = make_schema(file_path=STRING, uploaded_at=TIMESTAMP_NTZ, day=DATE)
_OUTCOMES_SCHEMA = make_schema(
    file_path=STRING,
    uploaded_at=TIMESTAMP_NTZ,
    csv_count=LONG,
    first_csv_at=TIMESTAMP_NTZ,
    overdue=BOOLEAN,
    day=DATE,
)


def hourly_uploads(spark: SparkSession, path: str) -> ChangeLog:
    """Return the change log of hourly metrics that ``monitor_uploads`` writes to ``path``."""
    return ChangeLog(spark, path, _HOURLY_UPLOADS_SCHEMA, ["window_start", "kind"])


def monitor_uploads(
    listing: Table, path: str, run: StreamRun, layout: StoreLayout = DEFAULT_LAYOUT
) -> StreamingQuery:
    """Maintain upload counts and sizes per hourly tumbling window and file type.

    State grows by only three small rows per hour, so windows can stay open for late uploads.
    """
    file_type = (
        when(layout.is_workbook(), "workbook")
        .when(layout.is_csv(), "csv")
        .otherwise("other")
    )
    hourly_df = (
        run.read(listing)
        .filter(~col("file_path").endswith("/"))
        .groupBy(window("uploaded_at", "1 hour"), file_type.alias("kind"))
        .agg(
            count("*").alias("file_count"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
        .withColumn("window_start", col("window.start"))
    )
    return run.start(hourly_df, hourly_uploads(listing.spark, path).write, "update")


def get_conversion_outcomes_table(spark: SparkSession, root: str) -> Table:
    """Return the ``watch_conversions`` output table under ``root``, partitioned by upload date."""
    return Table(spark, f"{root}/outcomes", _OUTCOMES_SCHEMA, ("day",))


def watch_conversions(
    listing: Table,
    root: str,
    run: StreamRun,
    timeout: dt.timedelta = dt.timedelta(hours=12),
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Maintain one outcome per workbook, matching by name the CSVs produced within ``timeout``.

    Either side can arrive late, so a stream-stream join could never evict its state. Uploads are
    stored in a date-partitioned table instead, and each micro-batch recomputes only the affected
    dates. Duplicate upload events, including replays after a restart, are counted once.
    """
    uploads_table = Table(listing.spark, f"{root}/uploads", _UPLOADS_SCHEMA, ("day",))
    outcomes_table = get_conversion_outcomes_table(listing.spark, root)
    day_offsets = [
        dt.timedelta(days)
        for days in range(math.ceil(timeout / dt.timedelta(days=1)) + 1)
    ]

    def update_outcomes(batch_df: DataFrame, _: int) -> None:
        counts_by_date = count_rows_per_date(batch_df, "day")
        uploads_table.append(batch_df, balanced_partitioner(counts_by_date, "day"))
        affected_dates = {
            day - offset for day in counts_by_date for offset in day_offsets
        }
        candidates_df = uploads_table.read(
            {day + offset for day in affected_dates for offset in day_offsets}
        )
        outcomes_df = _match_outputs(candidates_df, timeout, layout)
        outcomes_table.overwrite_partitions(
            outcomes_df.filter(col("day").isin(sorted(affected_dates)))
        )

    is_workbook = (
        paths.is_under(layout.landing, layout.landing_archive) & layout.is_workbook()
    )
    is_output = (
        paths.is_under(layout.transformed, layout.transformed_archive) & layout.is_csv()
    )
    uploads_df = run.read(listing).filter(is_workbook | is_output)
    return run.start(
        uploads_df.withColumn("day", col("uploaded_at").cast("date")), update_outcomes
    )


def _match_outputs(
    uploads_df: DataFrame, timeout: dt.timedelta, layout: StoreLayout
) -> DataFrame:
    """Count each workbook's outputs as a difference of running counts, avoiding a range join.

    Events are split into time buckets of width ``timeout`` to spread skewed file names across
    tasks. Each output is also replicated to the previous bucket, as it may match workbooks there.
    """
    timeout_micros = timeout // dt.timedelta(microseconds=1)
    is_output = col("workbook").isNull()
    bucket = call_function("div", col("micros"), lit(timeout_micros + 1))
    target_buckets = sequence(bucket - is_output.cast("long"), bucket)
    event_cols = {
        "workbook": when(layout.is_workbook(), col("file_path")),
        "csv_name": when(layout.is_workbook(), layout.csv_name()).otherwise(
            paths.file_name()
        ),
        "micros": epoch_micros("uploaded_at"),
    }
    events_df = (
        uploads_df.distinct()
        .withColumns(event_cols)
        .withColumn("slice", explode(target_buckets))
        .groupBy(*event_cols, "slice", "uploaded_at", "day")
        .agg(count_if(is_output).alias("outputs"))
    )
    lookahead_window = Window.partitionBy("csv_name", "slice").orderBy(desc("micros"))
    overdue_window = lookahead_window.rangeBetween(
        Window.unboundedPreceding, -(timeout_micros + 1)
    )
    csv_count = F.sum("outputs").over(lookahead_window) - zeroifnull(
        F.sum("outputs").over(overdue_window)
    )
    next_output_at = F.min(when(is_output, col("uploaded_at"))).over(lookahead_window)
    counts_df = events_df.withColumns(
        {"csv_count": csv_count, "next_output": next_output_at}
    )
    return filter_not_null(counts_df, "workbook").select(
        col("workbook").alias("file_path"),
        "uploaded_at",
        "csv_count",
        when(col("csv_count") > 0, col("next_output")).alias("first_csv_at"),
        (col("csv_count") == 0).alias("overdue"),
        "day",
    )
