"""Run the streaming jobs by replaying a snapshot.

The snapshot's rows are replayed out of order in several batches. After each batch arrives, the
stream resumes from its checkpoint, processes the available data and stops.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.measures import total
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.layout import as_they_are
from tallylake.plans.dimensions import snapshot_dimensions
from tallylake.plans.gold import GOLD_LAYOUT, gold_stream_table
from tallylake.plans.queries import RUN_TIME
from tallylake.sandbox import Sandbox
from tallylake.session import small_tasks
from tallylake.sources.snapshot import Snapshot, read_brand_sheets
from tallylake.sources.tables import Table
from tallylake.streaming import figures, layers, uploads
from tallylake.streaming.runner import StreamRun

NUM_REPLAY_BATCHES = 3
_DAYS_PER_BUCKET = 3


def stream_bronze_ingest(
    spark: SparkSession,
    snapshot: Snapshot,
    archive: bool = False,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Stream CSV files into bronze and summarize the stored rows per file."""
    sandbox = Sandbox(spark, snapshot, layout)
    sheets = read_brand_sheets(spark, snapshot)
    run = StreamRun(sandbox.path("progress"))
    for batch_index in range(NUM_REPLAY_BATCHES):
        sandbox.upload(
            sandbox.table("csv_files").filter(
                _assign_replay_batch("uploaded_at") == batch_index
            )
        )
        layers.ingest_bronze(
            sandbox.store, sandbox.lake, sheets, run, archive
        ).awaitTermination()
    return (
        sandbox.lake.bronze.read()
        .groupBy("brand_folder", "file_name", "date_reported")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ean_code").alias("product_count"),
            total("sale_units").alias("units_sold"),
            total("stock_units").alias("stock_units"),
        )
    )


def stream_silver_upsert(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Upsert bronze into silver batch by batch and return the resulting silver rows."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_silver(derive_market=True)
    _replay_in_batches(
        sandbox,
        "bronze_rows",
        lambda bronze, run: layers.upsert_silver(bronze, sandbox.lake, run),
    )
    return sandbox.lake.silver.read()


def stream_gold_append(
    spark: SparkSession, snapshot: Snapshot, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Stream enriched silver rows into gold and return the resulting gold rows."""
    sandbox = Sandbox(spark, snapshot)
    dimensions = snapshot_dimensions(spark, snapshot)
    gold = gold_stream_table(spark, sandbox.path("gold"))

    def start_query(silver: Table, run: StreamRun) -> StreamingQuery:
        return layers.append_gold(silver, dimensions, gold, run, run_time)

    _replay_in_batches(sandbox, "silver_rows", start_query)
    return gold.read().select(*GOLD_LAYOUT)


def stream_brand_totals(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return daily totals per market and brand after streaming all reports and corrections."""
    sandbox = Sandbox(spark, snapshot)
    root = sandbox.path("brand_totals")
    _replay_in_batches(
        sandbox,
        "bronze_rows",
        lambda bronze, run: figures.start_brand_totals_stream(bronze, root, run),
    )
    return figures.brand_totals(spark, root).read()


def stream_stock_position(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return the current stock per store and product, with a sold-out flag."""
    sandbox = Sandbox(spark, snapshot)
    path = sandbox.path("positions")
    _replay_in_batches(
        sandbox,
        "bronze_rows",
        lambda bronze, run: figures.start_stock_positions_stream(bronze, path, run),
    )
    return figures.get_stock_positions_log(spark, path).current()


def stream_upload_monitor(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return the hourly volume of uploads to the file store."""
    sandbox = Sandbox(spark, snapshot)
    path = sandbox.path("hourly_uploads")
    _replay_in_batches(
        sandbox,
        "bucket_objects",
        lambda listing, run: uploads.monitor_uploads(listing, path, run),
    )
    return uploads.hourly_uploads(spark, path).current()


def stream_conversion_watch(
    spark: SparkSession, snapshot: Snapshot, hours: float = 12
) -> DataFrame:
    """Return each workbook's conversion outcome, flagging those with no CSV within ``hours``."""
    sandbox = Sandbox(spark, snapshot)
    root = sandbox.path("conversions")

    def start_query(listing: Table, run: StreamRun) -> StreamingQuery:
        return uploads.watch_conversions(listing, root, run, dt.timedelta(hours=hours))

    _replay_in_batches(sandbox, "bucket_objects", start_query)
    return uploads.get_conversion_outcomes_table(spark, root).read().drop("day")


def _replay_in_batches(
    sandbox: Sandbox,
    table_name: str,
    start_query: Callable[[Table, StreamRun], StreamingQuery],
) -> None:
    df = sandbox.table(table_name)
    arrival_col = "uploaded_at" if "uploaded_at" in df.columns else "load_timestamp"
    batched_df = df.withColumn("delivery", _assign_replay_batch(arrival_col))
    staging_table = Table(
        sandbox.spark, sandbox.path("outbox"), batched_df.schema, ("delivery",)
    )
    with small_tasks(sandbox.spark):
        staging_table.append(batched_df, as_they_are)

    source_table = Table(sandbox.spark, sandbox.path("inbox"), df.schema)
    run = StreamRun(sandbox.path("progress"))
    source_table.folder.make_folder()
    for batch_index in range(NUM_REPLAY_BATCHES):
        for file in staging_table.folder.glob(f"delivery={batch_index}/part-*"):
            file.move_to(source_table.folder / f"{batch_index}-{file.name}")
        start_query(source_table, run).awaitTermination()


def _assign_replay_batch(arrival_col: str) -> Column:
    """Assign date buckets to replay batches round-robin, so that most rows arrive late."""
    bucket = floor(unix_date(col(arrival_col).cast("date")) / _DAYS_PER_BUCKET)
    return zeroifnull(pmod(bucket, lit(NUM_REPLAY_BATCHES)))
