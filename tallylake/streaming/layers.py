"""Streams that update bronze, silver and gold using the same rules as the batch jobs."""

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.dates import utc_now
from tallylake.operators.joins import Dimension
from tallylake.operators.layout import count_rows_per_date
from tallylake.plans.archive import archive_inputs
from tallylake.plans.bronze import Load
from tallylake.plans.gold import build_gold_rows
from tallylake.plans.lake import Lake
from tallylake.plans.silver import SilverRules, merge_into_silver
from tallylake.schemas import LISTING_SCHEMA
from tallylake.scratch import materialize
from tallylake.session import small_tasks
from tallylake.settings import BrandSheets
from tallylake.sources import csv_files
from tallylake.sources.store import FileStore
from tallylake.sources.tables import Table
from tallylake.streaming.runner import StreamRun, get_idempotency_token


def ingest_bronze(
    store: FileStore,
    lake: Lake,
    sheets: BrandSheets,
    run: StreamRun,
    archive: bool = False,
) -> StreamingQuery:
    """Append each version of each CSV file in the brand folders to bronze exactly once.

    Each trigger lists the folders as the batch load does. New file versions, identified by path,
    size and upload time, are recorded in an arrivals table that serves as the streaming source.
    This also picks up corrections that reuse a file name, and names that Spark's built-in file
    source would skip. Rejected files are recorded in the lake's header checks. With ``archive``,
    loaded files are moved to the day's archive and rejected files are left in place.
    """
    if run.interval:
        one_time_run = dataclasses.replace(run, interval=None)
        return run.repeat(
            store.spark,
            lambda: ingest_bronze(store, lake, sheets, one_time_run, archive),
        )

    listing_df = csv_files.list_csv_files(store, sheets.folders)
    arrivals_table = Table(store.spark, f"{run.checkpoint}/arrivals", LISTING_SCHEMA)
    new_files_df = listing_df.join(arrivals_table.read(), LISTING_SCHEMA.names, "anti")
    if not arrivals_table.folder.exists() or not new_files_df.isEmpty():
        writer = new_files_df.sort("uploaded_at").write.option(
            "maxRecordsPerFile", run.max_files or 0
        )
        writer.parquet(arrivals_table.path, mode="append")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = get_idempotency_token(batch_df, batch_id)
        load = Load(store, sheets, token, utc_now())
        header_checks = lake.header_checks(token)
        # Recorded files that are no longer listed were replaced or consumed by another job.
        files_df = materialize(listing_df.join(batch_df, LISTING_SCHEMA.names, "semi"))
        commit_marker = header_checks.folder / "_LOADED"
        if not commit_marker.exists():
            lake.note_loads(token, load.times)
            load.check_headers(files_df, header_checks)
            lake.bronze.append_once(
                load.rows(files_df), token, load.arrangement(files_df), commit_marker
            )
        if archive:
            loaded_df = files_df.join(
                header_checks.read().filter("accepted"), "file_path", "semi"
            )
            load_date = load.time.date()
            archive_inputs(
                store.spark,
                store.root,
                load_date,
                listing=loaded_df,
                layout=store.layout,
            )

    arrivals_run = dataclasses.replace(run, max_files=1 if run.max_files else None)
    return run.start(arrivals_run.read(arrivals_table), load_batch)


def upsert_silver(
    bronze: Table, lake: Lake, run: StreamRun, rules: SilverRules = SilverRules()
) -> StreamingQuery:
    """Upsert each micro-batch of bronze rows into silver, rewriting only the affected dates.

    The merge is idempotent, so batch replays and bronze compaction are safe.
    Loads already quarantined by the quality gate are excluded.
    """
    silver = lake.silver

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        source_df = (
            bronze.read(count_rows_per_date(batch_df))
            if rules.whole_files
            else batch_df
        )
        merge_into_silver(lake.without_held_loads(source_df), silver, rules)

    return run.start(run.read(bronze), merge_batch)


def append_gold(
    silver: Table,
    dimensions: Sequence[Dimension],
    gold: Table,
    run: StreamRun,
    run_time: dt.datetime | None = None,
) -> StreamingQuery:
    """Enrich incoming silver rows and append them to gold exactly once.

    Requires an append-only silver source and a ``gold_stream_table`` with no other writers. Use
    ``refresh_gold_dates`` for restated dates. If omitted, ``run_time`` is set per micro-batch.
    """
    is_date_partitioned = "date_reported" in silver.partition_by
    # A streaming query retains the Spark configuration it was started with.
    with small_tasks(silver.spark):
        return run.append(
            build_gold_rows(
                run.read(silver), dimensions, run_time, is_date_partitioned
            ),
            gold,
        )
