"""CLI commands for the jobs. Each takes a deployment; its other parameters become CLI options."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tallylake.deployment import Deployment
from tallylake.functions.dates import utc_now
from tallylake.plans import (
    archive,
    bronze,
    compaction,
    convert,
    export,
    gold,
    lineage,
    nightly,
    rollback,
    silver,
)
from tallylake.plans.dimensions import read_dimensions
from tallylake.plans.file_report import FileReport
from tallylake.plans.lake import silver_table
from tallylake.quality import gates
from tallylake.schemas import TAGGED_LISTING_SCHEMA
from tallylake.sources.tables import Counts, Table, publish
from tallylake.streaming import figures, layers, uploads
from tallylake.streaming.runner import StreamRun


def run_nightly(
    env: Deployment, run_id: str, date: dt.date, incremental: bool = False
) -> dict[str, Counts]:
    """Convert, load, merge, publish gold and archive, stopping at the first failure."""
    roots = (env.store.root, env.lake.root)
    tables = (env.dimension_tables, env.table("gold"))
    options = (
        env.warehouse,
        incremental,
        env.silver_rules,
        env.max_bad_share,
        env.layout,
    )
    return nightly.run_nightly(
        env.spark, *roots, run_id, date, env.sheets, *tables, *options
    )


def convert_workbooks(
    env: Deployment,
    country: str | None = None,
    date: dt.date | None = None,
    replace: bool = False,
) -> Counts:
    """Split landed workbooks into one CSV file per brand, optionally filtered by country or date."""
    job_args = env.spark, env.store.root, env.sheets, country, date, not replace
    return _run_and_record_outcomes(
        env, "convert", convert.convert_workbooks, *job_args
    )


def extract_rows(env: Deployment, target: str) -> Counts:
    """Extract landed workbooks directly into a table of text rows and an error table."""
    job_args = env.spark, env.store.root, env.sheets, target
    return _run_and_record_outcomes(
        env, "extract", convert.extract_workbook_rows, *job_args
    )


def load_bronze(env: Deployment, run_id: str) -> Counts:
    """Append the pending CSV files to bronze."""
    roots = env.store.root, env.lake.root
    return bronze.load_bronze(env.spark, *roots, run_id, env.sheets, layout=env.layout)


def build_silver(
    env: Deployment,
    run_id: str,
    date: dt.date | None = None,
    brand_folders: tuple[str, ...] = (),
) -> Counts:
    """Rebuild silver from bronze, for a single date or for all dates in bronze."""
    rules = env.silver_rules
    return silver.build_silver(
        env.spark, env.lake.root, run_id, date, rules, brand_folders
    )


def merge_silver(env: Deployment, run_id: str, source: str | None = None) -> Counts:
    """Upsert into silver from bronze, or from rows that passed the quality gate or quarantine."""
    source_df = gates.read_passed(env.spark, source) if source else None
    return silver.upsert_silver(
        env.spark, env.lake.root, run_id, source_df, env.silver_rules
    ).counts


def withdraw_night(env: Deployment, run_id: str, date: dt.date) -> Counts:
    """Roll back one load date in bronze and silver, restoring the rows it replaced."""
    return rollback.roll_back_night(
        env.spark, env.lake.root, run_id, date, env.silver_rules
    )


def trace_runs(env: Deployment, target: str) -> Counts:
    """Write each loaded file's lineage: run, workbook, archive path, bronze and silver rows."""
    return {
        "files": publish(
            lineage.build_run_lineage(env.lake, env.layout), target
        ).count()
    }


def refresh_gold(env: Deployment, dates: tuple[dt.date, ...] | None = None) -> Counts:
    """Refresh gold from silver and the dimensions, in full or for the given dates."""
    job_args = env.spark, env.lake.silver.path, env.dimension_tables, env.table("gold")
    if dates:
        return gold.refresh_gold_dates(*job_args, dates, warehouse=env.warehouse)
    return gold.refresh_gold(*job_args, warehouse=env.warehouse)


def archive_inputs(
    env: Deployment,
    date: dt.date,
    skip_existing: bool = False,
    named: dt.date | None = None,
) -> Counts:
    """Move input files to a date's archive, optionally filtered by the date in the file name."""
    job_args = env.spark, env.store.root, date, skip_existing, named
    return _run_and_record_outcomes(env, "archive", archive.archive_inputs, *job_args)


def restore_archive(env: Deployment) -> Counts:
    """Restore a copy of the latest archived version of each CSV file so bronze can be rebuilt."""
    return _run_and_record_outcomes(
        env, "restore", archive.restore_csv_files, env.spark, env.store.root
    )


def export_workbooks(
    env: Deployment,
    target: str,
    date: dt.date | None = None,
    workbook_rows: int = export.WORKBOOK_ROWS,
) -> Counts:
    """Export silver to another store as distributor workbooks, optionally for a single date."""
    silver_df = env.lake.silver.read([date] if date else None)
    markets_df = env.warehouse.read(env.spark, env.table("market_rates"))
    job_args = (
        silver_df,
        markets_df,
        env.sheets,
        target,
        f"{target}/unplaced_rows",
        workbook_rows,
    )
    return _run_and_record_outcomes(env, "export", export.export_workbooks, *job_args)


def compact_bronze(
    env: Deployment, file_bytes: int = compaction.DEFAULT_FILE_BYTES
) -> Counts:
    """Compact small files in bronze."""
    return compaction.compact(env.lake.bronze, file_bytes)


def gate_loads(env: Deployment, target: str, max_bad_share: float = 0.01) -> Counts:
    """Run the quality gate on each bronze load, writing passing loads and blocking the rest."""
    gate_result = gates.run_gate(env.lake.bronze.read(), target, max_bad_share)
    gates.store_gate_results(env.lake, _generate_run_id("gate"), gate_result.findings)
    return gate_result.counts


def quarantine_rows(env: Deployment, target: str) -> Counts:
    """Split bronze into valid and quarantined rows."""
    return gates.run_quarantine(env.lake.bronze.read(), target).counts


def stream_bronze(
    env: Deployment, run: StreamRun, archive_loaded: bool = False
) -> StreamingQuery:
    """Load CSV files into bronze as they arrive."""
    return layers.ingest_bronze(env.store, env.lake, env.sheets, run, archive_loaded)


def stream_silver(env: Deployment, run: StreamRun) -> StreamingQuery:
    """Upsert new bronze rows into silver."""
    return layers.upsert_silver(env.lake.bronze, env.lake, run, env.silver_rules)


def stream_gold(
    env: Deployment, run: StreamRun, source: str, target: str
) -> StreamingQuery:
    """Enrich a stream of silver rows and append them to a gold table."""
    dimensions = read_dimensions(env.spark, env.dimension_tables, env.warehouse)
    gold_table = gold.gold_stream_table(env.spark, target)
    return layers.append_gold(
        silver_table(env.spark, source), dimensions, gold_table, run
    )


def stream_brand_totals(env: Deployment, run: StreamRun, target: str) -> StreamingQuery:
    """Maintain daily totals per market and brand from new bronze rows."""
    return figures.start_brand_totals_stream(env.lake.bronze, target, run)


def stream_stock(env: Deployment, run: StreamRun, target: str) -> StreamingQuery:
    """Maintain the current stock per store and product from new bronze rows."""
    return figures.start_stock_positions_stream(env.lake.bronze, target, run)


def stream_uploads(
    env: Deployment, run: StreamRun, source: str, target: str
) -> StreamingQuery:
    """Maintain hourly upload metrics from a streamed Parquet listing of the file store."""
    listing = Table(env.spark, source, TAGGED_LISTING_SCHEMA)
    return uploads.monitor_uploads(listing, target, run, env.layout)


def stream_conversions(
    env: Deployment, run: StreamRun, source: str, target: str
) -> StreamingQuery:
    """Flag overdue workbook conversions from a streamed Parquet listing of the file store."""
    listing = Table(env.spark, source, TAGGED_LISTING_SCHEMA)
    return uploads.watch_conversions(listing, target, run, layout=env.layout)


def _run_and_record_outcomes(
    env: Deployment, name: str, job: Callable[..., FileReport], *job_args
) -> Counts:
    """Run a file-processing job and record each file's outcome in the lake."""
    run = partial(job, *job_args, layout=env.layout)
    return env.lake.file_stage(
        _generate_run_id(name), utc_now().date(), name, run
    ).counts


def _generate_run_id(command: str) -> str:
    return f"{command}-{utc_now():%Y%m%dT%H%M%S.%f}"


JOBS = {
    "nightly": run_nightly,
    "convert": convert_workbooks,
    "extract": extract_rows,
    "bronze": load_bronze,
    "silver": build_silver,
    "merge": merge_silver,
    "rollback": withdraw_night,
    "lineage": trace_runs,
    "gold": refresh_gold,
    "archive": archive_inputs,
    "restore": restore_archive,
    "export": export_workbooks,
    "compact": compact_bronze,
    "gate": gate_loads,
    "quarantine": quarantine_rows,
}

STREAMS = {
    "bronze": stream_bronze,
    "silver": stream_silver,
    "gold": stream_gold,
    "brand-totals": stream_brand_totals,
    "stock": stream_stock,
    "uploads": stream_uploads,
    "conversions": stream_conversions,
}

OPTION_HELP = {
    "run_id": "the name of this run in the run log",
    "date": "a day as yyyy-mm-dd",
    "dates": "only these days, separated by commas",
    "named": "only files with this day in their name",
    "country": "only this landing folder, in any case",
    "incremental": "rebuild gold only on the dates that were merged",
    "replace": "also write the CSV files that exist already",
    "skip_existing": "leave a file where it is if the archive has one of its name",
    "key": "the columns that identify a silver row, separated by commas",
    "workbook_rows": "a larger delivery is cut into parts of about this many rows",
    "brand_folders": "read these date-partitioned folders in place of the lake's bronze",
    "source": "the folder to read",
    "target": "the folder to write",
    "file_bytes": "the size to aim for",
    "max_bad_share": "the share of a load's rows that may lack a required value",
    "archive_loaded": "move each file to the archive once it is loaded",
    "checkpoint": "the shared folder in which the stream stores its progress",
    "interval": 'keep running, with a batch this often, such as "5 minutes"',
    "max_files": "the most files in one batch",
}
