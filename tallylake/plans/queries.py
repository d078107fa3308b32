"""Run the batch jobs against a snapshot. Jobs write to a sandbox and return their output."""

import datetime as dt
import logging
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tallylake.errors import JobError, NoInputError
from tallylake.functions.measures import total
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.conform import union_by_name
from tallylake.operators.joins import DEFAULT_SALT_BUCKETS
from tallylake.plans import (
    archive,
    compaction,
    convert,
    export,
    gold,
    history,
    rollback,
    silver,
)
from tallylake.plans.dimensions import with_calendar
from tallylake.plans.lineage import build_run_lineage
from tallylake.plans.nightly import run_nightly
from tallylake.sandbox import Sandbox
from tallylake.schemas import BRAND_KEY, BUSINESS_KEY
from tallylake.session import run_concurrently
from tallylake.sources.snapshot import (
    Snapshot,
    dimension_paths,
    read_brand_sheets,
    read_table,
    read_tables,
    table_path,
)

log = logging.getLogger(__name__)

RUN_ID = "rehearsal"
RUN_TIME = dt.datetime(2026, 3, 7, 1)
RUN_DATE = RUN_TIME.date()
RUN_DATES = (dt.date(2026, 2, 26), dt.date(2026, 3, 2), RUN_DATE)
SINGLE_ARCHIVE_LAYOUT = StoreLayout(
    landing_archive="archive/landing", transformed_archive="archive/transform"
)


class SimulatedLoadFailure(JobError):
    """A failure injected to test job restarts."""


def workbooks_to_csv(
    spark: SparkSession,
    snapshot: Snapshot,
    country: str | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Convert landing workbooks to CSV files and return the outcome for each brand sheet."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_files("landing_files", "csv_files")
    sheets = read_brand_sheets(spark, snapshot)
    job = partial(
        convert.convert_workbooks,
        spark,
        sandbox.store.root,
        sheets,
        country,
        layout=layout,
    )
    return sandbox.lake.file_stage(RUN_ID, RUN_DATE, "convert", job).outcomes.drop(
        "detail"
    )


def workbook_rows(
    spark: SparkSession, snapshot: Snapshot, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract all brand sheet rows from landing workbooks as text, without intermediate CSVs."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_files("landing_files")
    sheets = read_brand_sheets(spark, snapshot)
    output_path = sandbox.path("sheet_rows")
    return convert.extract_workbook_rows(
        spark, sandbox.store.root, sheets, output_path, layout
    ).rows


def workbook_export(
    spark: SparkSession,
    snapshot: Snapshot,
    rows_per_workbook: int = export.WORKBOOK_ROWS,
) -> DataFrame:
    """Export silver to daily workbooks per distributor and return one row per workbook."""
    silver_df, markets_df = read_tables(spark, snapshot, "silver_rows", "market_rates")
    sheets = read_brand_sheets(spark, snapshot)
    sandbox = Sandbox(spark, snapshot)
    output_paths = sandbox.store.root, sandbox.path("unplaced_rows")
    report = export.export_workbooks(
        silver_df, markets_df, sheets, *output_paths, rows_per_workbook
    )
    return report.outcomes.drop("detail")


def bronze_compaction(
    spark: SparkSession,
    snapshot: Snapshot,
    target_file_bytes: int = compaction.DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact bronze and return the row count, units sold and file counts per partition."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_bronze_loads()
    bronze = sandbox.lake.bronze
    compaction.compact(bronze, target_file_bytes)
    file_stats_df = (
        bronze.read()
        .groupBy(
            *bronze.partition_by,
            "load_timestamp",
            col("_metadata.file_name").alias("file"),
        )
        .agg(count("*").alias("rows"), F.sum("sale_units").alias("units"))
    )
    return file_stats_df.groupBy(*bronze.partition_by).agg(
        total("rows").alias("row_count"),
        total("units").alias("units_sold"),
        count_distinct("load_timestamp").alias("files_before"),
        count_distinct("file").alias("files_after"),
    )


def silver_full_load(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Build silver from all of bronze, keeping the latest row for each business key."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_bronze()
    silver.build_silver(spark, sandbox.lake.root, RUN_ID)
    return sandbox.lake.silver.read()


def silver_daily_load(
    spark: SparkSession, snapshot: Snapshot, report_date: dt.date = dt.date(2026, 2, 1)
) -> DataFrame:
    """Rebuild one date from bronze and return silver, unchanged if bronze lacks that date."""
    sandbox = Sandbox(spark, snapshot)
    run_concurrently(spark, sandbox.restore_bronze, sandbox.restore_silver)
    try:
        silver.build_silver(spark, sandbox.lake.root, RUN_ID, report_date)
    except NoInputError as error:
        log.error("the daily load failed and silver is unchanged: %s", error)
    return sandbox.lake.silver.read()


def silver_upsert(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Upsert new, late-arriving and corrected bronze rows into silver and return the table."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_silver(derive_market=True)
    silver.upsert_silver(spark, sandbox.lake.root, RUN_ID, sandbox.table("bronze_rows"))
    return sandbox.lake.silver.read()


def silver_dedup_by_brand(
    spark: SparkSession, snapshot: Snapshot, key_columns: Sequence[str] = BRAND_KEY
) -> DataFrame:
    """Deduplicate with brand in the key, so brands that share a barcode each keep their sales."""
    return silver.silver_rows(
        read_table(spark, snapshot, "bronze_rows"), silver.SilverRules(key_columns)
    )


def silver_text_cleanup(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Build silver from normalized text, so formatting variants of a key are deduplicated."""
    return _build_and_read_silver(
        Sandbox(spark, snapshot), silver.SilverRules(clean=True)
    )


def silver_file_replace(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Build silver with each re-sent file fully replacing its previous version."""
    return _build_and_read_silver(
        Sandbox(spark, snapshot), silver.SilverRules(whole_files=True)
    )


def _build_and_read_silver(sandbox: Sandbox, rules: silver.SilverRules) -> DataFrame:
    log.info(
        "silver: %s",
        silver.write_silver(sandbox.table("bronze_rows"), sandbox.lake.silver, rules),
    )
    return sandbox.lake.silver.read()


def silver_change_feed(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return the inserts and updates that merging bronze into silver would produce."""
    return history.change_feed(
        *read_tables(spark, snapshot, "silver_rows", "bronze_rows")
    )


def report_version_history(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return every version of each reported record with its validity period (SCD Type 2)."""
    return history.version_history(read_table(spark, snapshot, "bronze_rows"))


def silver_as_of(
    spark: SparkSession,
    snapshot: Snapshot,
    as_of: dt.datetime = dt.datetime(2026, 2, 16),
) -> DataFrame:
    """Return a point-in-time view of silver, for reproducing historical reports."""
    return history.read_silver_as_of(
        as_of, *read_tables(spark, snapshot, "bronze_rows", "silver_rows")
    )


def skewed_calendar_join(
    spark: SparkSession, snapshot: Snapshot, salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Join silver sales to the calendar dimension, salting the join key to handle date skew."""
    facts_df, calendar_df = read_tables(spark, snapshot, "silver_rows", "dim_date")
    return with_calendar(
        facts_df.select(*BUSINESS_KEY, "sale_units"), calendar_df, salt_buckets
    )


def gold_refresh(
    spark: SparkSession, snapshot: Snapshot, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Publish the nested gold table from silver and the four dimensions."""
    gold_path = Sandbox(spark, snapshot).path("gold")
    silver_root = table_path(snapshot, "silver_rows")
    gold.refresh_gold(
        spark, silver_root, dimension_paths(snapshot), gold_path, run_time
    )
    return gold.read_gold(spark, gold_path)


def gold_incremental_refresh(
    spark: SparkSession,
    snapshot: Snapshot,
    first_run_time: dt.datetime = dt.datetime(2026, 2, 2, 2),
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Publish gold, merge bronze into silver, then refresh only the affected gold dates."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_silver()
    refresh_args = (
        spark,
        sandbox.lake.silver.path,
        dimension_paths(snapshot),
        sandbox.path("gold"),
    )
    gold.refresh_gold(*refresh_args, first_run_time)
    merge_result = silver.merge_into_silver(
        sandbox.table("bronze_rows"), sandbox.lake.silver
    )
    gold.refresh_gold_dates(*refresh_args, merge_result.dates, run_time)
    return gold.read_gold(spark, sandbox.path("gold"))


def archive_files(
    spark: SparkSession,
    snapshot: Snapshot,
    run_date: dt.date = RUN_DATE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Archive pending workbooks and CSV files and return the outcome for each file."""
    sandbox = Sandbox(spark, snapshot)
    sandbox.restore_files("landing_files", "csv_files")
    return archive.archive_inputs(
        spark, sandbox.store.root, run_date, layout=layout
    ).outcomes.drop("detail")


def archive_resume_plan(
    spark: SparkSession,
    snapshot: Snapshot,
    run_date: dt.date = RUN_DATE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build a plan to resume an interrupted archive run, using only the object listing."""
    listing_df = read_table(spark, snapshot, "bucket_objects")
    plan_df = archive.build_archive_plan(
        listing_df, run_date, skip_existing=True, layout=layout
    ).drop("size_bytes")
    log.info("archive plan: %s", archive.totals_per_area(plan_df, "outcome", layout))
    return plan_df


def daily_run(
    spark: SparkSession,
    snapshot: Snapshot,
    run_date: dt.date = RUN_DATE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run the nightly pipeline; return gold control totals by date, country, brand and currency."""
    gold_df = _run_nightly_in_sandbox(
        Sandbox(spark, snapshot, layout), run_date, derive_market=True
    )
    grouped = gold_df.groupBy(
        "transaction_date.period_date",
        "geography.country_name",
        "product.brand",
        "currency.currency",
    )
    measures = ("units_sold", "stock_units", "sale_value")
    return grouped.agg(
        count("*").alias("row_count"),
        *[total(f"fact_value.{name}").alias(name) for name in measures],
    )


def gated_daily_run(
    spark: SparkSession,
    snapshot: Snapshot,
    run_date: dt.date = RUN_DATE,
    max_bad_share: float = 0.01,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run the nightly pipeline with the quality gate; count quarantined rows by date and brand."""
    sandbox = Sandbox(spark, snapshot, layout)
    gold_df = _run_nightly_in_sandbox(
        sandbox, run_date, max_bad_share=max_bad_share
    ).select(
        col("transaction_date.period_date").alias("date_reported"),
        col("tech_brand_name").alias("brand"),
        "fact_value.units_sold",
        "fact_value.stock_units",
        lit(True).alias("published"),
    )
    bronze_df = sandbox.lake.bronze.read()
    group_columns = ("date_reported", "brand")
    loaded_df = bronze_df.select(*group_columns, lit(True).alias("loaded"))
    accepted_df = sandbox.lake.without_held_loads(bronze_df).select(
        *group_columns, lit(True).alias("admitted")
    )
    combined_df = union_by_name(loaded_df, accepted_df, gold_df)
    return combined_df.groupBy(*group_columns).agg(
        count("loaded").alias("bronze_count"),
        (count("loaded") - count("admitted")).alias("held_count"),
        count("published").alias("gold_count"),
        *[total(name).alias(name) for name in ("units_sold", "stock_units")],
    )


def _run_nightly_in_sandbox(
    sandbox: Sandbox,
    run_date: dt.date,
    derive_market: bool = False,
    max_bad_share: float | None = None,
) -> DataFrame:
    """Populate the sandbox, run the nightly pipeline once and return the gold table."""
    spark = sandbox.spark
    gold_path = sandbox.path("gold")
    *_, sheets = run_concurrently(
        spark,
        lambda: sandbox.restore_files("landing_files", "csv_files"),
        sandbox.restore_bronze,
        lambda: sandbox.restore_silver(derive_market),
        lambda: read_brand_sheets(spark, sandbox.snapshot),
    )
    roots = (sandbox.store.root, sandbox.lake.root)
    table_paths = (dimension_paths(sandbox.snapshot), gold_path)
    options = {"max_bad_share": max_bad_share, "layout": sandbox.store.layout}
    run_nightly(spark, *roots, RUN_ID, run_date, sheets, *table_paths, **options)
    return gold.read_gold(spark, gold_path)


def run_lineage(
    spark: SparkSession,
    snapshot: Snapshot,
    run_dates: tuple[dt.date, ...] = RUN_DATES,
    layout: StoreLayout = SINGLE_ARCHIVE_LAYOUT,
) -> DataFrame:
    """Replay nightly runs as files arrive; return each loaded file's run, source and archive."""
    sandbox = Sandbox(spark, snapshot, layout)
    sheets = read_brand_sheets(spark, snapshot)
    dates = sorted(set(run_dates))
    roots = (sandbox.store.root, sandbox.lake.root)
    eligible_dates = [
        when(col("uploaded_at").cast("date") <= run_date, run_date)
        for run_date in dates
    ]
    ingestion_date = coalesce(*eligible_dates, lit(dates[-1]))
    for run_date in dates:
        file_dfs = map(sandbox.table, ("landing_files", "csv_files"))
        sandbox.upload(*[df.filter(ingestion_date == run_date) for df in file_dfs])
        run_nightly(
            spark, *roots, f"run_{run_date:%Y%m%d}", run_date, sheets, layout=layout
        )
    return build_run_lineage(sandbox.lake, layout)


def load_rollback(
    spark: SparkSession, snapshot: Snapshot, load_date: dt.date = dt.date(2026, 2, 16)
) -> DataFrame:
    """Roll back the loads from ``load_date`` and return silver with restored keys flagged."""
    sandbox = Sandbox(spark, snapshot)
    build_silver = partial(
        silver.write_silver, sandbox.table("bronze_rows"), sandbox.lake.silver
    )
    run_concurrently(spark, sandbox.restore_bronze, build_silver)
    rollback.roll_back_night(spark, sandbox.lake.root, RUN_ID, load_date)
    return rollback.with_restored_flag(sandbox.lake, load_date)
