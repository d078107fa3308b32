"""Convert landed workbooks to one CSV file per brand sheet, or to a table of raw string rows."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallylake.functions import paths
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import null_safe_join, fits_broadcast, flag_matches
from tallylake.operators.layout import as_they_are
from tallylake.plans.file_report import (
    FAILED,
    FileReport,
    finalize_report,
    outcome_counts,
)
from tallylake.schemas import REPORT_COLUMNS
from tallylake.scratch import materialize
from tallylake.settings import BrandSheets
from tallylake.sources import workbooks
from tallylake.sources.store import FileStore
from tallylake.sources.tables import PublishedTable

_SHEET_KEY = ["file_path", "sheet"]


@dataclass(frozen=True)
class Extraction(FileReport):
    """A file report that also includes the persisted workbook rows and read errors."""

    rows: DataFrame
    errors: DataFrame


def convert_workbooks(
    spark: SparkSession,
    store_root: str,
    sheets: BrandSheets,
    country: str | None = None,
    run_date: dt.date | None = None,
    skip_existing: bool = True,
    listing: DataFrame | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> FileReport:
    """Write each brand sheet of each landed workbook to ``transformed/<folder>/<name>.csv``.

    ``country`` and ``run_date`` narrow the run to one landing folder and to names with that date.
    The report has a row per sheet, with its dest_path, row_count and status: 'written', 'exists',
    'unmapped' or 'unreadable'. Damaged input is logged and passed over. A file that cannot be
    fetched or written fails the job, but only after all others are done. A fresh ``listing`` of
    the landing and transformed areas saves taking another.
    """
    store = FileStore(spark, store_root)
    if listing is None:
        listing = store.listing(layout.landing, layout.transformed)
    landed_files = listing.filter(layout.is_convertible())
    if country:
        landed_files = landed_files.filter(layout.is_of_country(country))
    if run_date:
        landed_files = landed_files.filter(paths.file_name_contains_date(run_date))

    # Parse once and materialize, so planning shuffles only metadata and a retried write cannot
    # mistake its own earlier output for an existing file.
    parsed_df = workbooks.read_sheets(
        store.fetch(landed_files), sheets.names, as_csv=True
    )
    parsed_df = materialize(
        parsed_df.filter(
            col("sheet").isNull() | col("sheet").isin(sheets.names)
        ).withColumn(
            "dest_path",
            layout.csv_path(sheets.folder_column("sheet"), layout.csv_name()),
        )
    )
    existing_files = listing.filter(
        paths.is_under(layout.transformed) & lit(skip_existing)
    )
    plan_df = materialize(_plan_conversion(parsed_df.drop("content"), existing_files))

    # Few sheets are skipped, so anti-joining on them avoids shuffling the sheet contents.
    skipped_df = plan_df.filter(col("status") == "exists").select(_SHEET_KEY)
    skipped_df = skipped_df if fits_broadcast(skipped_df) else materialize(skipped_df)
    to_write_df = filter_not_null(parsed_df, "dest_path", "row_count").join(
        skipped_df, _SHEET_KEY, "anti"
    )
    write_results = store.write(to_write_df.select("dest_path", "content"))
    outcomes = _with_failures(plan_df, filter_not_null(write_results, "error"))
    has_line_breaks = (col("status") == "written") & col("detail").isNotNull()
    count_labels = array_compact(
        array("status", when(has_line_breaks, "with_line_breaks"))
    )
    counts = outcome_counts(
        outcomes.select(explode(count_labels).alias("tally")), "tally"
    )
    return finalize_report("convert", outcomes, {"written": 0, **counts})


def _with_failures(plan_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Update the plan with write failures, skipping the join in the usual case of no failures."""
    if failures_df.isEmpty():
        return plan_df
    failures_df = failures_df.withColumn("status", lit("written"))
    has_error = col("error").isNotNull()
    return null_safe_join(plan_df, failures_df, ["dest_path", "status"]).select(
        *_SHEET_KEY,
        "dest_path",
        when(has_error, FAILED).otherwise(col("status")).alias("status"),
        when(~has_error, col("row_count")).alias("row_count"),
        coalesce("error", "detail").alias("detail"),
    )


def _plan_conversion(parsed_df: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Assign each sheet a status. If sheets share an unused dest_path, select the first by name."""
    selected_sheets = (
        filter_not_null(parsed_df, "dest_path", "row_count")
        .groupBy("dest_path")
        .agg(F.min(struct(*_SHEET_KEY)).alias("first"))
        .join(
            existing_files.select(col("file_path").alias("dest_path")),
            "dest_path",
            "anti",
        )
        .select("first.*")
    )
    status = (
        when(col("problem") == workbooks.NOT_FETCHED, FAILED)
        .when(col("problem").isNotNull(), "unreadable")
        .when(col("dest_path").isNull(), "unmapped")
        .when(col("wins"), "written")
        .otherwise("exists")
    )
    unmapped_detail = when(col("dest_path").isNull(), "the sheet has no folder")
    return flag_matches(parsed_df, selected_sheets, _SHEET_KEY, "wins").select(
        *_SHEET_KEY,
        "dest_path",
        status.alias("status"),
        when(col("wins"), col("row_count")).alias("row_count"),
        coalesce("detail", unmapped_detail).alias("detail"),
    )


def extract_workbook_rows(
    spark: SparkSession,
    store_root: str,
    sheets: BrandSheets,
    target: str,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> Extraction:
    """Persist the rows of all landed brand sheets as strings, along with any read errors.

    Both are produced in a single pass over the workbooks and written to the ``kind=rows`` and
    ``kind=errors`` partitions of ``target``.
    """
    store = FileStore(spark, store_root)
    landed_files = store.listing(layout.landing).filter(layout.is_convertible())
    parsed_df = workbooks.read_rows(store.fetch(landed_files), sheets.names).withColumn(
        "kind", when(col("problem").isNull(), "rows").otherwise("errors")
    )
    table = PublishedTable(spark, target, parsed_df.schema, ("kind",))
    counts = table.replace(
        parsed_df,
        as_they_are,
        lines=count("row_num"),
        unreadable=count_if(col("problem") != workbooks.NOT_FETCHED),
        **{FAILED: count_if(col("problem") == workbooks.NOT_FETCHED)},
    )
    stored_df = table.read()
    errors_df = stored_df.filter(col("kind") == "errors").select(
        workbooks.SHEET_SCHEMA.names
    )
    report = finalize_report(
        "extract", errors_df.withColumnRenamed("problem", "status"), counts
    )
    rows_df = stored_df.filter(col("kind") == "rows").select(
        *_SHEET_KEY, "row_num", *REPORT_COLUMNS
    )
    return Extraction(report.outcomes, report.counts, rows_df, errors_df)
