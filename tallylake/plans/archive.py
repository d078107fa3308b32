"""Archive processed files in dated folders so the next run skips them, and restore them."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallylake.functions import paths
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.intake.listing import build_replay_list
from tallylake.operators.conform import filter_not_null
from tallylake.operators.joins import flag_matches
from tallylake.plans.file_report import (
    FAILED,
    FileReport,
    finalize_report,
    outcome_counts,
)
from tallylake.scratch import materialize
from tallylake.sources.store import FileStore
from tallylake.sources.tables import Counts


def build_archive_plan(
    listing: DataFrame,
    day: dt.date,
    skip_existing: bool = False,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the area, dest_path for ``day``, and planned outcome of each input file in a listing.

    The outcome is 'move', 'bad_path' for a file outside any folder, or, with ``skip_existing``,
    'skip' if the destination already exists in the listing.
    """
    inputs = listing.filter(layout.is_run_input()).select(
        "file_path",
        layout.area().alias("area"),
        layout.archive_path(day).alias("dest_path"),
        "size_bytes",
    )
    outcome = when(col("dest_path").isNull(), "bad_path")
    if skip_existing:
        archived = listing.filter(paths.is_under(*layout.day_archives(day)))
        destinations = archived.select(col("file_path").alias("dest_path"))
        inputs = flag_matches(inputs, destinations, ["dest_path"], "archived")
        outcome = outcome.when(col("archived"), "skip")
    return inputs.withColumn("outcome", outcome.otherwise("move")).drop("archived")


def totals_per_area(
    files: DataFrame, outcome_column: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> Counts:
    """Count files by area and outcome, plus a total per area that includes skipped files."""
    counts = outcome_counts(files, "area", outcome_column)
    area_totals = {
        f"{area}.listed": sum(
            n for name, n in counts.items() if name.rpartition(".")[0] == area
        )
        for area in (layout.landing, layout.transformed)
    }
    return area_totals | counts


def archive_inputs(
    spark: SparkSession,
    store_root: str,
    day: dt.date,
    skip_existing: bool = False,
    run_date: dt.date | None = None,
    listing: DataFrame | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> FileReport:
    """Move the input files to ``<the area's archive>/<day>/<folder>/``.

    An existing destination is overwritten unless ``skip_existing`` is set, which keeps both files.
    ``run_date`` limits the job to file names containing that date. Pass a ``listing`` taken before
    processing to leave later uploads for the next run. A failed move fails the job, but only
    after all other files have been moved.
    """
    store = FileStore(spark, store_root)
    if listing is None:
        listing = store.listing(layout.landing, layout.transformed)
    if run_date:
        listing = listing.filter(paths.file_name_contains_date(run_date))
    if skip_existing:
        listing = listing.union(store.listing(*layout.day_archives(day)))
    plan = build_archive_plan(listing, day, skip_existing, layout)

    should_move = col("outcome") == "move"
    failures = filter_not_null(
        store.move(plan.filter(should_move), "dest_path"), "error"
    )
    status = (
        when(col("error").isNotNull(), FAILED)
        .when(should_move, "moved")
        .otherwise("skipped")
    )
    outcomes = plan.join(failures, "file_path", "left").select(
        "file_path",
        "area",
        status.alias("status"),
        "dest_path",
        "size_bytes",
        col("error").alias("detail"),
    )
    return finalize_report(
        "archive", outcomes, totals_per_area(outcomes, "status", layout)
    )


def restore_csv_files(
    spark: SparkSession, store_root: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> FileReport:
    """Copy the latest archived version of every CSV file back to its brand folder.

    The next load can then rebuild a lost bronze table. The archive is not modified. A pending file
    with the same name is not overwritten and is reported as 'occupied'.
    """
    store = FileStore(spark, store_root)
    plan = materialize(
        build_replay_list(
            store.listing(layout.transformed, layout.transformed_archive), layout
        )
    )
    failures = filter_not_null(
        store.copy(plan.filter(~col("occupied")), "restore_path"), "error"
    )
    status = when(col("error").isNotNull(), FAILED).when(col("occupied"), "occupied")
    outcomes = plan.join(failures, "file_path", "left").select(
        "file_path",
        "restore_path",
        status.otherwise("restored").alias("status"),
        col("error").alias("detail"),
    )
    return finalize_report("restore", outcomes, outcome_counts(outcomes, "status"))
