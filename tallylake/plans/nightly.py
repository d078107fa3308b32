"""The nightly pipeline, from landed workbooks to published gold and archived inputs."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from tallylake.functions import paths
from tallylake.functions.dates import utc_now
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.plans.archive import archive_inputs
from tallylake.plans.backlog import Backlog
from tallylake.plans.bronze import FOLDER_STEP, load_bronze
from tallylake.plans.convert import convert_workbooks
from tallylake.plans.gold import refresh_gold, refresh_gold_dates
from tallylake.plans.lake import Lake
from tallylake.plans.silver import SilverRules, merge_into_silver
from tallylake.quality.gates import validate_new_loads
from tallylake.session import run_concurrently
from tallylake.settings import BrandSheets
from tallylake.sources.store import FileStore
from tallylake.sources.tables import Counts
from tallylake.sources.warehouse import PARQUET, Warehouse


def run_nightly(
    spark: SparkSession,
    store_root: str,
    lake_root: str,
    run_id: str,
    run_date: dt.date,
    sheets: BrandSheets,
    dimension_tables: Mapping[str, str] | None = None,
    gold_target: str | None = None,
    warehouse: Warehouse = PARQUET,
    incremental: bool = False,
    rules: SilverRules = SilverRules(),
    max_bad_share: float | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> dict[str, Counts]:
    """Run the convert, load, merge, publish and archive stages, stopping at the first failure.

    Each stage's counts and outcome are written to the lake's run log. Inputs are archived only
    after gold is published, so any failure can be recovered from by rerunning.

    Only dates whose bronze data changed since the last nightly run are merged, regardless of which
    job loaded them. If ``max_bad_share`` is set, the quality gate validates all new loads first;
    failed loads stay in bronze and do not stop the run.

    By default gold is fully refreshed, which picks up dimension changes. With ``incremental``, only
    the merged dates are rebuilt. The gold stage is skipped if ``gold_target`` is not set.
    """
    store = FileStore(spark, store_root, layout)
    lake = Lake(spark, lake_root)
    lake.bronze.recover()
    lake.silver.recover()
    backlog = Backlog(lake, f"{rules}, gated={max_bad_share is not None}")
    stage_counts = {}

    # List each area before reading it, so late-arriving files are not archived unprocessed.
    initial_files = store.listing(layout.landing, layout.transformed)
    convert = partial(
        convert_workbooks,
        spark,
        store_root,
        sheets,
        listing=initial_files,
        layout=layout,
    )
    convert_report, latest_load_time = run_concurrently(
        spark,
        lambda: lake.file_stage(run_id, run_date, "convert", convert),
        backlog.newest_load,
    )
    stage_counts["convert"] = convert_report.counts

    # Keep load times increasing so the new load takes precedence despite earlier clock skew.
    load_time = max(utc_now(), latest_load_time + FOLDER_STEP)
    transformed_files = store.listing(layout.transformed)
    stage_counts["bronze"] = load_bronze(
        spark,
        store_root,
        lake_root,
        run_id,
        sheets,
        load_time,
        transformed_files,
        layout=layout,
    )

    changed_dates = backlog.changed_dates()
    if max_bad_share is not None:
        with lake.stage(run_id, "gate") as stage_counts["gate"]:
            stage_counts["gate"].update(
                validate_new_loads(lake, run_id, changed_dates, max_bad_share)
            )

    with lake.stage(run_id, "silver") as stage_counts["silver"]:
        # A resubmitted file must be compared with its earlier versions, and a previously rejected
        # load may have passed the quality gate since.
        needs_all_loads = rules.whole_files or lake.verdicts.folder.exists()
        bronze_df = (
            lake.bronze.read(changed_dates)
            if needs_all_loads
            else backlog.unmerged_rows(changed_dates)
        )
        accepted_df = lake.without_held_loads(bronze_df)
        stage_counts["silver"].update(
            merge_into_silver(accepted_df, lake.silver, rules).counts
        )

    if gold_target:
        with lake.stage(run_id, "gold") as stage_counts["gold"]:
            refresh_args = spark, lake.silver.path, dimension_tables, gold_target
            refresh = (
                partial(refresh_gold_dates, dates=changed_dates)
                if incremental
                else refresh_gold
            )
            stage_counts["gold"].update(refresh(*refresh_args, warehouse=warehouse))
    backlog.settle(load_time + FOLDER_STEP * len(sheets.folders))

    processed_files = initial_files.filter(paths.is_under(layout.landing)).union(
        transformed_files
    )
    archive = partial(
        archive_inputs,
        spark,
        store_root,
        run_date,
        listing=processed_files,
        layout=layout,
    )
    stage_counts["archive"] = lake.file_stage(
        run_id, run_date, "archive", archive
    ).counts
    return stage_counts
