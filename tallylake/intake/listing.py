"""Intake checks that use only the file store listing, without reading file contents."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    upper,
    when,
)

from tallylake.functions import paths
from tallylake.functions.codes import market_of
from tallylake.functions.dates import (
    extract_date_string,
    parse_iso_date,
    report_date_of,
)
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.conform import union_by_name, filter_not_null
from tallylake.operators.dedup import keep_latest
from tallylake.operators.joins import null_safe_join, flag_matches
from tallylake.settings import BrandSheets


def build_manifest(
    listing: DataFrame,
    country: str,
    run_date: dt.date,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """List a run's input files, flagging whether each matches the country and run-date filters."""
    return listing.filter(layout.is_run_input() & layout.is_filed()).select(
        "file_path",
        layout.area().alias("area"),
        layout.part(0).alias("folder"),
        paths.file_name().alias("file_name"),
        "size_bytes",
        "uploaded_at",
        layout.is_of_country(country).alias("in_country"),
        paths.file_name_contains_date(run_date).alias("in_run_date"),
    )


def find_pending_conversions(
    listing: DataFrame, sheets: BrandSheets, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the candidate CSV outputs of landed workbooks that do not exist yet.

    ``claimants`` > 1 means that workbooks with the same name would collide on a destination path.
    """
    candidates = listing.filter(layout.is_convertible()).select(
        "file_path",
        explode(lit(sheets.names).cast("array<string>")).alias("sheet"),
        layout.part(0).alias("country"),
    )
    dest_path = layout.csv_path(sheets.folder_column("sheet"), layout.csv_name())
    conversions = filter_not_null(
        candidates.withColumn("dest_path", dest_path), "dest_path"
    )
    missing_outputs = (
        conversions.groupBy("dest_path")
        .agg(count("*").alias("claimants"))
        .join(_get_pending_paths(listing, "dest_path", layout), "dest_path", "anti")
    )
    return null_safe_join(conversions, missing_outputs, ["dest_path"], "inner")


def find_misfiled_workbooks(
    listing: DataFrame, market_rates: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per folder, name or tag problem in each landed or archived workbook.

    'folder': the folder does not match the sender's market. 'name_date': no valid date in the name.
    'untagged': an upload tag is missing. 'tag_mismatch': a tag does not match the file name.
    """
    folder = when(
        paths.is_under(layout.landing) & (layout.depth() >= 2), layout.part(0)
    ).when(
        paths.is_under(layout.landing_archive) & (layout.depth() >= 3), layout.part(1)
    )
    sender = regexp_extract(paths.file_name(), r"\A[^_.]*", 0)
    workbooks = listing.filter(layout.is_workbook()).withColumns(
        {"folder": folder, "sender": sender}
    )
    workbooks = filter_not_null(workbooks, "folder").withColumns(
        {"prefix": market_of("sender"), "upper_folder": upper("folder")}
    )
    markets = market_rates.select(
        "prefix", upper("folder").alias("upper_folder")
    ).distinct()
    workbooks = flag_matches(workbooks, markets, markets.columns, "in_own_folder")

    run_date, country, distributor = (
        col("tags")[tag] for tag in ("run_date", "country", "distributor")
    )
    checks = {
        "folder": ~col("in_own_folder"),
        "name_date": report_date_of(paths.file_name()).isNull(),
        "untagged": run_date.isNull() | country.isNull() | distributor.isNull(),
        "tag_mismatch": (distributor != col("sender"))
        | (run_date != extract_date_string(paths.file_name())),
    }
    problems = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return workbooks.select(
        "file_path", explode(problems).alias("problem"), "folder", "sender"
    )


def build_replay_list(
    listing: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest archived copy of each CSV, with its restore path for rebuilding bronze."""
    in_archive = paths.is_under(layout.transformed_archive) & (layout.depth() == 3)
    archived = listing.filter(
        in_archive & col("file_path").endswith(layout.csv_extension)
    ).select(
        layout.part(1).alias("folder"),
        paths.file_name().alias("file_name"),
        "file_path",
        parse_iso_date(layout.part(0)).alias("archived_on"),
        "size_bytes",
    )
    archived = filter_not_null(archived, "archived_on")
    latest = keep_latest(
        archived, ["folder", "file_name"], ["archived_on"], copies=count("*")
    )
    latest = latest.withColumn("restore_path", layout.csv_path("folder", "file_name"))
    existing_paths = _get_pending_paths(listing, "restore_path", layout)
    return flag_matches(latest, existing_paths, ["restore_path"], "occupied")


def find_lost_deliveries(
    listing: DataFrame, *layers: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return archived workbooks with no rows in any layer, and the stage where each was lost."""
    loaded = union_by_name(
        *[df.select(col("file_name").alias("csv_name")) for df in layers]
    )
    converted = (
        listing.filter(paths.is_under(layout.transformed, layout.transformed_archive))
        .groupBy(paths.file_name().alias("csv_name"))
        .agg(count("*").alias("csv_count"))
    )
    archived = listing.filter(
        paths.is_under(layout.landing_archive) & layout.is_workbook()
    )
    archived = archived.withColumn("csv_name", layout.csv_name())
    not_loaded = null_safe_join(archived, loaded.distinct(), ["csv_name"], "anti")
    return null_safe_join(not_loaded, converted, ["csv_name"]).select(
        "file_path",
        "csv_name",
        when(col("csv_count") > 0, "no_rows").otherwise("not_converted").alias("stage"),
        coalesce("csv_count", lit(0)).alias("csv_count"),
        "uploaded_at",
    )


def _get_pending_paths(
    listing: DataFrame, output_col: str, layout: StoreLayout
) -> DataFrame:
    pending = listing.filter(paths.is_under(layout.transformed))
    return pending.select(col("file_path").alias(output_col))
