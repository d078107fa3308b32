"""Deduplicate bronze into silver by business key, using partition overwrites or upserts."""

import datetime as dt
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallylake.errors import NoInputError
from tallylake.functions.codes import market_of
from tallylake.functions.measures import total
from tallylake.functions.text import clean_code, clean_text
from tallylake.operators.dedup import keep_latest_by_date, keep_latest_lines
from tallylake.operators.joins import lookup_join, split_by_match
from tallylake.operators.layout import (
    DateSizes,
    as_they_are,
    has_enough_rows_for_files,
    count_rows_per_date,
)
from tallylake.plans.lake import Lake
from tallylake.schemas import (
    BUSINESS_KEY,
    LOADED_LINE_SCHEMA,
    PRECEDENCE,
    SILVER_SCHEMA,
)
from tallylake.scratch import materialize
from tallylake.session import small_tasks
from tallylake.sources.folders import read_brand_folders
from tallylake.sources.tables import Counts, Table

_FREE_TEXT_COLUMNS = ("brand", "model")
_CODE_COLUMNS = ("currency", "distributor_code", "retailer_code", "store_code")
_FILE_KEY = ["brand_folder", "file_name"]
_DELIVERY_KEY = ["distributor_code", "date_reported"]
_ACTIVE_FIRST_PRECEDENCE = ["in_force", *PRECEDENCE]


@dataclass(frozen=True)
class SilverRules:
    """Rules for deduplicating bronze rows into silver.

    ``key``: the columns that uniquely identify a row; must include the report date.
    ``clean``: normalize text first, so formatting variants of a key are deduplicated.
    ``whole_files``: a re-sent file fully replaces its previous version, so rows omitted from
    the corrected file are deleted.
    """

    key: Sequence[str] = BUSINESS_KEY
    clean: bool = False
    whole_files: bool = False

    def __post_init__(self):
        if "date_reported" not in self.key:
            raise ValueError(
                "silver is rebuilt by date, so its key must hold date_reported"
            )


@dataclass(frozen=True)
class MergeResult:
    """The date partitions rewritten by a merge, and counts of inserted, replaced and kept keys."""

    dates: list[dt.date | None]
    counts: Counts


def with_market_code(df: DataFrame) -> DataFrame:
    """Derive market_code from the distributor code."""
    return df.withColumn("market_code", market_of("distributor_code"))


def clean_text_columns(bronze: DataFrame) -> DataFrame:
    """Remove non-printing characters and extra whitespace, and uppercase the code columns."""
    text_exprs = {name: clean_text(name) for name in _FREE_TEXT_COLUMNS}
    return bronze.withColumns(
        text_exprs | {name: clean_code(name) for name in _CODE_COLUMNS}
    )


def silver_rows(bronze: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Deduplicate bronze rows and project them to the silver schema."""
    latest_df = keep_latest_lines(
        _candidates(bronze, rules), rules.key, _ACTIVE_FIRST_PRECEDENCE
    )
    return with_market_code(latest_df).filter("in_force").select(SILVER_SCHEMA.names)


def _candidates(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Prepare bronze rows for deduplication, flagging active rows with ``in_force``."""
    is_active = lit(True)
    if rules.whole_files:
        last_loads_df = bronze.groupBy(_FILE_KEY).agg(
            F.max("load_timestamp").alias("last_load")
        )
        bronze = lookup_join(bronze, materialize(last_loads_df), _FILE_KEY)
        is_active = col("load_timestamp") == col("last_load")
    candidates_df = bronze.select(
        *LOADED_LINE_SCHEMA.names, is_active.alias("in_force")
    )
    return clean_text_columns(candidates_df) if rules.clean else candidates_df


def write_silver(
    bronze: DataFrame, silver: Table, rules: SilverRules = SilverRules()
) -> Counts:
    """Overwrite the silver partitions for the dates in ``bronze``, using only those bronze rows."""
    candidates_df = _candidates(bronze, rules)
    rows_per_date = count_rows_per_date(bronze)
    observation = Observation()
    latest_df = keep_latest_by_date(
        candidates_df,
        rows_per_date,
        rules.key,
        _ACTIVE_FIRST_PRECEDENCE,
        bronze_rows=count("*"),
    )
    observed_df = with_market_code(latest_df).observe(
        observation,
        total("bronze_rows").alias("bronze_rows"),
        count_if(~col("in_force")).alias("withdrawn_keys"),
    )
    return {
        **silver.overwrite_partitions(observed_df.filter("in_force"), as_they_are),
        **observation.get,
    }


def build_silver(
    spark: SparkSession,
    lake_root: str,
    run_id: str,
    report_date: dt.date | None = None,
    rules: SilverRules = SilverRules(),
    brand_folders: Sequence[str] = (),
) -> Counts:
    """Rebuild silver for all brands, for every date in bronze or a single ``report_date``.

    Brands without rows are skipped. If all are empty, the job fails before writing.
    ``brand_folders`` lists external bronze folders to read instead of the lake's bronze table.
    """
    lake = Lake(spark, lake_root)
    dates = [report_date] if report_date else None
    with lake.stage(run_id, "silver") as counts:
        if brand_folders:
            bronze = read_brand_folders(spark, brand_folders, dates)
        else:
            bronze = lake.without_held_loads(lake.bronze.read(dates))
        if bronze.isEmpty():
            raise NoInputError(f"bronze has no rows for {report_date or 'any date'}")
        counts.update(write_silver(bronze, lake.silver, rules))
    return counts


def merge_into_silver(
    bronze: DataFrame,
    silver: Table,
    rules: SilverRules = SilverRules(),
    delete_spec: tuple[DateSizes, Column] | None = None,
) -> MergeResult:
    """Upsert bronze rows into silver by key, reading and writing only the affected dates, once.

    The highest-precedence row for each key is kept, whether existing or incoming, so merges are
    idempotent and can be split or reordered. With ``whole_files``, however, ``bronze`` must contain
    every load of its files. ``delete_spec`` is a (dates, predicate) pair: those dates are included
    in the merge, and existing rows that match the predicate are deleted first.

    In large partitions, only the (distributor, date) deliveries present in ``bronze`` are shuffled.
    The other existing rows are already unique by key and are copied without a shuffle.
    """
    silver.recover()
    rows_per_date = count_rows_per_date(bronze) + Counter(
        delete_spec[0] if delete_spec else {}
    )
    existing_df = silver.read(rows_per_date)
    files_per_date = Counter(
        path.split("/")[-2].partition("=")[2] for path in existing_df.inputFiles()
    )
    existing_rows_per_date = (
        count_rows_per_date(existing_df) if files_per_date else Counter()
    )
    if delete_spec:
        existing_df = existing_df.filter(~delete_spec[1])
    if rules.whole_files:
        superseded_df = materialize(_superseded_versions(bronze))
        bronze = lookup_join(bronze, superseded_df, superseded_df.columns, "anti")
        existing_df = lookup_join(
            existing_df, superseded_df, ["file_name", "load_timestamp"], "anti"
        )

    def prepare_rows(df: DataFrame, is_stored: bool) -> DataFrame:
        df = df.select(*LOADED_LINE_SCHEMA.names, lit(is_stored).alias("is_stored"))
        return clean_text_columns(df) if rules.clean else df

    # Merges add files to a partition, so repartition any date whose files have become too small.
    large_dates = [
        day
        for day, row_count in existing_rows_per_date.items()
        if has_enough_rows_for_files(row_count, files_per_date[str(day)])
    ]
    affected_df, unaffected_df = _split_stored(existing_df, bronze, large_dates, rules)
    if unaffected_df is not None:
        existing_rows_per_date = count_rows_per_date(affected_df)
    combined_df = prepare_rows(affected_df, True).union(prepare_rows(bronze, False))
    merged_df = keep_latest_by_date(
        combined_df,
        rows_per_date + existing_rows_per_date,
        rules.key,
        PRECEDENCE,
        had_row=F.max("is_stored"),
    )
    if unaffected_df is not None:
        merged_df = merged_df.union(
            prepare_rows(unaffected_df, True).withColumn("had_row", lit(True))
        )
    metrics = {
        "inserted": count_if(~col("had_row")),
        "replaced": count_if(col("had_row") & ~col("is_stored")),
        "kept": count_if("is_stored"),
    }
    with small_tasks(silver.spark):
        counts = silver.rewrite_partitions(
            with_market_code(merged_df), as_they_are, rows_per_date, **metrics
        )
    return MergeResult(list(rows_per_date), {**counts, "dates": len(rows_per_date)})


def _split_stored(
    existing_df: DataFrame,
    bronze: DataFrame,
    dates: Sequence[dt.date],
    rules: SilverRules,
) -> tuple[DataFrame, DataFrame | None]:
    """Split existing rows into possible key conflicts and conflict-free rows in ``dates``."""
    # Text normalization or a shorter key can turn two existing rows into duplicates.
    if not dates or rules.clean or not set(rules.key) >= set(BUSINESS_KEY):
        return existing_df, None
    date_filter = col("date_reported").isin(dates).eqNullSafe(True)
    matched_df, unmatched_df = split_by_match(
        existing_df.filter(date_filter), bronze.filter(date_filter), _DELIVERY_KEY
    )
    return existing_df.filter(~date_filter).union(matched_df), unmatched_df


def _superseded_versions(bronze: DataFrame) -> DataFrame:
    """Return all but the latest load of each file."""
    versions_df = bronze.select(*_FILE_KEY, "load_timestamp").distinct()
    last_load_time = F.max("load_timestamp").over(Window.partitionBy(_FILE_KEY))
    return (
        versions_df.withColumn("last", last_load_time)
        .filter("load_timestamp < last")
        .drop("last")
    )


def upsert_silver(
    spark: SparkSession,
    lake_root: str,
    run_id: str,
    bronze: DataFrame | None = None,
    rules: SilverRules = SilverRules(),
) -> MergeResult:
    """Upsert ``bronze`` into silver, defaulting to all bronze rows that are not quarantined.

    The counts also include ``untouched``, the number of unchanged keys in the whole table.
    """
    lake = Lake(spark, lake_root)
    with lake.stage(run_id, "silver") as counts:
        if bronze is None:
            bronze = lake.without_held_loads(lake.bronze.read())
        merge_result = merge_into_silver(bronze, lake.silver, rules)
        counts.update(merge_result.counts)
        counts["untouched"] = (
            lake.silver.read().count() - counts["inserted"] - counts["replaced"]
        )
    return MergeResult(merge_result.dates, counts)
