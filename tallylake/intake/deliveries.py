"""Distributor reporting reliability, measured from the loaded rows."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lead,
    lit,
    struct,
)

from tallylake.functions.codes import is_distributor_code
from tallylake.functions.hashing import row_hash
from tallylake.operators.conform import union_by_name, filter_not_null
from tallylake.operators.joins import null_safe_join
from tallylake.schemas import REPORT_COLUMNS

_DELIVERY_KEY = ["distributor_code", "date_reported"]
_FILE_LOAD_KEY = ["brand_folder", "file_name", "load_timestamp", "date_reported"]


def summarise_lateness(*layer_dfs: DataFrame) -> DataFrame:
    """Summarise late and resent daily reports per distributor, with mean and max days late.

    A report is due the day after its report date. Its arrival date is the date of its first load.
    """
    load_date = col("load_timestamp").cast("date")
    deliveries_df = (
        filter_not_null(union_by_name(*layer_dfs), *_DELIVERY_KEY)
        .groupBy(_DELIVERY_KEY)
        .agg(F.min(load_date).alias("arrival"), F.max(load_date).alias("last_load"))
    )
    days_late = greatest(datediff("arrival", "date_reported") - 1, lit(0))
    return deliveries_df.groupBy("distributor_code").agg(
        count("*").alias("deliveries"),
        count_if(days_late > 0).alias("late_deliveries"),
        count_if(col("last_load") > col("arrival")).alias("resent_deliveries"),
        avg(days_late).alias("mean_days_late"),
        F.max(days_late).alias("max_days_late"),
    )


def find_delivery_gaps(*layer_dfs: DataFrame, last_due: dt.date) -> DataFrame:
    """Find date ranges with no report, from each distributor's first report through ``last_due``.

    Malformed distributor codes are treated as typos, so no reports are expected for them.
    """
    report_dates_df = (
        union_by_name(*layer_dfs)
        .filter(col("date_reported") <= last_due)
        .select(_DELIVERY_KEY)
        .distinct()
        .filter(is_distributor_code("distributor_code"))
    )
    window = Window.partitionBy("distributor_code").orderBy("date_reported")
    gap_end = coalesce(lead("date_reported").over(window) - 1, lit(last_due))
    candidate_gaps_df = report_dates_df.select(
        "distributor_code",
        (col("date_reported") + 1).alias("gap_start"),
        gap_end.alias("gap_end"),
    )
    return candidate_gaps_df.filter(col("gap_start") <= col("gap_end")).withColumns(
        {
            "missing_days": datediff("gap_end", "gap_start") + 1,
            "still_open": col("gap_end") == last_due,
        }
    )


def find_stale_files(bronze_df: DataFrame) -> DataFrame:
    """Find file loads with the same set of lines as an earlier-dated report in their brand folder.

    Each load is fingerprinted by its distinct line count and an order-independent 128-bit digest.
    Grouping by fingerprint finds duplicates without collecting a file into a single task or
    comparing files pairwise.
    """
    hash_cols = [
        row_hash(REPORT_COLUMNS, seed).alias(f"digest_{seed}") for seed in (1, 2)
    ]
    lines_df = (
        filter_not_null(bronze_df, "date_reported")
        .select(*_FILE_LOAD_KEY, *hash_cols)
        .distinct()
    )
    loads_df = lines_df.groupBy(_FILE_LOAD_KEY).agg(
        count("*").alias("line_count"),
        bit_xor("digest_1").alias("digest_1"),
        bit_xor("digest_2").alias("digest_2"),
    )
    content_key = ["brand_folder", "line_count", "digest_1", "digest_2"]
    earliest_report = F.min(struct("date_reported", "file_name")).alias("original")
    return (
        null_safe_join(
            loads_df, loads_df.groupBy(content_key).agg(earliest_report), content_key
        )
        .filter(col("original.date_reported") < col("date_reported"))
        .select(
            *_FILE_LOAD_KEY,
            col("original.date_reported").alias("original_date"),
            col("original.file_name").alias("original_file"),
            "line_count",
        )
    )
