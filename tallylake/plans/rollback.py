"""Roll back a bad nightly load from bronze and silver."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.functions.dates import timestamp_literal
from tallylake.operators.joins import null_safe_join, flag_matches
from tallylake.operators.layout import (
    DateSizes,
    bounded_partitioner,
    count_rows_per_date,
)
from tallylake.plans.lake import Lake
from tallylake.plans.silver import SilverRules, merge_into_silver
from tallylake.sources.tables import Counts


def roll_back_night(
    spark: SparkSession,
    lake_root: str,
    run_id: str,
    load_date: dt.date,
    rules: SilverRules = SilverRules(),
) -> Counts:
    """Move all rows loaded on ``load_date`` from bronze and silver to ``Lake.withdrawn``.

    Each affected silver key is ``restored`` from its latest remaining bronze row, or ``removed``
    if there is none. Only the affected date partitions are rewritten. Bronze is updated last, so
    an interrupted job can be completed by rerunning it; further reruns are no-ops.
    Counts cover the entire rollback. Gold picks up the changes on its next refresh.
    """
    lake = Lake(spark, lake_root)
    with lake.stage(run_id, "rollback") as counts:
        lake.bronze.recover()
        lake.silver.recover()
        if rows_per_date := count_rows_per_date(
            lake.bronze.read().filter(_loaded_on(load_date))
        ):
            _move_to_withdrawn(lake, load_date, rows_per_date, rules)

        withdrawn_df = lake.withdrawn(load_date).silver.read()
        keys_per_date = count_rows_per_date(withdrawn_df)
        counts["rewritten_dates"] = len(rows_per_date)
        counts["withdrawn_rows"] = lake.withdrawn(load_date).bronze.read().count()
        counts["restored"] = null_safe_join(
            withdrawn_df, lake.silver.read(keys_per_date), rules.key, "semi"
        ).count()
        counts["removed"] = keys_per_date.total() - counts["restored"]
    return counts


def _move_to_withdrawn(
    lake: Lake, load_date: dt.date, rows_per_date: DateSizes, rules: SilverRules
) -> None:
    bronze_df = lake.bronze.read(rows_per_date)
    withdrawn = lake.withdrawn(load_date)
    is_bad_load = _loaded_on(load_date)
    last_load_time = (
        bronze_df.filter(is_bad_load).agg(F.max("load_timestamp")).first()[0]
    )
    idempotency_key = f"{last_load_time:%H%M%S%f}"
    withdrawn.bronze.append_once(
        bronze_df.filter(is_bad_load),
        idempotency_key,
        bounded_partitioner(rows_per_date),
    )
    withdrawn.silver.append_once(
        lake.silver.read(rows_per_date).filter(is_bad_load),
        idempotency_key,
        bounded_partitioner(rows_per_date),
    )

    remaining_df = bronze_df.filter(~is_bad_load)
    merge_into_silver(
        lake.without_held_loads(remaining_df),
        lake.silver,
        rules,
        (rows_per_date, is_bad_load),
    )
    lake.bronze.rewrite_partitions(
        remaining_df,
        bounded_partitioner(count_rows_per_date(remaining_df)),
        dates=rows_per_date,
    )


def with_restored_flag(
    lake: Lake, load_date: dt.date, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return silver with a ``restored`` flag on keys whose ``load_date`` row was rolled back."""
    withdrawn_keys_df = (
        lake.withdrawn(load_date).silver.read().select(*rules.key).distinct()
    )
    return flag_matches(lake.silver.read(), withdrawn_keys_df, rules.key, "restored")


def _loaded_on(load_date: dt.date) -> Column:
    """Match ``load_date`` with a range, not a cast, so Parquet statistics can prune most files."""
    start = dt.datetime.combine(load_date, dt.time())
    load_time = col("load_timestamp")
    return (load_time >= timestamp_literal(start)) & (
        load_time < timestamp_literal(start + dt.timedelta(days=1))
    )
