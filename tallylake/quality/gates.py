"""Bronze-to-silver validation: a load-level quality gate and a row-level quarantine."""

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    lit,
    trim,
    when,
)

from tallylake.errors import CountMismatchError, NoInputError
from tallylake.functions.dates import query_start_time
from tallylake.functions.measures import total
from tallylake.operators.grouping import reduce_in_bounded_partitions
from tallylake.operators.joins import lookup_join
from tallylake.operators.layout import (
    as_they_are,
    bounded_partitioner,
    count_rows_per_date,
)
from tallylake.plans.lake import Lake
from tallylake.schemas import BRONZE_SCHEMA, BUSINESS_KEY, LOAD_KEY
from tallylake.scratch import materialize
from tallylake.session import run_concurrently, log_row_warnings
from tallylake.sources.tables import Counts, PublishedTable, publish

log = logging.getLogger(__name__)

# Maps each null-count metric to the required column it checks.
NOT_NULL_CHECKS = {
    "null_distributor": "distributor_code",
    "null_ean": "ean_code",
    "null_date": "date_reported",
}


@dataclass(frozen=True)
class ValidationResult:
    """Stored findings of a quality gate or quarantine run, with accepted and rejected counts."""

    findings: DataFrame
    counts: Counts


def load_metrics(bronze: DataFrame, max_bad_share: float = 0.01) -> DataFrame:
    """Compute row, null and duplicate key counts for each load, plus a pass/fail flag.

    A load passes if at most ``max_bad_share`` of its rows have a null in a required column.
    Duplicate keys are informational only, since silver deduplicates them.
    """
    key_counts = reduce_in_bounded_partitions(
        bronze.select(*LOAD_KEY, *BUSINESS_KEY),
        # Rows from one delivery are contiguous and compress well when shuffled together.
        ["distributor_code", "date_reported"],
        lambda df: df.groupBy(df.columns).agg(count("*").alias("rows")),
    )
    is_incomplete = greatest(*[isnull(name) for name in NOT_NULL_CHECKS.values()])
    metrics = key_counts.groupBy(*LOAD_KEY).agg(
        total("rows").alias("row_count"),
        *[
            total("rows", isnull(name)).alias(metric)
            for metric, name in NOT_NULL_CHECKS.items()
        ],
        total("rows", is_incomplete).alias("bad_rows"),
        total(col("rows") - 1).alias("repeated_keys"),
    )
    max_bad_rows = col("row_count") * lit(Decimal(str(max_bad_share)))
    return metrics.withColumn("passed", col("bad_rows") <= max_bad_rows)


def run_gate(
    bronze: DataFrame, target_root: str, max_bad_share: float = 0.01
) -> ValidationResult:
    """Publish ``load_metrics`` and write the rows of passing loads to the ``accepted`` table.

    Failed loads are rejected in full and logged. The metrics are returned as ``findings``.
    """
    rows_per_date = count_rows_per_date(bronze)
    if not rows_per_date:
        raise NoInputError("there are no bronze rows to check")
    metrics = publish(
        load_metrics(bronze, max_bad_share), f"{target_root}/load_metrics"
    )
    failed_loads = metrics.filter(~col("passed"))
    accepted_rows = lookup_join(
        bronze, failed_loads.select(*LOAD_KEY), LOAD_KEY, "anti"
    )
    accepted_table = _passed_table(bronze.sparkSession, f"{target_root}/accepted")
    write_counts = accepted_table.replace(
        accepted_rows, bounded_partitioner(rows_per_date)
    )
    counts = {
        "accepted_rows": write_counts["rows"],
        **_report_rejected_loads(failed_loads),
    }
    log.info("quality gate: %s", counts)
    return ValidationResult(metrics, counts)


def validate_new_loads(
    lake: Lake, run_id: str, dates: Collection[dt.date | None], max_bad_share: float
) -> Counts:
    """Store a gate result for each load not yet validated. ``dates`` must cover these loads."""
    unvalidated = lookup_join(
        lake.bronze.read(dates),
        lake.verdicts.read().select(*LOAD_KEY),
        LOAD_KEY,
        "anti",
    )
    metrics = materialize(load_metrics(unvalidated, max_bad_share))
    load_count = store_gate_results(lake, run_id, metrics)
    return {
        "judged_loads": load_count,
        **_report_rejected_loads(metrics.filter(~col("passed"))),
    }


def store_gate_results(lake: Lake, run_id: str, metrics: DataFrame) -> int:
    """Store ``load_metrics`` so that no job merges failed loads. Return the stored row count."""
    results = metrics.withColumns(
        {"run_id": lit(run_id), "judged_at": query_start_time()}
    )
    return lake.verdicts.append(results, as_they_are)["rows"]


def _report_rejected_loads(failed_loads: DataFrame) -> Counts:
    log_row_warnings(log, "load held back", failed_loads)
    counts = failed_loads.agg(
        count("*").alias("held_loads"), total("row_count").alias("held_rows")
    )
    return counts.first().asDict()


def row_rules() -> dict[str, Column]:
    """Return failure conditions by rule name. Nulls only fail rules that check for them."""
    ean = col("ean_code")
    stock = col("stock_units")
    sales = col("sale_units")
    return {
        "no_distributor": coalesce(trim("distributor_code"), lit("")) == "",
        "bad_ean": ean.isNull() | ~ean.between(10**15, 10**16 - 1),
        "no_date": isnull("date_reported"),
        "future_date": col("date_reported") > col("load_timestamp").cast("date"),
        "bad_price": col("price") < 1,
        "negative_units": (stock < 0) | (sales < 0),
        "oversold": sales > stock,
    }


def with_failure_reasons(bronze: DataFrame) -> DataFrame:
    """Add a comma-separated ``reasons`` column of failed rules, empty for valid rows."""
    failed_rules = [when(condition, name) for name, condition in row_rules().items()]
    return bronze.withColumn("reasons", concat_ws(",", *failed_rules))


def run_quarantine(bronze: DataFrame, target_root: str) -> ValidationResult:
    """Split bronze into ``valid`` and ``quarantine`` tables; return the latter as ``findings``."""
    spark = bronze.sparkSession
    validated = with_failure_reasons(bronze)
    is_valid = col("reasons") == ""
    valid_table = _passed_table(spark, f"{target_root}/valid")
    quarantine_table = PublishedTable(
        spark, f"{target_root}/quarantine", validated.schema
    )
    rows_per_date = count_rows_per_date(bronze)
    valid_count, invalid_count = run_concurrently(
        spark,
        lambda: valid_table.replace(
            validated.filter(is_valid), bounded_partitioner(rows_per_date)
        )["rows"],
        lambda: quarantine_table.replace(validated.filter(~is_valid))["rows"],
    )
    log.info("quarantine: %d valid rows, %d held", valid_count, invalid_count)
    if valid_count + invalid_count != rows_per_date.total():
        raise CountMismatchError(
            f"{valid_count} valid and {invalid_count} held rows of {rows_per_date.total()}"
        )
    return ValidationResult(
        quarantine_table.read(), {"valid_rows": valid_count, "held_rows": invalid_count}
    )


def read_passed(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze rows from an ``accepted`` or ``valid`` table."""
    table = _passed_table(spark, path)
    if not table.exists():
        raise NoInputError(f"no gate or quarantine has published rows at {path}")
    return table.read()


def _passed_table(spark: SparkSession, path: str) -> PublishedTable:
    return PublishedTable(spark, path, BRONZE_SCHEMA, ("date_reported",))
