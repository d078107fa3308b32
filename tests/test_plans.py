"""Tests for the physical plan properties that the jobs need in order to scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallylake.operators import layout
from tallylake.operators.joins import fits_broadcast, lookup_join
from tallylake.operators.layout import balanced_partitioner
from tallylake.plans.dimensions import snapshot_dimensions
from tallylake.plans.gold import build_gold_rows
from tallylake.reports import snapshot_queries
from tallylake.sources.snapshot import read_table
from tests.builders import DAY, line, silver, values

# Maximum number of shuffles allowed for each single-pass report.
SHUFFLE_COUNTS = {
    "file_manifest": 0,
    "skewed_calendar_join": 0,
    "silver_dedup_by_brand": 1,
    "silver_change_feed": 1,
    "approx_price_quantiles": 1,
    "store_code_hierarchy": 1,
    "bronze_column_profile": 2,
    "days_of_cover": 2,
    "daily_stock_fill": 2,
    "stockout_spells": 2,
    "implied_stock_receipts": 2,
    "price_periods": 2,
    "store_running_sales": 2,
    "report_version_history": 2,
    "top_products_per_distributor": 3,
    "price_elasticity": 3,
}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_plan_operators(plan):
    """Return the plan's operator names, with child operators before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan_for(spark, snapshots):
    return lambda name: get_query_plan(
        snapshot_queries()[name](spark, snapshots["small"])
    )


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_reports_pre_aggregate_and_stay_within_shuffle_limit(plan_for, name):
    plan = plan_for(name)
    assert parse_plan_operators(plan).count("Exchange") <= SHUFFLE_COUNTS[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
    if SHUFFLE_COUNTS[name]:
        assert parse_plan_operators(plan)[
            parse_plan_operators(plan).index("Exchange") - 1
        ].endswith("Aggregate")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_for):
    plan = plan_for("days_of_cover")
    assert "GreaterThanOrEqual(date_reported,2026-01-05)" in plan
    assert "model" not in plan


def test_gold_report_prunes_unused_nested_fields(plan_for):
    (schema,) = re.findall("ReadSchema: .*", plan_for("gold_units_by_country"))
    assert "customer:struct<store_code:string>" in schema
    assert "product" not in schema


def test_price_list_broadcasts_markets_without_shuffle(plan_for):
    operators = parse_plan_operators(plan_for("local_price_list"))
    assert "BroadcastExchange" in operators and "Exchange" not in operators


def test_large_date_partition_can_use_all_cores():
    plan, num_tasks = layout._plan_tasks({DAY: 30_000_000}, cores=200)
    assert plan["_files"].to_pylist() == [num_tasks] == [200]


def test_sampling_applies_group_limit_before_shuffle(plan_for):
    assert "WindowGroupLimit Exchange" in " ".join(
        parse_plan_operators(plan_for("distributor_audit_sample"))
    )


def test_gold_from_partitioned_silver_needs_no_shuffle(spark, snapshots):
    df = read_table(spark, snapshots["small"], "silver_rows")
    gold_df = build_gold_rows(
        df, snapshot_dimensions(spark, snapshots["small"]), by_date=True
    )
    assert parse_plan_operators(get_query_plan(gold_df)).count("BroadcastHashJoin") == 4
    assert "Exchange" not in parse_plan_operators(get_query_plan(gold_df))


def test_lookup_join_uses_salting_above_broadcast_threshold(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "50"})
    assert fits_broadcast(spark.range(100)) and not fits_broadcast(spark.range(1_000))
    facts = spark.range(10_000).withColumn("key", least("id", lit(5)))
    joined_df = lookup_join(facts, spark.range(1_000).toDF("key"), ["key"])
    assert "Broadcast" not in get_query_plan(joined_df)
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 3_500


def test_skewed_partition_writes_balanced_files_and_small_partition_writes_one(
    spark, lake
):
    barcodes = explode(sequence(lit(1), lit(3_000).cast("long")))
    df = silver(spark, line()).withColumn("ean_code", barcodes)
    df = df.withColumn("date_reported", when(col("ean_code") > 600, DAY))
    lake.silver.append(df, balanced_partitioner({DAY: 60_000_000, None: 600}))
    files = (
        lake.silver.read()
        .groupBy("date_reported", "_metadata.file_name")
        .count()
        .collect()
    )
    assert [row_count for day, _, row_count in files if day is None] == [600]
    assert [150 < row_count < 250 for day, _, row_count in files if day == DAY] == [
        True
    ] * 12
