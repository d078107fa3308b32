"""Tests for shuffle volume and rows per task, run with a reduced target task size."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, date_add, date_sub, format_string, lit

from tallylake import session
from tallylake.functions.dates import timestamp_literal
from tallylake.models.demand import stockout_risk
from tallylake.operators import layout
from tallylake.operators.layout import as_they_are
from tallylake.plans import compaction, history, queries, sql
from tallylake.plans.dimensions import read_dimensions
from tallylake.plans.gold import gold_stream_table, build_gold_rows
from tallylake.plans.lineage import build_run_lineage
from tallylake.plans.nightly import run_nightly
from tallylake.plans.rollback import roll_back_night
from tallylake.plans.silver import merge_into_silver, upsert_silver, write_silver
from tallylake.quality import gates
from tallylake.sales.queries import gold_units_by_country
from tallylake.sandbox import Sandbox
from tallylake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tallylake.session import small_tasks
from tallylake.sources.tables import Table
from tallylake.stock.series import fill_gaps
from tallylake.streaming import layers
from tallylake.streaming import queries as streams
from tallylake.streaming.runner import StreamRun
from tests.builders import (
    DAY,
    LATER_LOAD_TIMESTAMP,
    LOAD_TIMESTAMP,
    bronze,
    line,
    values,
)
from tests.comparison import assert_matches_sql
from tests.test_plans import get_query_plan, parse_plan_operators
from tests.workload import generate_report_rows, measured

ROWS, TASK_ROWS = 20_000, 500
# Allow for skew from hash partitioning.
MAX_ROWS_PER_TASK = 2 * TASK_ROWS


def make_distributor_override(num_distributors):
    return {
        "distributor_code": format_string("VLDDST%04d", col("id") % num_distributors)
    }


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(layout, "SMALL_FILE_ROWS", 10)


def test_merge_shuffles_only_resent_deliveries(spark, lake):
    distributor_col = format_string("OSTDST%d", col("id") % 100)
    lake.silver.append(
        generate_report_rows(
            spark, SILVER_SCHEMA, ROWS, distributor_code=distributor_col
        )
    )
    resent_row = line(
        distributor_code="OSTDST7",
        store_code="ST7",
        ean_code=7,
        load_timestamp=LATER_LOAD_TIMESTAMP,
    )
    with measured(spark) as metrics:
        counts = merge_into_silver(
            bronze(spark, resent_row, line()), lake.silver
        ).counts
    assert (counts["inserted"], counts["replaced"], counts["kept"]) == (1, 1, ROWS - 1)
    assert values(lake.silver.read().groupBy("market_code").count()) == [
        ("OST", ROWS),
        ("VLD", 1),
    ]
    assert 0 < metrics.shuffled < ROWS / 10


def test_merge_preaggregates_skewed_key(spark, lake):
    skewed_key = {
        "ean_code": lit(1).cast("long"),
        "store_code": lit(None).cast("string"),
    }
    df = generate_report_rows(
        spark, BRONZE_SCHEMA, ROWS, price=col("id").cast("int"), **skewed_key
    )
    with measured(spark) as metrics:
        merge_into_silver(df.union(bronze(spark, line())), lake.silver)
    assert values(lake.silver.read(), "price") == [100, ROWS - 1]
    assert metrics.shuffled < 100


def test_large_silver_is_restored_without_shuffle(spark, tmp_path):
    generate_report_rows(spark, SILVER_SCHEMA, ROWS).write.parquet(
        f"{tmp_path}/silver_rows.parquet"
    )
    sandbox = Sandbox(spark, str(tmp_path))
    with measured(spark) as metrics:
        sandbox.restore_silver()
    assert sandbox.lake.silver.read().count() == ROWS and metrics.shuffled < 100


def test_small_tasks_keeps_lower_limits_and_restores_config(spark, configure):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    configure({max_bytes_key: "1GB", open_cost_key: "1k"})
    original_conf = spark.conf.getAll
    with small_tasks(spark):
        assert (spark.conf.get(max_bytes_key), spark.conf.get(open_cost_key)) == (
            str(8 << 20),
            "1k",
        )
    assert spark.conf.getAll == original_conf


def test_streaming_upsert_matches_sql_with_small_tasks(spark, snapshots):
    merged_df = streams.stream_silver_upsert(spark, snapshots["odd"])
    assert_matches_sql(merged_df, snapshots["odd"], sql.SILVER_UPSERT)


@pytest.mark.parametrize("by_date", [True, False])
def test_gold_is_sorted_before_dimension_joins(spark, dimension_tables, by_date):
    dimensions = read_dimensions(spark, dimension_tables)
    gold_df = build_gold_rows(
        generate_report_rows(spark, SILVER_SCHEMA, 10), dimensions, by_date=by_date
    )
    operators = parse_plan_operators(
        get_query_plan(gold_df.sortWithinPartitions("date_reported"))
    )
    assert operators.count("Sort") == 1
    assert operators[operators.index("Sort") :].count("BroadcastHashJoin") == 4


def test_incremental_gold_refresh_matches_sql_with_small_tasks(spark, snapshots):
    gold_df = queries.gold_incremental_refresh(spark, snapshots["odd"])
    assert_matches_sql(gold_df, snapshots["odd"], sql.GOLD_INCREMENTAL_REFRESH)


def test_gate_metrics_limit_rows_per_task_and_fully_count_skewed_key(spark):
    duplicates_df = bronze(spark, *[line(ean_code=None)] * 3_000)
    df = generate_report_rows(
        spark, BRONZE_SCHEMA, ROWS, **make_distributor_override(2_000)
    ).union(duplicates_df)
    with measured(spark) as metrics:
        quality_metrics = values(
            gates.load_metrics(df), "row_count", "bad_rows", "repeated_keys"
        )
    assert quality_metrics == [(ROWS + 3_000, 3_000, 2_999)]
    # Computing the bucket counts sends each task up to two rows per delivery.
    assert metrics.most_received < ROWS / 4


def test_upsert_shuffles_new_rows_once_and_limits_rows_per_task(spark, lake):
    with measured(spark) as metrics:
        counts = upsert_silver(
            spark, lake.root, "run-1", generate_report_rows(spark, BRONZE_SCHEMA, ROWS)
        ).counts
    assert (counts["inserted"], counts["untouched"]) == (ROWS, 0)
    assert metrics.shuffled < 1.5 * ROWS and metrics.most_written <= MAX_ROWS_PER_TASK


def test_gold_shuffles_once_when_dimension_is_too_large_to_broadcast(
    spark, lake, dimension_tables
):
    *small_dims, customers = read_dimensions(spark, dimension_tables)
    # DataFrames built from Python rows have no size estimate, so they are never broadcast.
    store_rows = [(f"ST{i}", "Shop", None, None, None) for i in [0, *range(100)]]
    stores = replace(
        customers, rows=spark.createDataFrame(store_rows, customers.rows.schema)
    )
    gold = gold_stream_table(spark, f"{lake.root}/gold")
    with measured(spark) as metrics:
        gold.append(
            build_gold_rows(
                generate_report_rows(spark, SILVER_SCHEMA, ROWS), [*small_dims, stores]
            ),
            as_they_are,
        )
    counts_by_name = dict(gold.read().groupBy("customer.store_name").count().collect())
    assert counts_by_name == {"Shop": 1_010, None: ROWS - 1_000}
    assert (
        ROWS < metrics.shuffled < 1.5 * ROWS
        and metrics.most_written <= MAX_ROWS_PER_TASK
    )


def test_country_report_limits_gold_rows_written_per_task(
    spark, dimension_tables, tmp_path
):
    generate_report_rows(spark, SILVER_SCHEMA, 5_000).write.parquet(
        f"{tmp_path}/silver"
    )
    snapshot = {"silver_rows": f"{tmp_path}/silver", **dimension_tables}
    with measured(spark) as metrics:
        report_df = gold_units_by_country(spark, snapshot)
    assert values(report_df, "row_count", "store_count") == [(5_000, 2_000)]
    assert metrics.most_written <= MAX_ROWS_PER_TASK


def test_change_feed_limits_rows_per_task(spark):
    store_override = {"store_code": (col("id") % 400).cast("string")}
    existing_df = generate_report_rows(
        spark, SILVER_SCHEMA, ROWS // 4, **store_override
    )
    resent_df = generate_report_rows(
        spark, BRONZE_SCHEMA, ROWS // 2, price=lit(101), **store_override
    )
    feed_df = history.change_feed(existing_df, resent_df)
    with measured(spark) as metrics:
        changes = values(
            feed_df.groupBy("change_type", "old_price", "new_price").count()
        )
    assert changes == [
        ("insert", None, 101, ROWS // 4),
        ("update", 100, 101, ROWS // 4),
    ]
    assert metrics.most_received <= MAX_ROWS_PER_TASK


def test_read_silver_as_of_limits_rows_per_task(spark):
    store_override = {"store_code": (col("id") % 400).cast("string")}
    existing_df = generate_report_rows(
        spark, SILVER_SCHEMA, ROWS // 2, **store_override
    )
    resent_df = generate_report_rows(
        spark, BRONZE_SCHEMA, ROWS // 4, price=lit(101), **store_override
    )
    loads_df = resent_df.union(
        resent_df.withColumn("load_timestamp", timestamp_literal(LATER_LOAD_TIMESTAMP))
    )
    as_of_df = history.read_silver_as_of(LOAD_TIMESTAMP, loads_df, existing_df)
    with measured(spark) as metrics:
        versions = values(as_of_df.groupBy("price", "load_timestamp").count())
    assert versions == [
        (100, LOAD_TIMESTAMP, ROWS // 4),
        (101, LOAD_TIMESTAMP, ROWS // 4),
    ]
    assert metrics.most_received <= MAX_ROWS_PER_TASK


def test_gold_stream_splits_large_date_partition(
    spark, dimension_tables, tmp_path, monkeypatch
):
    for setting in list(session._SMALL_TASK_BYTES):
        monkeypatch.setitem(session._SMALL_TASK_BYTES, setting, 16_000)
    source_table = Table(spark, f"{tmp_path}/silver", SILVER_SCHEMA)
    source_table.append(
        generate_report_rows(spark, SILVER_SCHEMA, ROWS).repartition(20), as_they_are
    )
    gold = gold_stream_table(spark, f"{tmp_path}/gold")
    run = StreamRun(f"{tmp_path}/progress")
    dimensions = read_dimensions(spark, dimension_tables)
    layers.append_gold(source_table, dimensions, gold, run).awaitTermination()
    rows_per_file = values(gold.read().groupBy("_metadata.file_name").count(), "count")
    assert sum(rows_per_file) == ROWS and max(rows_per_file) <= ROWS / 2


def test_compaction_parallelism_scales_with_data_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "_TASK_BYTES", 4_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    date_col = date_add(lit(DAY), (col("id") % 25).cast("int"))
    df = generate_report_rows(spark, BRONZE_SCHEMA, 2_500, date_reported=date_col)
    loads_df = df.union(
        df.withColumn("load_timestamp", timestamp_literal(LATER_LOAD_TIMESTAMP))
    )
    loads_df.write.parquet(f"{tmp_path}/bronze_rows.parquet")
    with measured(spark) as metrics:
        report_df = queries.bronze_compaction(spark, str(tmp_path))
    assert (
        values(report_df, "row_count", "files_before", "files_after")
        == [(200, 2, 1)] * 25
    )
    assert metrics.most_written <= MAX_ROWS_PER_TASK


def test_silver_build_shuffles_once_and_rollback_limits_rows_per_task(spark, lake):
    df = generate_report_rows(
        spark, BRONZE_SCHEMA, 3_000, store_code=(col("id") % 100).cast("string")
    )
    loads_df = df.union(
        df.withColumn("load_timestamp", timestamp_literal(LATER_LOAD_TIMESTAMP))
    )
    lake.bronze.append(loads_df)
    with measured(spark) as metrics:
        write_silver(loads_df, lake.silver)
    assert metrics.shuffled < 7_000
    with measured(spark) as metrics:
        assert (
            roll_back_night(spark, lake.root, "run-1", LATER_LOAD_TIMESTAMP.date())[
                "restored"
            ]
            == 3_000
        )
    assert metrics.most_written <= MAX_ROWS_PER_TASK


def test_quarantine_limits_valid_rows_written_per_task(spark, tmp_path):
    df = generate_report_rows(spark, BRONZE_SCHEMA, 5_000, ean_code=col("id") + 10**15)
    with measured(spark) as metrics:
        result = gates.run_quarantine(df, str(tmp_path))
    assert (
        result.counts["valid_rows"] == 5_000
        and metrics.most_written <= MAX_ROWS_PER_TASK
    )


def test_gate_limits_accepted_rows_written_per_task(spark, tmp_path):
    with measured(spark) as metrics:
        result = gates.run_gate(
            generate_report_rows(spark, BRONZE_SCHEMA, 5_000), str(tmp_path)
        )
    assert (
        result.counts["accepted_rows"] == 5_000
        and metrics.most_written <= MAX_ROWS_PER_TASK
    )


def make_alternate_day_reports(spark):
    """Generate 400 time series, each with 25 reports spaced two days apart."""
    date_col = date_sub(lit(DAY), (col("id") / 400).cast("int") * 2)
    series_key = {
        "store_code": (col("id") % 4).cast("string"),
        "ean_code": col("id") % 400,
    }
    return generate_report_rows(
        spark, SILVER_SCHEMA, 10_000, date_reported=date_col, **series_key
    )


def test_fill_gaps_limits_rows_per_task(spark):
    with measured(spark) as metrics:
        day_counts = values(
            fill_gaps(make_alternate_day_reports(spark))
            .groupBy("age_days", "stock_units")
            .count()
        )
    assert day_counts == [(0, 10, 400 * 25), (1, 8, 400 * 24)]
    assert metrics.most_received <= MAX_ROWS_PER_TASK


def test_stockout_risk_limits_rows_per_task(spark):
    with measured(spark) as metrics:
        assert stockout_risk(make_alternate_day_reports(spark), DAY).count() == 400
    assert metrics.most_received <= MAX_ROWS_PER_TASK
