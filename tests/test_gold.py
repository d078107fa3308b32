"""Tests for enriching and publishing the gold table."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tallylake.errors import JobError, NoInputError
from tallylake.plans import queries, sql
from tallylake.plans.gold import (
    GOLD_LAYOUT,
    read_gold,
    refresh_gold,
    refresh_gold_dates,
)
from tallylake.plans.silver import merge_into_silver
from tallylake.sources.warehouse import CatalogWarehouse, ConnectorWarehouse
from tests.builders import (
    DAY,
    LATER_LOAD_TIMESTAMP,
    LOAD_TIMESTAMP,
    NEXT_DAY,
    Folder,
    line,
    silver,
    values,
)
from tests.comparison import assert_matches_sql
from tests.failures import stop_inside_overwrite


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "gold")


def test_dimension_joins_handle_matched_unmatched_and_duplicate_keys(
    spark, lake, dimension_tables, target
):
    matched_row = line(price=100_000, sale_units=100_000)
    unmatched_row = line(
        market_code=None, brand="Belquo", store_code=None, date_reported=None
    )
    lake.silver.append(
        silver(spark, matched_row, unmatched_row, line(date_reported=NEXT_DAY))
    )
    counts = refresh_gold(
        spark, lake.silver.path, dimension_tables, target, LATER_LOAD_TIMESTAMP
    )
    assert counts["rows"] == 4
    assert (counts["repeated_keys.dim_date"], counts["repeated_keys.dim_market"]) == (
        1,
        0,
    )

    rows = {
        row.transaction_date.period_date: row
        for row in read_gold(spark, target).collect()
    }
    assert rows[DAY].fact_value.sale_value == 10**10
    assert (rows[DAY].product.rear_camera, rows[DAY].customer.store_name) == (
        "8 MP",
        "Quay",
    )
    assert rows[DAY].metadata_technical[1:] == (LOAD_TIMESTAMP, LATER_LOAD_TIMESTAMP)
    assert rows[None].geography == (None,) * 5
    assert (rows[None].product.rear_camera, rows[None].customer.store_name) == (
        None,
        None,
    )


def test_failed_refresh_preserves_existing_table(spark, lake, dimension_tables, target):
    def refresh(**table_overrides):
        refresh_gold(
            spark, lake.silver.path, dimension_tables | table_overrides, target
        )

    with pytest.raises(NoInputError):
        refresh()
    lake.silver.append(silver(spark, line()))
    refresh()
    with pytest.raises(AnalysisException):
        refresh(dim_date=f"{target}-missing")
    with pytest.raises(JobError, match="date_code"):
        refresh(dim_date=dimension_tables["dim_market"])
    Folder(lake.silver.path).put(
        {f"date_reported={DAY}/part-broken.parquet": "not Parquet"}
    )
    with pytest.raises(Exception, match="part-broken"):
        refresh()
    assert read_gold(spark, target).count() == 1


def test_refresh_rejects_partially_merged_silver(spark, lake, dimension_tables, target):
    lake.silver.append(silver(spark, line()))
    with stop_inside_overwrite(lake.silver):
        merge_into_silver(silver(spark, line(ean_code=1)), lake.silver)
    with pytest.raises(JobError, match="rewrite"):
        refresh_gold(spark, lake.silver.path, dimension_tables, target)
    assert not Folder(target).files()


def test_date_refresh_leaves_other_partitions_unchanged(
    spark, lake, dimension_tables, target
):
    refresh_args = spark, lake.silver.path, dimension_tables, target
    lake.silver.append(silver(spark, line(), line(date_reported=None)))
    assert refresh_gold_dates(*refresh_args, [None], LOAD_TIMESTAMP)["rows"] == 2
    initial_files = Folder(target).files(f"*/date_reported={DAY}/*")
    assert refresh_gold_dates(*refresh_args, [None], LATER_LOAD_TIMESTAMP)["rows"] == 1
    assert Folder(target).files(f"*/date_reported={DAY}/*") == initial_files != {}
    columns = "transaction_date.period_date", "metadata_technical.load_timestamp"
    assert values(read_gold(spark, target), *columns) == [
        (None, LATER_LOAD_TIMESTAMP),
        (DAY, LOAD_TIMESTAMP),
    ]


def test_connector_warehouse_writes_only_gold_layout_columns(
    spark, lake, dimension_tables, target
):
    lake.silver.append(silver(spark, line()))
    connector = ConnectorWarehouse(
        "parquet", {"compression": "gzip"}, table_option="path"
    )
    for _ in range(2):
        refresh_gold(
            spark, lake.silver.path, dimension_tables, target, warehouse=connector
        )
    published_df = spark.read.parquet(target)
    assert (published_df.columns, published_df.count()) == (list(GOLD_LAYOUT), 1)
    assert Folder(target).files("*.gz.parquet")


def test_catalog_table_reflects_each_refresh(spark, lake, dimension_tables, target):
    for name, path in dimension_tables.items():
        spark.catalog.createTable(name, path)
    refresh_args = (
        spark,
        lake.silver.path,
        {name: name for name in dimension_tables},
        "default.gold",
    )
    refresh_fns = [refresh_gold, refresh_gold, partial(refresh_gold_dates, dates=[DAY])]
    lake.silver.append(silver(spark, line(date_reported=None)))
    for row_count, refresh in enumerate(refresh_fns, 2):
        lake.silver.append(silver(spark, line(ean_code=row_count)))
        counts = refresh(*refresh_args, warehouse=CatalogWarehouse(f"{target} root"))
        assert spark.sql("SELECT product.brand FROM gold").count() == row_count
    assert counts["rows"] == 3


def test_refresh_matches_sql_with_auto_broadcast_disabled(spark, snapshots, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshot = snapshots["odd"]
    assert_matches_sql(
        queries.gold_refresh(spark, snapshot), snapshot, sql.GOLD_REFRESH
    )


@pytest.mark.parametrize("spread", [1, 7])
def test_skewed_calendar_join_matches_sql_for_any_salt_count(
    spark, snapshots, configure, spread
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = queries.skewed_calendar_join(spark, snapshots["odd"], spread)
    assert_matches_sql(joined_df, snapshots["odd"], sql.SKEWED_CALENDAR_JOIN)
