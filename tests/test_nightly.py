"""End-to-end tests for the nightly pipeline."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallylake.plans import queries, sql
from tallylake.plans.gold import read_gold
from tests import plain_workbooks
from tests.builders import (
    bronze,
    silver,
    values,
)
from tests.comparison import assert_matches_sql, run_sql

LANDING_PATH = "landing/VELDARA/VLDDST01_20260201.xlsx"
CONTROL_TOTALS_SQL = f"""
    WITH loaded AS (
        SELECT * REPLACE (TIMESTAMP '2999-01-01' + to_seconds(load_timestamp) AS load_timestamp)
        FROM ({sql.LOADED_LINES})),
    lines AS (FROM loaded UNION ALL BY NAME FROM bronze_rows UNION ALL BY NAME FROM silver_rows)
    SELECT s.date_reported AS period_date, m.market_name AS country_name, s.brand, s.currency,
        count(*) AS row_count, coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        coalesce(sum(stock_units), 0)::BIGINT AS stock_units,
        coalesce(sum(sale_units::BIGINT * price), 0)::BIGINT AS sale_value
    FROM {sql.star_join_sql(f"({sql.latest_rows_sql('lines')})")} GROUP BY 1, 2, 3, 4"""
QUALITY_GATE_TOTALS_SQL = f"""
    WITH loaded AS (
        SELECT * REPLACE (TIMESTAMP '2999-01-01' + to_seconds(load_timestamp) AS load_timestamp)
        FROM ({sql.LOADED_LINES})),
    bronze AS (
        SELECT *, 100 * count_if(distributor_code IS NULL OR ean_code IS NULL
            OR date_reported IS NULL) OVER w > count(*) OVER w AS held
        FROM (FROM loaded UNION ALL BY NAME FROM bronze_rows)
        WINDOW w AS (PARTITION BY brand_folder, load_timestamp)),
    lines AS (FROM bronze WHERE NOT held UNION ALL BY NAME FROM silver_rows),
    touched AS (SELECT DISTINCT date_reported AS day FROM bronze WHERE NOT held),
    silver AS (
        FROM silver_rows ANTI JOIN touched ON date_reported IS NOT DISTINCT FROM day
        UNION ALL BY NAME
        FROM ({sql.latest_rows_sql("lines")}) SEMI JOIN touched ON date_reported IS NOT DISTINCT FROM day)
    SELECT date_reported, brand, count(held) AS bronze_count,
        count(*) FILTER (held) AS held_count, count(*) FILTER (held IS NULL) AS gold_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        coalesce(sum(stock_units), 0)::BIGINT AS stock_units
    FROM (SELECT date_reported, brand, held FROM bronze
        UNION ALL BY NAME SELECT s.* FROM {sql.star_join_sql("silver")})
    GROUP BY 1, 2"""
LINEAGE_SQL = f"""
    SELECT run_id, brand_folder, file_name, workbook_path, archive_path, count(*) AS row_count,
        count(*) FILTER (place = 1) AS silver_count
    FROM (SELECT *, row_number() OVER (PARTITION BY {sql.KEY} ORDER BY {sql.PRECEDENCE_ORDER}) AS place
        FROM loaded)
    GROUP BY ALL"""


def test_gated_daily_run_matches_reference_conversion_and_sql(spark, snapshot):
    _, files = plain_workbooks.compute_expected_conversion(snapshot)
    csv_files = pa.table({"file_path": list(files), "content": list(files.values())})
    totals_df = queries.gated_daily_run(spark, snapshot)
    assert_matches_sql(
        totals_df, snapshot, QUALITY_GATE_TOTALS_SQL, csv_files=csv_files
    )


def test_run_lineage_matches_reference_runs_and_sql(spark, snapshots, tmp_path):
    snapshot, loads = snapshots["usual"], []
    for run_index, run_date in enumerate(queries.RUN_DATES):
        run_dir = tmp_path / str(run_date)
        run_dir.mkdir()
        run_index_sql = " + ".join(
            f"(uploaded_at::DATE > '{end}')::INT" for end in queries.RUN_DATES[:-1]
        )
        for name in ("landing_files", "csv_files", "sheet_folders"):
            where = (
                f"WHERE {run_index_sql} = {run_index}" if name.endswith("files") else ""
            )
            pq.write_table(
                run_sql(snapshot, f"FROM {name} {where}"), run_dir / f"{name}.parquet"
            )
        outcomes, files = plain_workbooks.compute_expected_conversion(str(run_dir))
        workbook_by_csv = {
            csv: src for src, _, csv, status, _ in outcomes if status == "written"
        }
        workbook_paths = pa.array(map(workbook_by_csv.get, files), pa.string())
        csv_files = pa.table(
            {
                "file_path": list(files),
                "content": list(files.values()),
                "book": workbook_paths,
            }
        )
        load_sql = f"""
            SELECT l.* REPLACE ({run_index} * 1000 + load_timestamp AS load_timestamp),
                'run_{run_date:%Y%m%d}' AS run_id, book AS workbook_path,
                replace(file_path, 'transformed/', 'archive/transform/{run_date}/') AS archive_path
            FROM ({sql.LOADED_LINES}) l
            JOIN csv_files ON file_path = 'transformed/' || brand_folder || '/' || file_name"""
        loads.append(run_sql(str(run_dir), load_sql, csv_files=csv_files))
    lineage_df = queries.run_lineage(spark, snapshot)
    assert_matches_sql(
        lineage_df, snapshot, LINEAGE_SQL, loaded=pa.concat_tables(loads)
    )


def test_daily_run_matches_reference_conversion_and_sql(spark, snapshot):
    _, files = plain_workbooks.compute_expected_conversion(snapshot)
    csv_files = pa.table({"file_path": list(files), "content": list(files.values())})
    totals_df = queries.daily_run(spark, snapshot)
    assert_matches_sql(totals_df, snapshot, CONTROL_TOTALS_SQL, csv_files=csv_files)
