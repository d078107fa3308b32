"""DuckDB reference queries that define each stream's expected final output for a snapshot."""

from tallylake.intake.sql import CSV_NAME
from tallylake.plans.sql import (
    GOLD_REFRESH,
    IS_WORKBOOK,
    LOADED_LINES,
    SILVER_FULL_LOAD,
    SILVER_UPSERT,
)

STREAM_BRONZE_INGEST = f"""
    SELECT brand_folder, file_name, date_reported, count(*) AS row_count,
        count(DISTINCT ean_code) AS product_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        coalesce(sum(stock_units), 0)::BIGINT AS stock_units
    FROM ({LOADED_LINES}) GROUP BY 1, 2, 3"""

STREAM_SILVER_UPSERT = SILVER_UPSERT

STREAM_GOLD_APPEND = GOLD_REFRESH

STREAM_BRAND_TOTALS = f"""
    SELECT date_reported, market_code, brand, currency, count(*) AS row_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        coalesce(sum(sale_units::BIGINT * price), 0)::BIGINT AS sale_value
    FROM ({SILVER_FULL_LOAD}) GROUP BY 1, 2, 3, 4"""

STREAM_STOCK_POSITION = """
    SELECT store_code, ean_code, date_reported, load_timestamp,
        stock_units::BIGINT - sale_units AS units_left, units_left <= 0 AS sold_out
    FROM bronze_rows
    WHERE store_code IS NOT NULL AND ean_code IS NOT NULL AND units_left IS NOT NULL
        AND date_reported <= load_timestamp::DATE
    QUALIFY row_number() OVER (PARTITION BY store_code, ean_code ORDER BY date_reported DESC,
        load_timestamp DESC, file_name DESC, stock_units DESC, sale_units DESC) = 1"""

STREAM_UPLOAD_MONITOR = f"""
    SELECT date_trunc('hour', uploaded_at) AS window_start,
        CASE WHEN {IS_WORKBOOK} THEN 'workbook' WHEN lower(file_path) LIKE '%.csv' THEN 'csv'
            ELSE 'other' END AS kind,
        count(*) AS file_count, count(*) FILTER (size_bytes = 0) AS empty_files,
        sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes
    FROM bucket_objects WHERE file_path NOT LIKE '%/' GROUP BY 1, 2"""

STREAM_CONVERSION_WATCH = f"""
    WITH workbooks AS (
        SELECT file_path, uploaded_at, {CSV_NAME} AS name FROM bucket_objects
        WHERE regexp_matches(file_path, '^(archive_)?landing/') AND {IS_WORKBOOK}),
    outputs AS (
        SELECT split_part(file_path, '/', -1) AS name, uploaded_at AS made_at FROM bucket_objects
        WHERE regexp_matches(file_path, '^(archive_)?transformed/'))
    SELECT file_path, uploaded_at, count(made_at) AS csv_count, min(made_at) AS first_csv_at,
        count(made_at) = 0 AS overdue
    FROM workbooks w LEFT JOIN outputs o
        ON o.name = w.name AND made_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 12 HOUR
    GROUP BY file_path, uploaded_at"""
