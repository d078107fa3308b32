"""DuckDB reference queries that define the expected quality check results for a snapshot."""

from tallylake.plans.sql import (
    KEY,
    LINE_COLUMNS,
    SILVER_DEDUP_BY_BRAND,
    SILVER_FULL_LOAD,
    star_join_sql,
)
from tallylake.schemas import REPORT_COLUMNS

BRONZE_QUALITY_GATE = f"""
    SELECT brand_folder, load_timestamp, count(*) AS row_count,
        count(*) - count(distributor_code) AS null_distributor,
        count(*) - count(ean_code) AS null_ean, count(*) - count(date_reported) AS null_date,
        count(*) FILTER (distributor_code IS NULL OR ean_code IS NULL OR date_reported IS NULL)
            AS bad_rows,
        count(*) - count(DISTINCT row({KEY})) AS repeated_keys,
        bad_rows * 100 <= row_count AS passed
    FROM bronze_rows GROUP BY brand_folder, load_timestamp"""

BRONZE_QUARANTINE = f"""
    SELECT brand_folder, {LINE_COLUMNS}, concat_ws(',',
        CASE WHEN distributor_code IS NULL OR trim(distributor_code, ' ') = ''
            THEN 'no_distributor' END,
        CASE WHEN ean_code IS NULL OR ean_code < 0 OR length(ean_code::VARCHAR) <> 16
            THEN 'bad_ean' END,
        CASE WHEN date_reported IS NULL THEN 'no_date' END,
        CASE WHEN date_reported > load_timestamp::DATE THEN 'future_date' END,
        CASE WHEN price < 1 THEN 'bad_price' END,
        CASE WHEN stock_units < 0 OR sale_units < 0 THEN 'negative_units' END,
        CASE WHEN sale_units > stock_units THEN 'oversold' END) AS reasons
    FROM bronze_rows WHERE reasons <> ''"""

LOAD_AUDIT_COUNTS = """
    SELECT load_timestamp::DATE AS run_date, brand_folder, grouping(brand_folder) = 1 AS is_total,
        count(*) AS row_count, count(DISTINCT (brand_folder, file_name)) AS file_count,
        count(DISTINCT (brand_folder, load_timestamp)) AS load_count,
        count(DISTINCT date_reported) AS date_count
    FROM bronze_rows GROUP BY GROUPING SETS ((run_date, brand_folder), (run_date))"""

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT brand_folder, '{name}' AS column_name, sum(n)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
        min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
        (first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL))::VARCHAR AS top_value,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT brand_folder, {name} AS v, count(*) AS n FROM bronze_rows GROUP BY ALL)
    GROUP BY brand_folder""" for name in (*REPORT_COLUMNS, "date_reported"))

STORE_CODE_HIERARCHY = """
    SELECT distributor_code, retailer_code, store_code, nullif(code.m, '') AS market,
        try_cast(code.d AS INT) AS distributor_num, try_cast(code.r AS INT) AS retailer_num,
        try_cast(code.s AS INT) AS store_num,
        printf('%sDST%02d', market, distributor_num) AS expected_distributor,
        printf('%sRET%02d', expected_distributor, retailer_num) AS expected_retailer,
        CASE WHEN market IS NULL THEN 'malformed'
            WHEN distributor_code = expected_distributor AND retailer_code = expected_retailer
            THEN 'ok' ELSE 'mismatch' END AS status,
        row_count
    FROM (SELECT distributor_code, retailer_code, store_code, count(*) AS row_count,
            regexp_extract(store_code,
                '^([A-Z]{3})DST([0-9]{2,9})RET([0-9]{2,9})ST([0-9]{2,9})$',
                ['m', 'd', 'r', 's']) AS code
        FROM silver_rows GROUP BY 1, 2, 3)"""

SALES_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(sale_units::DOUBLE) OVER series AS median_units FROM silver_rows
        WHERE store_code IS NOT NULL AND ean_code IS NOT NULL AND sale_units IS NOT NULL
        WINDOW series AS (PARTITION BY store_code, ean_code)
        QUALIFY count(*) OVER series >= 14)
    SELECT {KEY}, sale_units, file_name, median_units,
        median(abs(sale_units - median_units)) OVER (PARTITION BY store_code, ean_code)
            AS median_deviation,
        (sale_units - median_units) / greatest(median_deviation, 1) AS score
    FROM centred QUALIFY abs(score) > 6"""

_NO_TEXT = "NULL::VARCHAR"
_NO_NUMBER = "NULL::BIGINT"
_DATE_CODE = "strftime(s.date_reported, '%Y%m%d')::BIGINT"
# Join keys as (text, number) pairs: first for the dimension ``d``, then for the silver row ``s``.
_DIMENSION_KEYS = {
    "dim_market": (("d.market_code3", _NO_NUMBER), ("s.market_code", _NO_NUMBER)),
    "dim_date": ((_NO_TEXT, "d.date_code"), (_NO_TEXT, _DATE_CODE)),
    "dim_product": (("d.brand", "d.ean_code"), ("s.brand", "s.ean_code")),
    "dim_customer": (("d.store_code", _NO_NUMBER), ("s.store_code", _NO_NUMBER)),
}


def _join_condition(left: tuple[str, str], right: tuple[str, str]) -> str:
    return " AND ".join(
        f"{a} = {b}" for a, b in zip(left, right) if not a.startswith("NULL")
    )


DIMENSION_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT *, (SELECT count(*) FROM silver_rows s
        WHERE {_join_condition(fact_key, ("key_text", "key_number"))}) AS fact_rows
    FROM (SELECT '{name}' AS dimension, {dim_key[0]} AS key_text, {dim_key[1]} AS key_number,
            count(*) AS row_count, count(DISTINCT d) AS variants
        FROM {name} d GROUP BY 2, 3
        HAVING row_count > 1 OR bool_or(({_join_condition(dim_key, dim_key)}) IS NULL))"""
    for name, (dim_key, fact_key) in _DIMENSION_KEYS.items()
)

DIMENSION_MISSES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {fact_key[0]} AS key_text, {fact_key[1]} AS key_number,
        count(*) AS row_count, coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        min(date_reported) AS first_date, max(date_reported) AS last_date
    FROM silver_rows s WHERE NOT EXISTS (FROM {name} d WHERE {_join_condition(dim_key, fact_key)}) GROUP BY 2, 3"""
    for name, (dim_key, fact_key) in _DIMENSION_KEYS.items()
)

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE entries AS (
        SELECT brand, model, ean_code, bool_or(base_price IS NOT NULL) AS in_catalogue
        FROM (FROM catalogue UNION ALL BY NAME FROM silver_rows UNION ALL BY NAME FROM bronze_rows)
        WHERE brand IS NOT NULL AND model IS NOT NULL AND ean_code IS NOT NULL GROUP BY ALL),
    links AS (
        SELECT DISTINCT a.ean_code AS here, b.ean_code AS there
        FROM entries a JOIN entries b USING (brand, model)),
    reach(here, there) AS (
        FROM links
        UNION SELECT reach.here, links.there FROM reach JOIN links ON reach.there = links.here)
    SELECT brand, model, ean_code, group_ean, count(*) OVER tangle AS group_entries,
        count(DISTINCT ean_code) OVER tangle AS group_barcodes, in_catalogue
    FROM entries
    JOIN (SELECT here, min(there) AS group_ean FROM reach GROUP BY here) ON here = ean_code
    WINDOW tangle AS (PARTITION BY group_ean)"""

SHARED_EAN_LOSSES = f"""
    SELECT k.ean_code, k.brand AS kept_brand, b.brand AS lost_brand, count(*) AS lost_rows,
        coalesce(sum(b.sale_units), 0)::BIGINT AS lost_units,
        coalesce(sum(b.stock_units), 0)::BIGINT AS lost_stock
    FROM ({SILVER_FULL_LOAD}) k JOIN ({SILVER_DEDUP_BY_BRAND}) b ON k.ean_code = b.ean_code
        AND k.distributor_code IS NOT DISTINCT FROM b.distributor_code
        AND k.retailer_code IS NOT DISTINCT FROM b.retailer_code
        AND k.store_code IS NOT DISTINCT FROM b.store_code
        AND k.date_reported IS NOT DISTINCT FROM b.date_reported
    WHERE k.brand IS DISTINCT FROM b.brand GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
    WITH silver AS ({SILVER_FULL_LOAD})
    SELECT date_reported, count(*) FILTER (layer = 1) AS bronze_count,
        count(*) FILTER (layer = 2) AS silver_count, count(*) FILTER (layer = 3) AS gold_count,
        coalesce(sum(sale_units) FILTER (layer = 1), 0)::BIGINT AS bronze_units,
        coalesce(sum(sale_units) FILTER (layer = 2), 0)::BIGINT AS silver_units,
        coalesce(sum(sale_units) FILTER (layer = 3), 0)::BIGINT AS gold_units
    FROM (SELECT 1 AS layer, date_reported, sale_units FROM bronze_rows
        UNION ALL SELECT 2, date_reported, sale_units FROM silver
        UNION ALL SELECT 3, date_reported, sale_units FROM {star_join_sql("silver")})
    GROUP BY date_reported"""
