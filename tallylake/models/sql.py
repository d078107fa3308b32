"""DuckDB reference queries over a snapshot's tables, for the models that have exact results."""

from tallylake.sales.sql import silver_not_null_sql

FREQUENT_PRODUCT_RANGES = f"""
    WITH RECURSIVE ranges AS (
        SELECT DISTINCT store_code, ean_code
        FROM {silver_not_null_sql("store_code", "ean_code")} WHERE stock_units > 0),
    everyone AS (SELECT count(DISTINCT store_code) AS stores FROM ranges),
    members AS (
        SELECT ranges.*, count(*) OVER (PARTITION BY ean_code) / stores AS single
        FROM ranges, everyone),
    subsets(store_code, ean_codes, by_chance) AS (
        SELECT store_code, [ean_code], single FROM members
        UNION ALL
        SELECT store_code, list_append(ean_codes, ean_code), by_chance * single
        FROM subsets JOIN members USING (store_code)
        WHERE ean_code > ean_codes[-1] AND len(ean_codes) < 4)
    SELECT ean_codes, len(ean_codes)::INT AS set_size, count(*) AS store_count,
        count(*) / stores AS support, support / min(by_chance) AS lift
    FROM subsets, everyone WHERE len(ean_codes) > 1
    GROUP BY ean_codes, stores HAVING count(*) >= 3 AND count(*) * 100 >= stores"""

PRICE_ELASTICITY = f"""
    WITH kept AS (
        FROM {silver_not_null_sql("brand", "ean_code", "store_code", "currency")}
        WHERE price > 0 AND sale_units > 0 AND sale_units < stock_units
        QUALIFY price
            <= 2 * min(price::BIGINT) OVER (PARTITION BY brand, ean_code, store_code, currency)),
    centred AS (
        SELECT *, ln(price) - avg(ln(price)) OVER series AS x,
            ln(sale_units) - avg(ln(sale_units)) OVER series AS y,
            min(price) OVER series < max(price) OVER series AS varies
        FROM kept WINDOW series AS (PARTITION BY brand, ean_code, store_code, currency))
    SELECT brand, ean_code, count(*) AS row_count,
        count(DISTINCT (store_code, currency)) FILTER (varies) AS varying_series,
        sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS elasticity
    FROM centred GROUP BY brand, ean_code"""
