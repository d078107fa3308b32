"""DuckDB reference queries that define the expected stock reports for a snapshot."""

from tallylake.sales.sql import MONTH, TIERS, WEEK, silver_not_null_sql

_DAILY_CTE = f"""
    daily AS (
        SELECT store_code, ean_code, date_reported AS day, sum(stock_units)::BIGINT AS stock,
            sum(sale_units)::BIGINT AS sales
        FROM {silver_not_null_sql("store_code", "ean_code", "date_reported", "stock_units", "sale_units")}
        GROUP BY ALL)"""

DAYS_OF_COVER = f"""
    WITH {_DAILY_CTE}
    SELECT store_code, ean_code, max(day) AS stock_date, arg_max(stock - sales, day) AS units_left,
        avg(sales) AS daily_sales,
        CASE WHEN daily_sales > 0 THEN units_left / daily_sales END AS cover_days,
        units_left > 0 AND cover_days IS NULL AS dead_stock
    FROM daily WHERE DATE '2026-02-01' - day BETWEEN 0 AND 27 GROUP BY 1, 2"""

STOCKOUT_SPELLS = f"""
    WITH {_DAILY_CTE},
    spells AS (
        SELECT store_code, ean_code, min(day) AS first_date, max(day) AS last_date,
            count(*)::INT AS spell_days
        FROM (SELECT *, day - row_number() OVER (
                PARTITION BY store_code, ean_code ORDER BY day)::INT AS run
            FROM daily WHERE stock <= 0)
        GROUP BY store_code, ean_code, run)
    SELECT store_code, ean_code, first_date, last_date, spell_days,
        min(day) FILTER (day > last_date) AS restocked_on, spell_days * avg(sales) AS lost_units
    FROM spells LEFT JOIN (FROM daily WHERE stock > 0) USING (store_code, ean_code)
    GROUP BY 1, 2, 3, 4, 5"""

IMPLIED_STOCK_RECEIPTS = f"""
    WITH {_DAILY_CTE}
    SELECT store_code, ean_code, count(*) AS day_pairs, count(*) FILTER (moved > 0) AS receipts,
        sum(greatest(moved, 0))::BIGINT AS received_units,
        sum(greatest(-moved, 0))::BIGINT AS lost_units, max(day) FILTER (moved > 0) AS last_receipt
    FROM (SELECT b.store_code, b.ean_code, b.day, b.stock - a.stock + a.sales AS moved
        FROM daily a JOIN daily b
            ON a.store_code = b.store_code AND a.ean_code = b.ean_code AND b.day = a.day + 1)
    GROUP BY ALL"""

DAILY_STOCK_FILL = f"""
    WITH {_DAILY_CTE},
    calendar AS (
        SELECT store_code, ean_code,
            unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS stock_date
        FROM daily GROUP BY 1, 2)
    SELECT c.*, if(stock_date = day, stock, greatest(stock - sales, 0)) AS stock_units,
        (stock_date - day)::INT AS age_days
    FROM calendar c ASOF JOIN daily d
        ON c.store_code = d.store_code AND c.ean_code = d.ean_code AND stock_date >= day
    WHERE age_days <= 7"""

MONTH_END_STOCK = f"""
    SELECT month_start, market_code, brand, currency, count(*) AS row_count,
        sum(stock_units)::BIGINT AS stock_units,
        coalesce(sum(stock_units::BIGINT * price), 0)::BIGINT AS stock_value,
        min(date_reported) AS oldest_date
    FROM (SELECT *, {MONTH} AS month_start
        FROM {silver_not_null_sql("store_code", "ean_code", "date_reported", "stock_units")}
        QUALIFY date_reported
            = max(date_reported) OVER (PARTITION BY store_code, ean_code, month_start))
    GROUP BY 1, 2, 3, 4"""

STOCK_BAND_CHECK = f"""
    SELECT distributor_code, tier, stock_low, stock_high,
        count(*) FILTER (stock_units < stock_low) AS rows_below,
        count(*) FILTER (stock_units BETWEEN stock_low AND stock_high) AS rows_within,
        count(*) FILTER (stock_units > stock_high) AS rows_above
    FROM (SELECT *,
            0.85::DOUBLE + (try_cast(right(distributor_code, 2) AS INT) - 1) * 0.03::DOUBLE
                AS scale,
            trunc(stock_min * scale)::INT AS stock_low, trunc(stock_max * scale)::INT AS stock_high
        FROM {silver_not_null_sql("stock_units")}
        JOIN {TIERS} ON price >= from_price AND price < below_price
        WHERE regexp_matches(distributor_code, '[0-9][0-9]$'))
    GROUP BY ALL"""

RETAILER_SELL_THROUGH = f"""
    SELECT *, CASE WHEN units_offered > 0 THEN units_sold / units_offered END AS sell_through,
        CASE WHEN sum(units_offered) OVER w > 0
            THEN sum(units_sold) OVER w / sum(units_offered) OVER w END AS distributor_sell_through
    FROM (SELECT {WEEK} AS week_start, distributor_code, retailer_code, brand,
            sum(sale_units)::BIGINT AS units_sold, sum(stock_units)::BIGINT AS units_offered
        FROM {silver_not_null_sql("date_reported", "stock_units", "sale_units")} GROUP BY ALL)
    WINDOW w AS (PARTITION BY week_start, distributor_code, brand)"""

PRODUCT_DISTRIBUTION = f"""
    WITH facts AS (
        SELECT *, {WEEK} AS week_start
        FROM {silver_not_null_sql("market_code", "store_code", "date_reported")}),
    stores AS (
        SELECT market_code, week_start, store_code,
            coalesce(sum(sale_units) FILTER (sale_units > 0), 0) AS weight
        FROM facts GROUP BY ALL),
    markets AS (
        SELECT market_code, week_start, count(*) AS active, sum(weight) AS all_weight
        FROM stores GROUP BY ALL),
    stocked AS (
        SELECT DISTINCT market_code, week_start, store_code, brand, ean_code FROM facts
        WHERE stock_units > 0 AND brand IS NOT NULL AND ean_code IS NOT NULL)
    SELECT market_code, week_start, brand, ean_code, count(*) AS store_count,
        count(*) / active AS numeric_share, sum(weight) / nullif(all_weight, 0) AS weighted_share
    FROM stocked JOIN stores USING (market_code, week_start, store_code)
    JOIN markets USING (market_code, week_start)
    GROUP BY market_code, week_start, brand, ean_code, active, all_weight"""
