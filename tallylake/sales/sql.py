"""DuckDB reference queries for the sales and price reports, run against snapshot tables."""

from tallylake.plans.sql import KEY, star_join_sql

MONTH = "date_trunc('month', date_reported)::DATE"
WEEK = "date_trunc('week', date_reported)::DATE"
TIERS = """(VALUES (1, 100000, 1e30, 3, 20), (2, 50000, 100000, 5, 35), (3, 25000, 50000, 10, 60),
    (4, 15000, 25000, 20, 90), (5, -1e30, 15000, 40, 180))
    tiers(tier, from_price, below_price, stock_min, stock_max)"""


def silver_not_null_sql(*columns: str) -> str:
    """Return a subquery for the silver rows where all the given columns are non-null."""
    return f"(FROM silver_rows WHERE {' AND '.join(f'{name} IS NOT NULL' for name in columns)})"


BRAND_DAILY_SALES = """
    SELECT date_reported, market_code, brand, currency, count(DISTINCT store_code) AS store_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        coalesce(sum(stock_units), 0)::BIGINT AS stock_units,
        coalesce(sum(sale_units::BIGINT * price), 0)::BIGINT AS sale_value,
        coalesce(sum(stock_units::BIGINT * price), 0)::BIGINT AS stock_value,
        CASE WHEN sum(sale_units) FILTER (price IS NOT NULL) > 0
            THEN sale_value / sum(sale_units) FILTER (price IS NOT NULL) END AS average_price
    FROM silver_rows GROUP BY 1, 2, 3, 4"""

GOLD_UNITS_BY_COUNTRY = f"""
    SELECT m.market_name AS country_name, d.month_year, s.currency, count(*) AS row_count,
        count(DISTINCT s.store_code) AS store_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        coalesce(sum(sale_units::BIGINT * price), 0)::BIGINT AS sale_value
    FROM {star_join_sql("silver_rows")} GROUP BY 1, 2, 3"""

SALES_HIERARCHY_ROLLUP = """
    WITH totals AS (
        SELECT (4 - grouping(market_code) - grouping(distributor_code) - grouping(retailer_code)
                - grouping(store_code))::INT AS depth,
            market_code, distributor_code, retailer_code, store_code, count(*) AS row_count,
            count(DISTINCT ean_code) AS product_count,
            coalesce(sum(sale_units), 0)::BIGINT AS units_sold
        FROM silver_rows GROUP BY ROLLUP (market_code, distributor_code, retailer_code, store_code)
        HAVING row_count > 0)
    SELECT c.*, CASE WHEN p.units_sold > 0 THEN c.units_sold / p.units_sold END AS parent_share
    FROM totals c LEFT JOIN totals p ON p.depth = c.depth - 1
        AND p.market_code IS NOT DISTINCT FROM if(c.depth > 1, c.market_code, NULL)
        AND p.distributor_code IS NOT DISTINCT FROM if(c.depth > 2, c.distributor_code, NULL)
        AND p.retailer_code IS NOT DISTINCT FROM if(c.depth > 3, c.retailer_code, NULL)"""

CHANNEL_QUARTER_CUBE = """
    SELECT grouping(brand, channel_mode, quarter_year)::INT AS totals_mask, brand, channel_mode,
        quarter_year, count(*) AS row_count, count(DISTINCT store_code) AS store_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold
    FROM (SELECT *,
            (SELECT min(channel_mode) FROM dim_customer c WHERE c.store_code = s.store_code)
                AS channel_mode,
            (SELECT min(quarter_year) FROM dim_date
                WHERE date_code = strftime(date_reported, '%Y%m%d')::BIGINT) AS quarter_year
        FROM silver_rows s)
    GROUP BY CUBE (brand, channel_mode, quarter_year) HAVING row_count > 0"""

SALES_MIX_BY_SPECIFICATION = " UNION ALL ".join(
    f"""
    SELECT market_code, month_start, '{name}' AS spec_name, spec_value,
        sum(sale_units)::BIGINT AS units_sold,
        sum(sale_units) / sum(sum(sale_units)) OVER (PARTITION BY market_code, month_start)
            AS unit_share
    FROM (SELECT *, {MONTH} AS month_start, (SELECT min({name})::VARCHAR FROM dim_product p
                WHERE p.brand = s.brand AND p.ean_code = s.ean_code) AS spec_value
        FROM {silver_not_null_sql("market_code", "date_reported")} s WHERE sale_units > 0)
    GROUP BY market_code, month_start, spec_value"""
    for name in ("ram_gb", "refresh_rate_hz", "processor_chipset", "launch_year")
)

BRAND_SHARE_WEEKLY = f"""
    WITH weekly AS (
        SELECT market_code, {WEEK} AS week_start, brand, sum(sale_units)::BIGINT AS units_sold
        FROM {silver_not_null_sql("market_code", "brand", "date_reported", "sale_units")} GROUP BY ALL),
    shares AS (
        SELECT *, rank() OVER (w ORDER BY units_sold DESC)::INT AS brand_rank,
            CASE WHEN sum(units_sold) OVER w > 0 THEN units_sold / sum(units_sold) OVER w END
                AS unit_share
        FROM weekly WINDOW w AS (PARTITION BY market_code, week_start))
    SELECT a.market_code, a.week_start, a.brand, a.units_sold, a.unit_share,
        b.unit_share AS previous_share, a.brand_rank
    FROM shares a LEFT JOIN shares b
        ON a.market_code = b.market_code AND a.brand = b.brand
        AND b.week_start = a.week_start - 7"""

TOP_PRODUCTS_PER_DISTRIBUTOR = f"""
    WITH counted AS (
        SELECT *, {MONTH} AS month_start, count(model) OVER (
            PARTITION BY distributor_code, month_start, brand, ean_code, model) AS uses
        FROM {silver_not_null_sql("distributor_code", "brand", "ean_code", "date_reported", "sale_units")}),
    products AS (
        SELECT distributor_code, month_start, brand, ean_code,
            first(model ORDER BY uses DESC, model) AS model, sum(sale_units)::BIGINT AS units_sold
        FROM counted GROUP BY 1, 2, 3, 4 HAVING units_sold > 0)
    SELECT distributor_code, month_start,
        row_number() OVER (PARTITION BY distributor_code, month_start
            ORDER BY units_sold DESC, brand, ean_code)::INT AS sales_rank,
        brand, ean_code, model, units_sold
    FROM products QUALIFY sales_rank <= 10"""

PRODUCT_ABC_CLASSES = f"""
    WITH products AS (
        SELECT market_code, currency, brand, ean_code,
            sum(sale_units::BIGINT * price)::BIGINT AS sale_value
        FROM {silver_not_null_sql("market_code", "currency", "brand", "ean_code")}
        GROUP BY 1, 2, 3, 4 HAVING sale_value > 0)
    SELECT * EXCLUDE (running, overall), running / overall AS cumulative_share,
        CASE WHEN (running - sale_value) * 100 < overall * 80 THEN 'A'
            WHEN (running - sale_value) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, sum(sale_value) OVER w AS overall,
            sum(sale_value) OVER (w ORDER BY sale_value DESC, brand, ean_code) AS running
        FROM products WINDOW w AS (PARTITION BY market_code, currency))"""

STORE_RUNNING_SALES = f"""
    WITH daily AS (
        SELECT store_code, brand, date_reported, coalesce(sum(sale_units), 0)::BIGINT AS units_sold
        FROM {silver_not_null_sql("store_code", "brand", "date_reported")} GROUP BY ALL)
    SELECT a.*,
        sum(b.units_sold) FILTER (a.date_reported - b.date_reported < 7)::BIGINT AS units_7d,
        sum(b.units_sold) FILTER (a.date_reported - b.date_reported < 28)::BIGINT AS units_28d,
        sum(b.units_sold) FILTER (b.date_reported >= date_trunc('month', a.date_reported))::BIGINT
            AS units_month_to_date,
        count(*) FILTER (a.date_reported - b.date_reported < 28)::INT AS days_reported_28d
    FROM daily a JOIN daily b ON a.store_code = b.store_code AND a.brand = b.brand
        AND a.date_reported - b.date_reported BETWEEN 0 AND 31
    GROUP BY ALL"""

LIKE_FOR_LIKE_GROWTH = f"""
    WITH months AS (
        SELECT distributor_code, store_code, {MONTH} AS month_start, sum(sale_units) AS units
        FROM {silver_not_null_sql("distributor_code", "store_code", "date_reported", "sale_units")}
        GROUP BY 1, 2, 3 HAVING count(DISTINCT date_reported) >= 20)
    SELECT a.distributor_code, a.month_start, count(*) AS store_count,
        sum(a.units)::BIGINT AS units_sold, sum(b.units)::BIGINT AS previous_units,
        CASE WHEN previous_units > 0 THEN (units_sold - previous_units) / previous_units END
            AS growth
    FROM months a JOIN months b ON a.distributor_code = b.distributor_code
        AND a.store_code = b.store_code AND b.month_start = a.month_start - INTERVAL 1 MONTH
    GROUP BY 1, 2"""

LOCAL_PRICE_LIST = f"""
    SELECT prefix, brand, ean_code, model, currency, local_price, tier, stock_min, stock_max
    FROM (SELECT *, greatest(round_even(base_price * fx * factor, 0), 1)::BIGINT AS local_price
        FROM catalogue, market_rates)
    JOIN {TIERS} ON local_price >= from_price AND local_price < below_price"""

PRICE_LIST_DEVIATIONS = f"""
    SELECT distributor_code, s.brand, s.ean_code, local_price AS list_price, count(*) AS row_count,
        count(*) FILTER (s.currency IS DISTINCT FROM l.currency) AS wrong_currency,
        count(*) FILTER (s.currency = l.currency AND price::BIGINT * 10 < local_price * 9)
            AS rows_under,
        count(*) FILTER (s.currency = l.currency AND price::BIGINT * 10 > local_price * 11)
            AS rows_over,
        min(price) FILTER (s.currency = l.currency) AS min_price,
        max(price) FILTER (s.currency = l.currency) AS max_price
    FROM {silver_not_null_sql("price")} s JOIN ({LOCAL_PRICE_LIST}) l
        ON s.brand = l.brand AND s.ean_code = l.ean_code AND prefix = left(distributor_code, 3)
    GROUP BY ALL"""

PRICE_PERIODS = f"""
    WITH daily AS (
        SELECT store_code, ean_code, currency, date_reported AS day, min(price) AS price,
            sum(sale_units) AS units
        FROM {silver_not_null_sql("store_code", "ean_code", "currency", "date_reported")}
        WHERE price > 0 GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY store_code, ean_code, currency ORDER BY day)
            - row_number() OVER (PARTITION BY store_code, ean_code, currency, price ORDER BY day)
            AS run
        FROM daily)
    SELECT store_code, ean_code, currency, min(day) AS first_date, max(day) AS last_date, price,
        lag(price) OVER (PARTITION BY store_code, ean_code, currency ORDER BY min(day))
            AS previous_price,
        count(*)::INT AS reported_days, coalesce(sum(units), 0)::BIGINT AS units_sold
    FROM runs GROUP BY store_code, ean_code, currency, price, run"""

EURO_SALES_VALUES = f"""
    WITH rates AS (SELECT currency, min(fx) AS fx FROM market_rates WHERE fx > 0 GROUP BY currency)
    SELECT {KEY}, currency, conversion_rate,
        sale_units::BIGINT * price * conversion_rate AS total_sale_price_eur_value,
        stock_units::BIGINT * price * conversion_rate AS total_stock_price_eur_value
    FROM silver_rows LEFT JOIN (
        SELECT currency, (SELECT fx FROM rates WHERE currency = 'EUR') / fx AS conversion_rate
        FROM rates) USING (currency)"""
