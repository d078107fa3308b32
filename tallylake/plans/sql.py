"""DuckDB reference queries that compute the batch jobs' expected results from snapshot tables."""

KEY = "distributor_code, retailer_code, store_code, ean_code, date_reported"
LINE_COLUMNS = """brand, model, distributor_code, retailer_code, store_code, ean_code, currency, price,
    stock_units, sale_units, date_reported, file_name, load_timestamp"""
PRECEDENCE_ORDER = """load_timestamp DESC, file_name DESC, brand DESC NULLS LAST, model DESC NULLS LAST,
    currency DESC NULLS LAST, price DESC NULLS LAST, stock_units DESC NULLS LAST,
    sale_units DESC NULLS LAST"""
IS_WORKBOOK = r"regexp_matches(lower(file_path), '\.(xlsx|xls|xlsm)$')"
IS_RUN_INPUT = f"""(starts_with(file_path, 'landing/') AND {IS_WORKBOOK}
    OR starts_with(file_path, 'transformed/') AND ends_with(lower(file_path), '.csv'))"""
HEADER = (
    "'Brand,Model,Price,Distributor_code,Retailer_code,Store_code,EAN_code,Currency,"
    "Stock_units,Sale_units'"
)


def latest_rows_sql(source: str, key: str = KEY) -> str:
    """Build SQL that deduplicates a table or subquery into silver rows, keeping the latest."""
    return f"""
    SELECT left(distributor_code, 3) AS market_code, {LINE_COLUMNS} FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {PRECEDENCE_ORDER}) = 1"""


def star_join_sql(source: str) -> str:
    """Build a join of silver ``s`` to market ``m``, calendar ``d``, product ``p`` and store ``c``."""
    return f"""{source} s
    LEFT JOIN dim_market m ON s.market_code = m.market_code3
    LEFT JOIN dim_date d ON strftime(s.date_reported, '%Y%m%d')::BIGINT = d.date_code
    LEFT JOIN dim_product p ON s.brand = p.brand AND s.ean_code = p.ean_code
    LEFT JOIN dim_customer c ON s.store_code = c.store_code"""


def _gold_sql(source: str, run_time: str) -> str:
    return f"""
    SELECT s.brand AS tech_brand_name, NULL::VARCHAR AS brand_segment,
        m.market_name AS tech_orga_country_name,
        struct_pack(country_name := m.market_name, m.market_code2, m.market_code3,
            zone_code := NULL::VARCHAR, zone_name := NULL::VARCHAR) AS geography,
        struct_pack(period_date := s.date_reported, d.year, d.month, d.week_num, d.month_year,
            d.quarter, d.quarter_year) AS transaction_date,
        struct_pack(product_code := s.ean_code, s.brand, s.model,
            display := p.display_specification, processor := p.processor_chipset,
            rear_camera := p.front_camera, p.back_camera, ram := p.ram_gb, rom := p.rom_options,
            refresh_rate := p.refresh_rate_hz, year_of_launch := p.launch_year) AS product,
        struct_pack(s.distributor_code, c.distributor_name, s.retailer_code, c.retailer_name,
            s.store_code, c.store_name, c.channel_mode) AS customer,
        struct_pack(s.currency, m.hub_currency, conversion_rate := NULL::VARCHAR) AS currency,
        struct_pack(asp_local := s.price, units_sold := s.sale_units,
            sale_value := s.sale_units::BIGINT * s.price,
            total_sale_price_eur_value := NULL::VARCHAR, s.stock_units,
            stock_value := s.stock_units::BIGINT * s.price,
            total_stock_price_eur_value := NULL::VARCHAR) AS fact_value,
        struct_pack(s.file_name, file_creation_date := s.load_timestamp,
            load_timestamp := TIMESTAMP '{run_time}') AS metadata_technical
    FROM {star_join_sql(source)}"""


def _parse_integer(field: str, sql_type: str) -> str:
    return rf"try_cast(regexp_extract({field}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS {sql_type})"


def _clean(column: str) -> str:
    whitespace_normalized = rf"regexp_replace({column}, '[\t\n\r\x{{A0}}]', ' ', 'g')"
    non_printing_pattern = r"[\x00-\x1F\x7F-\x{9F}\x{200B}\x{FEFF}\x{FFFD}]"
    printable_text = (
        f"regexp_replace({whitespace_normalized}, '{non_printing_pattern}', '', 'g')"
    )
    return f"nullif(trim(regexp_replace({printable_text}, ' +', ' ', 'g'), ' '), '')"


def _clean_code(column: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate({_clean(column)}, '{letters}', '{letters.upper()}')"


# Defines the CTEs ``loadable`` (files) and ``records`` (their non-empty lines, numbered from 1).
CSV_RECORDS = r"""
    loadable AS (
        SELECT file_path,
            list_filter(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                lambda line: line <> '') AS lines
        FROM csv_files
        WHERE regexp_full_match(file_path, 'transformed/[^/]+/[^/]*\.csv')
            AND split_part(file_path, '/', 2) IN (SELECT folder FROM sheet_folders)),
    records AS (
        SELECT file_path, header, number, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS f
        FROM (SELECT file_path, lines[1] AS header, unnest(lines) AS line,
            generate_subscripts(lines, 1) AS number FROM loadable))"""

# The rows appended by a bronze load, with the folder's load order in place of the load timestamp.
LOADED_LINES = f"""
    WITH {CSV_RECORDS},
    named AS (
        SELECT f, split_part(file_path, '/', 2) AS brand_folder,
            split_part(file_path, '/', 3) AS file_name,
            split_part(split_part(file_name, '_', -1), '.', 1) AS date_text
        FROM records WHERE number > 1 AND header = {HEADER})
    SELECT brand_folder, nullif(f[1], '') AS brand, nullif(f[2], '') AS model,
        nullif(f[4], '') AS distributor_code, nullif(f[5], '') AS retailer_code,
        nullif(f[6], '') AS store_code, {_parse_integer("f[7]", "BIGINT")} AS ean_code,
        nullif(f[8], '') AS currency, {_parse_integer("f[3]", "INT")} AS price,
        {_parse_integer("f[9]", "INT")} AS stock_units, {_parse_integer("f[10]", "INT")} AS sale_units,
        if(regexp_full_match(date_text, '[0-9]{{8}}'), try_strptime(date_text, '%Y%m%d')::DATE,
            NULL) AS date_reported,
        file_name,
        (SELECT min(load_order) FROM sheet_folders WHERE folder = brand_folder) AS load_timestamp
    FROM named"""

BRONZE_SILVER_RESTART = (
    f"SELECT * EXCLUDE (load_timestamp) FROM ({latest_rows_sql(f'({LOADED_LINES})')})"
)

# Assumes every partition is smaller than half the target file size.
BRONZE_COMPACTION = """
    SELECT brand_folder, date_reported, count(*) AS row_count,
        coalesce(sum(sale_units), 0)::BIGINT AS units_sold,
        count(DISTINCT load_timestamp) AS files_before, 1::BIGINT AS files_after
    FROM bronze_rows GROUP BY brand_folder, date_reported"""

SILVER_FULL_LOAD = latest_rows_sql("bronze_rows")

SILVER_DEDUP_BY_BRAND = latest_rows_sql("bronze_rows", f"brand, {KEY}")

SILVER_AS_OF = latest_rows_sql("""(
    FROM (FROM bronze_rows UNION ALL BY NAME FROM silver_rows)
    WHERE load_timestamp <= TIMESTAMP '2026-02-16')""")

LOAD_ROLLBACK = f"""
    WITH judged AS (
        SELECT *, (max(load_timestamp) OVER (PARTITION BY {KEY}))::DATE = '2026-02-16' AS restored
        FROM bronze_rows)
    SELECT left(distributor_code, 3) AS market_code, {LINE_COLUMNS}, restored FROM judged
    WHERE load_timestamp::DATE <> '2026-02-16'
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {PRECEDENCE_ORDER}) = 1"""

SILVER_DAILY_LOAD = f"""
    WITH of_day AS (SELECT * FROM bronze_rows WHERE date_reported = DATE '2026-02-01')
    SELECT market_code, {LINE_COLUMNS} FROM silver_rows
    WHERE date_reported IS DISTINCT FROM DATE '2026-02-01' OR NOT EXISTS (FROM of_day)
    UNION ALL {latest_rows_sql("of_day")}"""

SILVER_UPSERT = latest_rows_sql(
    f"(SELECT {LINE_COLUMNS} FROM silver_rows UNION ALL SELECT {LINE_COLUMNS} FROM bronze_rows)"
)

SILVER_TEXT_CLEANUP = latest_rows_sql(f"""(
    SELECT * REPLACE (
        {_clean("brand")} AS brand, {_clean("model")} AS model,
        {_clean_code("currency")} AS currency,
        {_clean_code("distributor_code")} AS distributor_code,
        {_clean_code("retailer_code")} AS retailer_code, {_clean_code("store_code")} AS store_code)
    FROM bronze_rows)""")

SILVER_FILE_REPLACE = latest_rows_sql(
    """(
    SELECT * FROM bronze_rows
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY brand_folder, file_name))"""
)

SILVER_CHANGE_FEED = f"""
    SELECT n.distributor_code, n.retailer_code, n.store_code, n.ean_code, n.date_reported,
        if(o.file_name IS NULL, 'insert', 'update') AS change_type,
        o.brand AS old_brand, n.brand AS new_brand, o.model AS old_model, n.model AS new_model,
        o.currency AS old_currency, n.currency AS new_currency,
        o.price AS old_price, n.price AS new_price,
        o.stock_units AS old_stock_units, n.stock_units AS new_stock_units,
        o.sale_units AS old_sale_units, n.sale_units AS new_sale_units,
        n.file_name, n.load_timestamp
    FROM ({SILVER_UPSERT}) n
    LEFT JOIN silver_rows o ON n.distributor_code IS NOT DISTINCT FROM o.distributor_code
        AND n.retailer_code IS NOT DISTINCT FROM o.retailer_code
        AND n.store_code IS NOT DISTINCT FROM o.store_code
        AND n.ean_code IS NOT DISTINCT FROM o.ean_code
        AND n.date_reported IS NOT DISTINCT FROM o.date_reported
    WHERE o.file_name IS NULL
        OR row(o.brand, o.model, o.currency, o.price, o.stock_units, o.sale_units)
        IS DISTINCT FROM row(n.brand, n.model, n.currency, n.price, n.stock_units, n.sale_units)"""

REPORT_VERSION_HISTORY = f"""
    WITH loads AS (
        SELECT *, to_json(struct_pack(brand, model, currency, price, stock_units, sale_units)) AS v
        FROM ({latest_rows_sql("bronze_rows", f"{KEY}, load_timestamp")})),
    starts AS (
        SELECT * FROM loads
        QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY {KEY} ORDER BY load_timestamp))
    SELECT {KEY}, (row_number() OVER w)::INT AS version_num, brand, model, currency, price,
        stock_units, sale_units, file_name, load_timestamp AS valid_from,
        lead(load_timestamp) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY {KEY} ORDER BY load_timestamp)"""

SKEWED_CALENDAR_JOIN = f"""
    SELECT {KEY}, sale_units, strftime(date_reported, '%Y%m%d') AS date_key,
        d.year, d.month, d.week_num, d.month_year, d.quarter, d.quarter_year
    FROM silver_rows
    LEFT JOIN dim_date d ON strftime(date_reported, '%Y%m%d') = d.date_code::VARCHAR"""

GOLD_REFRESH = _gold_sql("silver_rows", "2026-03-07 01:00:00")

GOLD_INCREMENTAL_REFRESH = f"""
    WITH touched AS (SELECT DISTINCT date_reported AS day FROM bronze_rows),
    kept AS (FROM silver_rows ANTI JOIN touched ON date_reported IS NOT DISTINCT FROM day),
    rebuilt AS (FROM ({SILVER_UPSERT}) SEMI JOIN touched ON date_reported IS NOT DISTINCT FROM day)
    {_gold_sql("kept", "2026-02-02 02:00:00")}
    UNION ALL {_gold_sql("rebuilt", "2026-03-07 01:00:00")}"""

ARCHIVE_PATH = """if(len(string_split(file_path, '/')) >= 3,
    'archive_' || split_part(file_path, '/', 1) || '/2026-03-07/' || split_part(file_path, '/', 2)
        || '/' || split_part(file_path, '/', -1), NULL)"""

ARCHIVE_FILES = f"""
    SELECT file_path, split_part(file_path, '/', 1) AS area,
        if({ARCHIVE_PATH} IS NULL, 'skipped', 'moved') AS status, {ARCHIVE_PATH} AS dest_path,
        size_bytes
    FROM (SELECT file_path, octet_length(content) AS size_bytes FROM landing_files
        UNION ALL SELECT file_path, strlen(content) FROM csv_files)
    WHERE {IS_RUN_INPUT}"""

# Assumes every delivery fits in one workbook.
WORKBOOK_EXPORT = """
    SELECT format('landing/{}/{}_{}.xlsx', folder, distributor_code,
            strftime(date_reported, '%Y%m%d')) AS file_path,
        count(DISTINCT brand)::INT AS sheet_count, count(*) AS row_count, 'written' AS status
    FROM silver_rows
    JOIN (SELECT prefix, min(folder) AS folder FROM market_rates GROUP BY prefix)
        ON prefix = left(distributor_code, 3)
    WHERE regexp_full_match(distributor_code, '[A-Z]{3}DST[0-9]{2,}')
        AND date_reported IS NOT NULL AND brand IN (SELECT sheet FROM sheet_folders)
    GROUP BY 1"""

ARCHIVE_RESUME_PLAN = f"""
    SELECT *, CASE WHEN dest_path IS NULL THEN 'bad_path'
        WHEN dest_path IN (SELECT file_path FROM bucket_objects) THEN 'skip'
        ELSE 'move' END AS outcome
    FROM (SELECT file_path, split_part(file_path, '/', 1) AS area, {ARCHIVE_PATH} AS dest_path
        FROM bucket_objects WHERE {IS_RUN_INPUT})"""
