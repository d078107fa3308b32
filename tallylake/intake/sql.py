"""DuckDB reference queries defining the expected results of the intake checks on a snapshot."""

from tallylake.plans.sql import CSV_RECORDS, HEADER, IS_RUN_INPUT, IS_WORKBOOK
from tallylake.schemas import REPORT_COLUMNS

CSV_NAME = r"regexp_replace(split_part(file_path, '/', -1), '\.[^.]*$', '.csv')"

_BOTH_LAYERS = "(FROM bronze_rows UNION ALL BY NAME FROM silver_rows)"

FILE_MANIFEST = f"""
    SELECT file_path, split_part(file_path, '/', 1) AS area,
        split_part(file_path, '/', 2) AS folder, split_part(file_path, '/', -1) AS file_name,
        size_bytes, uploaded_at,
        area = 'landing' AND upper(folder) = upper('ibrésia') AS in_country,
        contains(file_name, '20260304') AS in_run_date
    FROM bucket_objects WHERE {IS_RUN_INPUT} AND file_path LIKE '%/%/%'"""

PENDING_CONVERSIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY dest_path) AS claimants
    FROM (SELECT file_path, sheet, split_part(file_path, '/', 2) AS country,
            'transformed/' || folder || '/' || {CSV_NAME} AS dest_path
        FROM bucket_objects, sheet_folders
        WHERE file_path LIKE 'landing/%/%' AND {IS_WORKBOOK} AND folder <> '')
    WHERE dest_path NOT IN (SELECT file_path FROM bucket_objects)"""

MISFILED_WORKBOOKS = f"""
    WITH workbooks AS (
        SELECT file_path, tags,
            split_part(file_path, '/', if(file_path LIKE 'landing/%', 2, 3)) AS folder,
            split_part(split_part(split_part(file_path, '/', -1), '_', 1), '.', 1) AS sender,
            split_part(split_part(split_part(file_path, '/', -1), '_', -1), '.', 1) AS date_text
        FROM bucket_objects
        WHERE {IS_WORKBOOK} AND regexp_matches(file_path, '^(landing|archive_landing/[^/]*)/.*/'))
    SELECT file_path, 'folder' AS problem, folder, sender FROM workbooks w
    WHERE NOT EXISTS (FROM market_rates m
        WHERE m.prefix = left(w.sender, 3) AND upper(m.folder) = upper(w.folder))
    UNION ALL SELECT file_path, 'name_date', folder, sender FROM workbooks
    WHERE NOT regexp_full_match(date_text, '[0-9]{{8}}')
        OR try_strptime(date_text, '%Y%m%d') IS NULL
    UNION ALL SELECT file_path, 'untagged', folder, sender FROM workbooks
    WHERE tags.run_date IS NULL OR tags.country IS NULL OR tags.distributor IS NULL
    UNION ALL SELECT file_path, 'tag_mismatch', folder, sender FROM workbooks
    WHERE tags.distributor <> sender OR tags.run_date <> date_text"""

ARCHIVE_REPLAY_LIST = r"""
    WITH archived AS (
        SELECT split_part(file_path, '/', 3) AS folder, split_part(file_path, '/', 4) AS file_name,
            file_path, try_cast(split_part(file_path, '/', 2) AS DATE) AS archived_on, size_bytes
        FROM bucket_objects
        WHERE regexp_full_match(file_path, 'archive_transformed/\d{4}-\d\d-\d\d/[^/]*/[^/]*\.csv'))
    SELECT *, count(*) OVER file AS copies,
        'transformed/' || folder || '/' || file_name AS restore_path,
        restore_path IN (SELECT file_path FROM bucket_objects) AS occupied
    FROM archived WHERE archived_on IS NOT NULL
    WINDOW file AS (PARTITION BY folder, file_name)
    QUALIFY archived_on = max(archived_on) OVER file"""

LOST_DELIVERIES = f"""
    WITH lost AS (
        SELECT file_path, {CSV_NAME} AS csv_name, uploaded_at FROM bucket_objects
        WHERE starts_with(file_path, 'archive_landing/') AND {IS_WORKBOOK}
            AND csv_name NOT IN (SELECT file_name FROM {_BOTH_LAYERS})),
    outputs AS (
        SELECT split_part(file_path, '/', -1) AS name FROM bucket_objects
        WHERE regexp_matches(file_path, '^(archive_)?transformed/'))
    SELECT file_path, csv_name, if(count(name) = 0, 'not_converted', 'no_rows') AS stage,
        count(name) AS csv_count, uploaded_at
    FROM lost LEFT JOIN outputs ON name = csv_name GROUP BY file_path, csv_name, uploaded_at"""

CSV_HEADER_CHECK = f"""
    WITH {CSV_RECORDS},
    headers AS (
        SELECT file_path, coalesce(f, []) AS names, string_split({HEADER}, ',') AS expected
        FROM loadable LEFT JOIN (FROM records WHERE number = 1) USING (file_path))
    SELECT file_path,
        CASE WHEN len(names) = 0 THEN 'empty' WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status,
        list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
        list_filter(names, lambda name: NOT list_contains(expected, name)) AS extra_columns,
        count(f) AS data_lines, count(*) FILTER (len(f) <> len(names)) AS ragged_lines
    FROM headers LEFT JOIN (FROM records WHERE number > 1) USING (file_path)
    GROUP BY file_path, names, expected"""

_COLUMNS_BY_NAME = ", ".join(
    f"nullif(f[list_position(names, '{name}')], '') AS {name}"
    for name in REPORT_COLUMNS
)

CSV_UNION_BY_NAME = f"""
    WITH {CSV_RECORDS},
    headers AS (
        SELECT file_path, list_transform(f, lambda name: lower(trim(name, ' '))) AS names
        FROM records WHERE number = 1)
    SELECT file_path, {_COLUMNS_BY_NAME} FROM records JOIN headers USING (file_path) WHERE number > 1"""

CSV_CAST_LOSSES = rf"""
    WITH {CSV_RECORDS},
    fields AS (
        SELECT file_path, unnest(['price', 'ean_code', 'stock_units', 'sale_units']) AS column_name,
            unnest([f[3], f[7], f[9], f[10]]) AS raw_value
        FROM records WHERE number > 1 AND header = {HEADER}),
    judged AS (
        SELECT *, trim(raw_value, ' ') AS text, split_part(text, '.', 1) AS whole,
            CASE WHEN NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]*)?') THEN 'not_number'
                WHEN try_cast(whole AS BIGINT) IS NULL
                    OR column_name <> 'ean_code' AND try_cast(whole AS INT) IS NULL THEN 'overflow'
                WHEN regexp_matches(split_part(text, '.', 2), '[1-9]') THEN 'fraction' END AS loss
        FROM fields WHERE raw_value <> '')
    SELECT file_path, column_name, raw_value, loss, count(*) AS line_count
    FROM judged WHERE loss IS NOT NULL GROUP BY ALL"""

DELIVERY_LATENESS = f"""
    SELECT distributor_code, count(*) AS deliveries, count(*) FILTER (late > 0) AS late_deliveries,
        count(*) FILTER (load_dates > 1) AS resent_deliveries, avg(late) AS mean_days_late,
        max(late)::INT AS max_days_late
    FROM (SELECT distributor_code, count(DISTINCT load_timestamp::DATE) AS load_dates,
            greatest(min(load_timestamp)::DATE - date_reported - 1, 0) AS late
        FROM {_BOTH_LAYERS} WHERE distributor_code IS NOT NULL AND date_reported IS NOT NULL
        GROUP BY distributor_code, date_reported)
    GROUP BY distributor_code"""

MISSING_DELIVERIES = f"""
    WITH reported AS (
        SELECT DISTINCT distributor_code, date_reported AS day FROM {_BOTH_LAYERS}
        WHERE date_reported <= DATE '2026-02-22'
            AND regexp_full_match(distributor_code, '[A-Z]{{3}}DST[0-9]{{2,}}')),
    owed AS (
        SELECT distributor_code,
            unnest(generate_series(min(day), DATE '2026-02-22', INTERVAL 1 DAY))::DATE AS day
        FROM reported GROUP BY distributor_code),
    missing AS (
        SELECT *, day - (row_number() OVER (PARTITION BY distributor_code ORDER BY day))::INT AS run
        FROM (FROM owed EXCEPT FROM reported))
    SELECT distributor_code, min(day) AS gap_start, max(day) AS gap_end,
        count(*)::INT AS missing_days, max(day) = DATE '2026-02-22' AS still_open
    FROM missing GROUP BY distributor_code, run"""

STALE_FILE_DETECTION = f"""
    WITH loads AS (
        SELECT brand_folder, file_name, load_timestamp, date_reported,
            list_sort(list(DISTINCT json_array({", ".join(REPORT_COLUMNS)})::VARCHAR)) AS content
        FROM bronze_rows WHERE date_reported IS NOT NULL GROUP BY ALL)
    SELECT a.brand_folder, a.file_name, a.load_timestamp, a.date_reported,
        b.date_reported AS original_date, b.file_name AS original_file,
        len(a.content) AS line_count
    FROM loads a JOIN loads b ON a.brand_folder = b.brand_folder AND a.content = b.content
        AND b.date_reported < a.date_reported
    QUALIFY row_number() OVER (
        PARTITION BY a.brand_folder, a.file_name, a.load_timestamp, a.date_reported
        ORDER BY b.date_reported, b.file_name) = 1"""
