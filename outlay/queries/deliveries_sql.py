"""DuckDB reference SQL for the queries in ``deliveries``."""

from outlay.queries.inputs_sql import (
    CSV_HEADERS,
    CSV_RECORDS,
    CURRENT_ROWS,
    IMPORTED,
    LINE_COLUMNS_SQL,
)
from outlay.schemas import LINE_COLUMNS

CSV_IMPORT = f"SELECT * FROM {IMPORTED}"

REDELIVERY_UPSERT = f"SELECT * FROM {CURRENT_ROWS}"

REDELIVERY_CHANGES = f"""
WITH versions AS (
    SELECT delivery_id AS later, file_name,
        lag(delivery_id) OVER (PARTITION BY file_name ORDER BY published_at, delivery_id) AS earlier
    FROM {CSV_HEADERS} WHERE accepted QUALIFY earlier IS NOT NULL),
counted AS (
    SELECT delivery_id, struct_pack({LINE_COLUMNS_SQL}) AS line, count(*) AS copies
    FROM {IMPORTED} GROUP BY ALL),
old AS (SELECT later, file_name, line, copies FROM versions JOIN counted ON delivery_id = earlier),
new AS (SELECT later, file_name, line, copies FROM versions JOIN counted ON delivery_id = later)
SELECT later AS delivery_id, file_name AS source_file, unnest(line),
    coalesce(old.copies, 0) AS copies_before, coalesce(new.copies, 0) AS copies_after
FROM old FULL JOIN new USING (later, file_name, line)
WHERE old.copies IS DISTINCT FROM new.copies"""

CSV_FILE_AUDIT = f"""
SELECT delivery_id, file_name, accepted, len(header)::INT AS header_fields,
    coalesce(array_to_string(
        [name FOR name IN {list(LINE_COLUMNS)} IF NOT list_contains(header, name)], ','), '')
        AS missing_columns,
    count(*) FILTER (place > 1 AND len(fields) = len(header)) AS good_records,
    count(*) FILTER (place > 1 AND len(fields) <> len(header)) AS bad_records
FROM {CSV_HEADERS} LEFT JOIN {CSV_RECORDS} USING (delivery_id)
GROUP BY delivery_id, file_name, accepted, header"""

DELIVERY_CALENDAR = f"""
WITH sent AS (
    SELECT file_name[:-13] AS sender, try_cast(file_name[-11:-5] || '-01' AS DATE) AS month,
        timezone('UTC', published_at)::DATE AS published, accepted
    FROM {CSV_HEADERS}
    WHERE regexp_matches(file_name, '_[0-9]{{4}}-[0-9]{{2}}[.]csv$') AND month IS NOT NULL),
owed AS (
    SELECT sender, unnest(generate_series(
        min(month), (SELECT max(month) FROM sent WHERE month <= published), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM sent GROUP BY sender
    UNION SELECT sender, month FROM sent)
SELECT sender, strftime(month, '%Y-%m') AS year_month,
    CASE bool_or(accepted) WHEN true THEN 'received' WHEN false THEN 'rejected' ELSE 'missing' END
        AS status,
    count(accepted) AS deliveries,
    (min(published) FILTER (accepted) - last_day(month))::INT AS days_after_month
FROM owed LEFT JOIN sent USING (sender, month) GROUP BY sender, month"""
