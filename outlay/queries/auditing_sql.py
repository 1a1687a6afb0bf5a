"""DuckDB reference SQL for the deterministic queries in ``auditing``."""

from outlay.queries.inputs_sql import (
    CLEAN_AMOUNT,
    CLEANED,
    EXPENSE_AREAS,
    IS_BLANK,
    KEPT,
    LINE_COLUMNS_SQL,
    WITHHELD_NAME_MARKER,
    PLACEHOLDER_NAME_KEYS,
    OUTCOME,
    STAGED,
    XML_ENTRIES,
    XML_LISTS,
    member,
    normalized,
    on_typed_list,
    lower_trim,
    xml_attribute,
)
from outlay.queries.loading_sql import named_dimension_sql
from outlay.schemas import DECLARED_LENGTHS

_SUPPLIER_NAME_KEY = normalized("supplier")
_BLOCKLIST_NAME_KEY = normalized("supplier_name")

BLANK_ROW_AUDIT = f"""
SELECT count(*) AS staged_rows, count(*) FILTER (empty) AS empty_rows,
    count(*) FILTER (dropped) AS dropped_rows,
    count(*) FILTER (empty AND NOT dropped) AS empty_rows_left
FROM (
    SELECT {IS_BLANK} AS dropped,
        coalesce(department, entity, date_of_payment, expense_type, expense_area, supplier,
            transaction_number, amount, description) IS NULL AS empty
    FROM {STAGED})"""

REJECTED_DATES = f"""
SELECT source_file, transaction_number, date_of_payment FROM {CLEANED} WHERE clean_date IS NULL"""

REJECTED_AMOUNTS = f"""
SELECT source_file, transaction_number, amount FROM {CLEANED} WHERE clean_amount IS NULL"""

WITHHELD_NAME_AUDIT = f"""
SELECT supplier, if({lower_trim("supplier")} = {WITHHELD_NAME_MARKER}, 'WITHHELD', supplier) AS masked_supplier,
    {lower_trim("supplier")} = {WITHHELD_NAME_MARKER} AND supplier LIKE ' %' AS missed_by_final_rule,
    count(*) AS row_count
FROM {STAGED} WHERE supplier IS NOT NULL GROUP BY supplier"""

STAGING_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
    count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
    count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length,
    count(*) FILTER (length({name}) > {limit or "NULL"}) AS too_long_count
FROM {STAGED}""" for name, limit in DECLARED_LENGTHS.items())

EXTRACT_QUALITY_BY_FILE = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER (clean_date IS NULL) AS bad_dates,
    count(*) FILTER (clean_amount IS NULL) AS bad_amounts,
    count(*) FILTER (coalesce(trim(supplier, ' '), '') = '') AS missing_suppliers,
    if(due = '', NULL, count(*) FILTER (paid < due)) AS late_rows,
    if(due = '', NULL, count(*) FILTER (paid > due)) AS future_rows
FROM (
    SELECT *, strftime(clean_date, '%Y-%m') AS paid,
        regexp_extract(source_file, '_([0-9]{{4}}-(0[1-9]|1[0-2]))[.]csv$', 1) AS due
    FROM {CLEANED})
GROUP BY source_file, due"""

REPEATED_PAYMENT_LINES = f"""
SELECT {LINE_COLUMNS_SQL}, count(*) AS copies, count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file, sum(clean_amount) - min(clean_amount) AS excess_amount
FROM {CLEANED} GROUP BY {LINE_COLUMNS_SQL} HAVING copies > 1"""

XML_BLOCKLIST_PREVIEW = (
    f"SELECT * FROM {XML_ENTRIES} ORDER BY list_id, entry_number LIMIT 50"
)

COUNT_BLOCKLIST = f"""
SELECT (SELECT count(*) FROM {XML_ENTRIES}) AS xml_entries, count(*) AS typed_entries
FROM blocklist_names"""

COUNT_EXCLUDED = f"""
SELECT count(*) FILTER (outcome = 'xml_list') AS xml_list_rows,
    count(*) FILTER (outcome = 'name_list') AS name_list_rows,
    count(*) FILTER (outcome = 'kept') AS kept_rows
FROM (SELECT {OUTCOME} AS outcome FROM {CLEANED})"""

FIND_LISTED_SUPPLIERS = f"""
SELECT min(rtrim(s.supplier, ' ')) AS supplier
FROM {STAGED} s JOIN blocklist_names ON {member("s.supplier")} = {member("supplier_name")}
GROUP BY {member("s.supplier")}"""

BLOCKLIST_MATCHES = f"""
SELECT supplier, supplier_name AS listed_name
FROM {STAGED} JOIN blocklist_names ON {_SUPPLIER_NAME_KEY} = {_BLOCKLIST_NAME_KEY}"""

# DuckDB computes edit distance on bytes, so re-encode each pair to one byte per character first.
BLOCKLIST_NEAR_MATCHES = f"""
WITH listed AS (SELECT DISTINCT {_BLOCKLIST_NAME_KEY} AS listed_key FROM blocklist_names),
unlisted AS (SELECT {_SUPPLIER_NAME_KEY} AS name_key FROM {STAGED} EXCEPT FROM listed),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(name_key || listed_key, '')), '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM unlisted JOIN listed ON abs(length(name_key) - length(listed_key)) <= 2
    WHERE name_key <> '' AND listed_key <> '' AND levenshtein(name_key, listed_key) <= 8)
SELECT name_key, listed_key,
    levenshtein(translate(name_key, used, bytes), translate(listed_key, used, bytes))::INT
        AS distance
FROM pairs WHERE distance <= 2"""


def _codes_cte(*columns: str) -> str:
    all_have_digits = " AND ".join(
        f"regexp_matches({column}, '[0-9]')" for column in columns
    )
    return f"""
codes AS (
    SELECT DISTINCT {_SUPPLIER_NAME_KEY} AS name_key,
        if({all_have_digits}, [{", ".join(map(normalized, columns))}], NULL) AS code
    FROM {STAGED} WHERE name_key NOT IN {PLACEHOLDER_NAME_KEYS}),
neighbours AS (
    SELECT DISTINCT a.name_key, b.name_key AS neighbour FROM codes a JOIN codes b USING (code))"""


BLOCKLIST_ADDRESS_LINKS = f"""
WITH RECURSIVE {_codes_cte("supplier_post_code")},
reached(name_key, hops, nearest_barred) USING KEY (name_key) AS (
    SELECT DISTINCT name_key, 0, name_key FROM codes WHERE {on_typed_list("name_key")}
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_barred)
    FROM reached JOIN neighbours USING (name_key)
    WHERE neighbour NOT IN (SELECT name_key FROM recurring.reached) GROUP BY neighbour)
SELECT * FROM reached"""

SUPPLIER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_codes_cte("supplier_post_code", "contract_number")},
reached(origin, name_key) AS (
    SELECT name_key, name_key FROM codes
    UNION SELECT origin, neighbour FROM reached JOIN neighbours USING (name_key))
SELECT name_key, min(origin) AS cluster_key, count(DISTINCT origin) AS cluster_size
FROM reached GROUP BY name_key"""

FIRM_SPEND = f"""
WITH lines AS (
    SELECT {_SUPPLIER_NAME_KEY} AS name_key, clean_amount, {OUTCOME} AS outcome,
        sum(clean_amount) OVER (PARTITION BY name_key) AS name_spend
    FROM {CLEANED})
SELECT cluster_key AS firm_key, cluster_size AS name_count, count(*) AS payment_count,
    sum(clean_amount) AS total_spend, max(name_spend) AS largest_name_spend,
    sum(clean_amount) FILTER (outcome <> 'kept') AS barred_spend
FROM lines JOIN ({SUPPLIER_IDENTITY_CLUSTERS}) USING (name_key) GROUP BY ALL"""

BLOCKLIST_COMPARISON = f"""
SELECT {_BLOCKLIST_NAME_KEY} AS name_key, count(list_id) AS xml_entries,
    count(*) - xml_entries AS typed_entries,
    CASE 0 WHEN typed_entries THEN 'xml_only' WHEN xml_entries THEN 'typed_only' ELSE 'both' END
        AS listed_in
FROM (FROM {XML_ENTRIES} UNION ALL BY NAME FROM blocklist_names)
WHERE supplier_name IS NOT NULL GROUP BY name_key"""

BLOCKED_SPEND = f"""
SELECT {_SUPPLIER_NAME_KEY} AS name_key, count(*) AS payment_count,
    count(*) FILTER (outcome = 'xml_list') AS xml_count, sum(clean_amount) AS total_spend,
    min(clean_date) AS first_date, max(clean_date) AS last_date
FROM (SELECT *, {OUTCOME} AS outcome FROM {CLEANED}) WHERE outcome <> 'kept' GROUP BY name_key"""

LOAD_RECONCILIATION = f"""
SELECT source_file, outcome, count(*) AS row_count, sum({CLEAN_AMOUNT}) AS total_amount
FROM (SELECT *, if({IS_BLANK}, 'blank', {OUTCOME}) AS outcome FROM {STAGED})
GROUP BY source_file, outcome"""

DISTINCT_SUPPLIERS = f"""
SELECT spelling AS supplier, sort_position
FROM ({named_dimension_sql(KEPT, "supplier", "sort_position", "spelling")})"""

SUPPLIER_SPELLING_VARIANTS = f"""
SELECT {_SUPPLIER_NAME_KEY} AS name_key, count(DISTINCT {member("supplier")}) AS member_count,
    count(DISTINCT supplier) AS spelling_count, count(*) AS row_count,
    first(supplier ORDER BY uses DESC, supplier) AS usual_spelling
FROM (SELECT supplier, count(*) OVER (PARTITION BY supplier) AS uses FROM {STAGED})
WHERE name_key <> '' GROUP BY name_key HAVING member_count > 1"""

SUSPECTED_DOUBLE_PAYMENTS = f"""
WITH payments AS (
    SELECT DISTINCT {_SUPPLIER_NAME_KEY} AS name_key, clean_amount, clean_date, transaction_number
    FROM {CLEANED} WHERE clean_amount > 0 AND name_key NOT IN {PLACEHOLDER_NAME_KEYS})
SELECT p.*, count(*) AS similar_payments
FROM payments p JOIN payments q USING (name_key, clean_amount)
WHERE p.transaction_number <> q.transaction_number AND p.clean_date - q.clean_date BETWEEN 0 AND 7
GROUP BY ALL"""

CREDIT_MATCHING = """
WITH dated AS (FROM fact_invoice JOIN dim_date USING (date_key) WHERE supplier_key IS NOT NULL)
SELECT c.supplier_key, c.amount, c.full_date AS credit_date, p.full_date AS payment_date,
    (c.full_date - p.full_date)::INT AS days_between
FROM dated c ASOF LEFT JOIN dated p
    ON p.supplier_key = c.supplier_key AND p.amount = -c.amount AND c.full_date >= p.full_date
WHERE c.amount < 0"""

PAYMENT_OUTLIERS = """
WITH payments AS (FROM fact_invoice WHERE amount > 0),
quartiles AS (
    SELECT expense_type_key,
        list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
        list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM payments GROUP BY expense_type_key)
SELECT * FROM payments JOIN quartiles USING (expense_type_key)
WHERE amount > upper_quartile + 3 * (upper_quartile::DECIMAL(38, 2) - lower_quartile)"""

WAREHOUSE_KEY_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table}' AS dimension, count(*) AS members, count(*) - count({key}) AS null_keys,
    count({key}) - count(DISTINCT {key}) AS repeated_keys,
    count(*) - count(DISTINCT {value}) AS repeated_values,
    (SELECT count(*) FROM {table} ANTI JOIN fact_invoice USING ({key})) AS unused_members,
    (SELECT count(*) FROM fact_invoice f WHERE f.{key} IS NULL) AS null_key_facts,
    (SELECT count(f.{key}) FROM fact_invoice f ANTI JOIN {table} USING ({key})) AS orphan_facts
FROM {table}"""
    for table, key, value in (
        ("dim_date", "date_key", "full_date"),
        ("dim_supplier", "supplier_key", member("supplier_name")),
        ("dim_expense_type", "expense_type_key", member("expense_type")),
        ("dim_expense_area", "expense_area_key", member("expense_area")),
    )
)

SPLIT_PURCHASES = f"""
SELECT entity_key, name_key, clean_date, count(*) AS transactions, max(spend) AS largest_spend,
    sum(spend) AS total_spend
FROM (
    SELECT {member("entity")} AS entity_key, {_SUPPLIER_NAME_KEY} AS name_key, clean_date,
        transaction_number, sum(clean_amount) AS spend
    FROM {CLEANED} GROUP BY ALL)
WHERE name_key NOT IN {PLACEHOLDER_NAME_KEYS} AND clean_date IS NOT NULL AND transaction_number IS NOT NULL
    AND spend BETWEEN 0.01 AND 4999.99
GROUP BY ALL HAVING total_spend >= 5000"""

LEADING_DIGIT_SCREEN = f"""
WITH payments AS (
    SELECT expense_area, regexp_extract(amount::VARCHAR, '[1-9]')::INT AS first_digit
    FROM fact_invoice JOIN {EXPENSE_AREAS} USING (expense_area_key) WHERE amount > 0),
digits AS (
    SELECT expense_area, digit, count(*) AS payment_count,
        avg((first_digit = digit)::INT) - log10(1 + 1 / digit) AS excess
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM payments) GROUP BY expense_area, digit)
SELECT expense_area, payment_count, avg(abs(excess)) AS mean_deviation,
    arg_max(digit, excess)::INT AS overused_digit, max(excess) AS excess_share
FROM digits GROUP BY ALL"""

SUPPLIER_ADDRESS_HISTORY = f"""
WITH addresses AS (
    SELECT {_SUPPLIER_NAME_KEY} AS name_key, {normalized("supplier_post_code")} AS post_code,
        min(clean_date) AS first_date, max(clean_date) AS last_date, count(*) AS payment_count,
        sum(clean_amount) AS total_spend
    FROM {CLEANED}
    WHERE name_key NOT IN {PLACEHOLDER_NAME_KEYS} AND regexp_matches(post_code, '[0-9]')
        AND clean_date IS NOT NULL
    GROUP BY name_key, post_code)
SELECT a.*, CASE bool_or(earlier.last_date >= a.first_date)
    WHEN true THEN 'additional' WHEN false THEN 'moved' ELSE 'first' END AS change
FROM addresses a LEFT JOIN addresses earlier
    ON earlier.name_key = a.name_key AND earlier.first_date < a.first_date
GROUP BY ALL"""

BLOCKLIST_SCOPE_AUDIT = f"""
WITH listed AS (
    SELECT {lower_trim(xml_attribute("tag", "SupplierName"))} AS name,
        {lower_trim(xml_attribute("tag", "Entity"))} AS body,
        {lower_trim(xml_attribute("tag", "ExpenseArea"))} AS area
    FROM (SELECT unnest(entries) AS tag FROM {XML_LISTS})),
met AS (
    SELECT line, name, clean_amount, body IS NULL OR body = {lower_trim("entity")} AS in_entity,
        area IS NULL OR area = {lower_trim("expense_area")} AS in_area
    FROM (SELECT *, row_number() OVER () AS line FROM {CLEANED})
    JOIN listed ON name = {lower_trim("supplier")}),
scoped AS (
    SELECT name, clean_amount,
        CASE WHEN bool_or(in_entity AND in_area) THEN 'listed_area'
            WHEN bool_or(in_entity) THEN 'listed_entity' ELSE 'elsewhere' END AS scope
    FROM met GROUP BY line, name, clean_amount)
SELECT name AS name_key, scope, count(*) AS payment_count, sum(clean_amount) AS total_spend
FROM scoped GROUP BY name, scope"""
