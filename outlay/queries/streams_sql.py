"""DuckDB SQL for the expected results of ``streams``, regardless of micro-batch boundaries."""

from outlay.queries.inputs_sql import (
    CLEAN_AMOUNT,
    CLEANED,
    CURRENT_DELIVERIES,
    IMPORTED,
    IS_BLANK,
    LINE_COLUMNS_SQL,
    OUTCOME,
    kept,
    member,
)
from outlay.queries.loading_sql import merged_facts_sql

_KEPT = kept("payment_extracts")

STREAM_CSV_INGEST = f"""
SELECT file_name, delivery_id, count(source_file) AS row_count, sum({CLEAN_AMOUNT}) AS total_amount
FROM {CURRENT_DELIVERIES} LEFT JOIN {IMPORTED} USING (delivery_id) GROUP BY ALL"""

STREAM_CLEAN_AND_SCREEN = f"""
SELECT source_file, transaction_number, clean_supplier, clean_date, clean_amount,
    {OUTCOME} AS outcome
FROM {CLEANED}"""

STREAM_WAREHOUSE_MERGE = f"""
SELECT full_date, {member("supplier_name")} AS supplier_name,
    {member("expense_type")} AS expense_type, {member("expense_area")} AS expense_area, amount
FROM ({merged_facts_sql(_KEPT)})"""

STREAM_MONTHLY_SPEND = f"""
SELECT strftime(clean_date, '%Y-%m') AS year_month, {member("expense_area")} AS area_key,
    count(*) AS payment_count, sum(clean_amount) AS total_spend
FROM {_KEPT} GROUP BY ALL"""

STREAM_TOP_SUPPLIERS = f"""
SELECT *, rank() OVER (PARTITION BY year_month ORDER BY monthly_spend DESC NULLS LAST)
    AS rank_position
FROM (
    SELECT strftime(clean_date, '%Y-%m') AS year_month, {member("clean_supplier")} AS name_key,
        sum(clean_amount) AS monthly_spend
    FROM {_KEPT} WHERE clean_date IS NOT NULL AND clean_supplier IS NOT NULL GROUP BY ALL)
QUALIFY rank_position <= 3"""

STREAM_DISTINCT_LINES = (
    f"SELECT DISTINCT {LINE_COLUMNS_SQL} FROM payment_extracts WHERE NOT ({IS_BLANK})"
)
