"""DuckDB reference SQL for the queries in ``loading``."""

from outlay.queries.inputs_sql import (
    CLEANED,
    KEPT,
    STAGED,
    XML_ENTRIES,
    kept,
    member,
    on_typed_list,
    on_xml_list,
)


def date_dimension_sql(lines: str) -> str:
    """Return SQL that builds the date dimension from cleaned lines."""
    return f"""
SELECT DISTINCT strftime(clean_date, '%Y%m%d')::BIGINT AS date_key, clean_date AS full_date,
    day(clean_date)::INT AS cal_day, month(clean_date)::INT AS cal_month,
    monthname(clean_date) AS month_name, quarter(clean_date)::INT AS cal_quarter,
    year(clean_date)::INT AS cal_year
FROM {lines} WHERE clean_date IS NOT NULL"""


def named_dimension_sql(lines: str, source: str, key: str, name: str) -> str:
    """Return SQL that builds a named dimension from cleaned lines, assigning keys in name order."""
    return f"""
SELECT row_number() OVER (ORDER BY {member(source)}) AS {key}, min(rtrim({source}, ' ')) AS {name}
FROM {lines} WHERE {source} IS NOT NULL GROUP BY {member(source)}"""


# (table, cleaned source column, key column, name column) for each named dimension.
_NAMED_DIMENSIONS = (
    ("dim_supplier", "clean_supplier", "supplier_key", "supplier_name"),
    ("dim_expense_type", "clean_expense_type", "expense_type_key", "expense_type"),
    ("dim_expense_area", "clean_expense_area", "expense_area_key", "expense_area"),
)


def with_new_warehouse(screened_lines: str) -> str:
    """Return a ``WITH`` clause that builds a warehouse from the lines, shadowing the stored one."""
    dimension_ctes = "".join(
        f"{table} AS ({named_dimension_sql('kept', *columns)}),\n"
        for table, *columns in _NAMED_DIMENSIONS
    )
    dimension_joins = "\n".join(
        f"LEFT JOIN {table} ON {member(source)} = {member(f'{table}.{name}')}"
        for table, source, _, name in _NAMED_DIMENSIONS
    )
    return f"""
WITH kept AS MATERIALIZED {screened_lines},
dim_date AS ({date_dimension_sql("kept")}),
{dimension_ctes}
fact_invoice AS (
    SELECT date_key, supplier_key, expense_type_key, expense_area_key, clean_amount AS amount
    FROM kept LEFT JOIN dim_date ON clean_date = full_date {dimension_joins})"""


_FACTS_WITH_MEMBERS = """fact_invoice LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_supplier USING (supplier_key)
    LEFT JOIN dim_expense_type USING (expense_type_key)
    LEFT JOIN dim_expense_area USING (expense_area_key)"""


def merged_facts_sql(screened_lines: str) -> str:
    """Return SQL for the stored facts plus one per line, preferring existing dimension names."""
    resolved_names = ", ".join(
        f"""coalesce(
        (SELECT arg_min(d.{name}, {key}) FROM {table} d
            WHERE {member(f"d.{name}")} = {member(source)}),
        min(rtrim({source}, ' ')) OVER (PARTITION BY {member(source)}))"""
        for table, source, key, name in _NAMED_DIMENSIONS
    )
    return f"""
SELECT full_date, supplier_name, expense_type, expense_area, amount FROM {_FACTS_WITH_MEMBERS}
UNION ALL SELECT clean_date, {resolved_names}, clean_amount FROM {screened_lines}"""


STAGING_LOAD = f"SELECT * FROM {STAGED}"

STAGING_CLEAN = f"SELECT * FROM {CLEANED}"

XML_BLOCKLIST_LOAD = f"SELECT * FROM {XML_ENTRIES}"

XML_BLOCKLIST_PURGE = f"""
SELECT source_file, transaction_number, supplier, clean_date, clean_amount
FROM {CLEANED} WHERE NOT {on_xml_list("supplier")}"""

NAME_BLOCKLIST_PURGE = f"""
SELECT source_file, transaction_number, supplier, clean_date, clean_amount
FROM {CLEANED} WHERE NOT {on_typed_list("supplier")}"""

DATE_DIMENSION_BUILD = date_dimension_sql(KEPT)

SUPPLIER_DIMENSION_BUILD = named_dimension_sql(
    KEPT, "clean_supplier", "supplier_key", "supplier_name"
)

EXPENSE_DIMENSIONS_BUILD = f"""
SELECT 'expense_type' AS dimension, *
FROM ({named_dimension_sql(KEPT, "clean_expense_type", "member_key", "member_name")})
UNION ALL SELECT 'expense_area', *
FROM ({named_dimension_sql(KEPT, "clean_expense_area", "member_key", "member_name")})"""

_LINES_OF_NEW_SUPPLIERS = f"""(
FROM {KEPT} ANTI JOIN dim_supplier ON {member("clean_supplier")} = {member("supplier_name")})"""

SUPPLIER_DIMENSION_UPSERT = f"""
SELECT supplier_key, supplier_key AS stored_key, supplier_name FROM dim_supplier
UNION ALL SELECT place + (SELECT coalesce(max(supplier_key), 0) FROM dim_supplier), NULL, spelling
FROM ({named_dimension_sql(_LINES_OF_NEW_SUPPLIERS, "clean_supplier", "place", "spelling")})"""

WAREHOUSE_LOAD = f"""{with_new_warehouse(KEPT)}
SELECT date_key, full_date, supplier_name, expense_type, expense_area, amount
FROM {_FACTS_WITH_MEMBERS}"""

WAREHOUSE_MERGE = merged_facts_sql(KEPT)

WAREHOUSE_BLOCKLIST_PURGE = f"""
SELECT * FROM fact_invoice ANTI JOIN (
    FROM dim_supplier WHERE {on_xml_list("supplier_name")} OR {on_typed_list("supplier_name")}
) USING (supplier_key)"""

_SURVIVING_KEYS = ", ".join(
    f"""coalesce((
        SELECT min(b.{key}) FROM {table} a JOIN {table} b
            ON {member(f"a.{name}")} = {member(f"b.{name}")}
        WHERE a.{key} = f.{key}), f.{key}) AS {key}"""
    for table, _, key, name in _NAMED_DIMENSIONS
)

WAREHOUSE_MEMBER_MERGE = (
    f"SELECT date_key, {_SURVIVING_KEYS}, amount FROM fact_invoice f"
)

_RESTATED_LINES = kept(f"""(
FROM {STAGED} ANTI JOIN corrected_extracts USING (source_file)
UNION ALL BY NAME FROM corrected_extracts)""")

_COMPARABLE_NAMES = ", ".join(
    f"{member(source)} AS {name}" for _, source, _, name in _NAMED_DIMENSIONS
)
_FACT_PROJECTION = (
    f"source_file, clean_date AS full_date, {_COMPARABLE_NAMES}, clean_amount AS amount"
)

WAREHOUSE_RESTATE = f"SELECT {_FACT_PROJECTION} FROM {_RESTATED_LINES}"

SUPPLIER_REINSTATEMENT = f"""
SELECT {_FACT_PROJECTION}, {on_xml_list("supplier")} AS reinstated
FROM {CLEANED} WHERE NOT {on_typed_list("supplier")}"""

_NAMES_AS_KEYS = ", ".join(
    f"{member(name)} AS {key}" for _, _, key, name in _NAMED_DIMENSIONS
)
_STORED_DIMENSION_JOINS = " ".join(
    f"LEFT JOIN main.{table} USING ({key})" for table, _, key, _ in _NAMED_DIMENSIONS
)
_CLOSED_DIMENSION_CTES = ", ".join(
    f"{table} AS (SELECT DISTINCT {key}, {key} AS {name} FROM closed)"
    for table, _, key, name in _NAMED_DIMENSIONS
)

# CTEs that shadow the warehouse with its state after a monthly close. Names act as natural keys.
WITH_CLOSED_WAREHOUSE = f"""
WITH corrected AS MATERIALIZED {_RESTATED_LINES},
closed AS MATERIALIZED (
    SELECT date_key, {_NAMES_AS_KEYS}, amount
    FROM (FROM main.fact_invoice {_STORED_DIMENSION_JOINS}) stored
    WHERE NOT {on_xml_list("stored.supplier_name")} AND NOT {on_typed_list("stored.supplier_name")}
    UNION ALL
    SELECT coalesce(date_key, strftime(clean_date, '%Y%m%d')::BIGINT), {_COMPARABLE_NAMES},
        clean_amount
    FROM corrected LEFT JOIN main.dim_date ON full_date = clean_date),
days AS (SELECT clean_date FROM {KEPT} UNION SELECT clean_date FROM corrected),
calendar AS (
    FROM main.dim_date
    UNION ALL FROM ({date_dimension_sql("days")}) ANTI JOIN main.dim_date USING (full_date)),
dim_date AS (FROM calendar), fact_invoice AS (FROM closed), {_CLOSED_DIMENSION_CTES}"""
