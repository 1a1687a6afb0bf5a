"""DuckDB SQL equivalents of the exact queries in ``reporting``."""

from outlay.functions.dates import MONTH_NAMES
from outlay.queries.inputs_sql import (
    EXPENSE_AREAS,
    EXPENSE_TYPES,
    KEPT,
    PLACEHOLDER_NAME_KEYS,
    SUPPLIERS,
    member,
    normalized,
)

SUPPLIER_FACTS = f"fact_invoice JOIN {SUPPLIERS} USING (supplier_key)"
TYPE_FACTS = f"fact_invoice JOIN {EXPENSE_TYPES} USING (expense_type_key)"
AREA_FACTS = f"fact_invoice JOIN {EXPENSE_AREAS} USING (expense_area_key)"


def monthly_ranking_sql(facts_sql: str, name_column: str) -> str:
    """Build a subquery for the monthly spend and rank of each ``name_column`` value."""
    return f"""(
SELECT cal_year AS year, cal_month AS month, month_name, {name_column}, sum(amount) AS monthly_spend,
    rank() OVER (PARTITION BY cal_year, cal_month ORDER BY sum(amount) DESC NULLS LAST)
        AS rank_position
FROM {facts_sql} JOIN dim_date USING (date_key) GROUP BY cal_year, cal_month, month_name, {name_column})"""


SUPPLIER_MONTHS = monthly_ranking_sql(SUPPLIER_FACTS, "supplier_name")
TYPE_MONTHS = monthly_ranking_sql(TYPE_FACTS, "expense_type")
AREA_MONTHS = monthly_ranking_sql(AREA_FACTS, "expense_area")

_RANK_MOVEMENT_COLUMNS = """
    coalesce(['Down', 'No Change', 'Up'][sign(previous_rank - rank_position) + 2], 'New')
        AS movement,
    abs(previous_rank - rank_position) AS positions_moved"""

TOP_SUPPLIERS = f"""
SELECT supplier_name, count(*) AS payment_count, sum(amount) AS total_spend FROM {SUPPLIER_FACTS}
GROUP BY supplier_name ORDER BY total_spend DESC NULLS LAST, lower(supplier_name) LIMIT 3"""

TOP_SUPPLIERS_OVERALL = f"SELECT supplier_name, total_spend FROM ({TOP_SUPPLIERS})"

TOP_SUPPLIERS_MONTHLY = (
    f"SELECT * EXCLUDE (month) FROM {SUPPLIER_MONTHS} WHERE rank_position <= 3"
)

TOP_SUPPLIERS_BY_AREA = f"""
SELECT expense_area, supplier_name, sum(amount) AS total_spend,
    rank() OVER (PARTITION BY expense_area ORDER BY total_spend DESC NULLS LAST) AS rank_position,
    total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY expense_area), 0) AS area_share
FROM {SUPPLIER_FACTS} JOIN {EXPENSE_AREAS} USING (expense_area_key)
GROUP BY expense_area, supplier_name QUALIFY rank_position <= 3"""

SUPPLIER_RANK_MOVEMENT = f"""
WITH months AS {SUPPLIER_MONTHS}
SELECT *, {_RANK_MOVEMENT_COLUMNS} FROM (
    SELECT m.* EXCLUDE (month_name), p.rank_position AS previous_rank
    FROM months m LEFT JOIN months p
        ON p.supplier_name = m.supplier_name AND p.year * 12 + p.month + 1 = m.year * 12 + m.month
)"""

SUPPLIER_CALENDAR_ROLLUP = f"""
SELECT *, rank() OVER (PARTITION BY year, quarter, month ORDER BY total_spend DESC NULLS LAST)
    AS rank_position
FROM (
    SELECT CASE grouping(cal_year, cal_quarter, cal_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
            AS period_level,
        cal_year AS year, cal_quarter AS quarter, cal_month AS month, supplier_name,
        count(*) AS payment_count, sum(amount) AS total_spend
    FROM {SUPPLIER_FACTS} JOIN dim_date USING (date_key)
    GROUP BY supplier_name, ROLLUP (cal_year, cal_quarter, cal_month))"""

SUPPLIER_PARETO = f"""
SELECT supplier_name, sum(amount) AS total_spend,
    rank() OVER (ORDER BY total_spend DESC) AS rank_position,
    sum(total_spend) OVER (ORDER BY total_spend DESC) AS cumulative_spend,
    cumulative_spend::DOUBLE / sum(total_spend) OVER () AS cumulative_share
FROM {SUPPLIER_FACTS} GROUP BY supplier_name HAVING total_spend > 0"""

SUPPLIER_TURNOVER = f"""
WITH histories AS (
    SELECT year, month, year * 12 + month AS now,
        list(year * 12 + month) OVER (PARTITION BY supplier_name) AS active
    FROM {SUPPLIER_MONTHS})
SELECT year, month, count(*) AS active_suppliers,
    count(*) FILTER (now = list_min(active)) AS new_suppliers,
    count(*) FILTER (list_contains(active, now - 1)) AS continuing_suppliers,
    active_suppliers - new_suppliers - continuing_suppliers AS returning_suppliers,
    count(*) FILTER (now = list_max(active)) AS final_suppliers
FROM histories GROUP BY year, month"""

SPEND_CHANGE_BRIDGE = f"""
WITH paid AS (
    SELECT supplier_name, year * 12 + month - 1 AS step, coalesce(monthly_spend, 0) AS spend
    FROM {SUPPLIER_MONTHS}),
before AS (SELECT supplier_name, step + 1 AS step, spend AS earlier FROM paid)
SELECT step // 12 AS year, step % 12 + 1 AS month, coalesce(sum(earlier), 0) AS previous_spend,
    coalesce(sum(spend) FILTER (earlier IS NULL), 0) AS from_added_suppliers,
    coalesce(-sum(earlier) FILTER (spend IS NULL), 0) AS from_dropped_suppliers,
    sum(greatest(spend - earlier, 0)) AS from_increases,
    sum(least(spend - earlier, 0)) AS from_decreases, sum(spend) AS monthly_spend
FROM paid FULL JOIN before USING (supplier_name, step) GROUP BY step HAVING count(spend) > 0"""

SUPPLIER_TRAILING_SPEND = """
SELECT supplier_key, full_date, sum(amount) AS daily_spend,
    sum(sum(amount)) OVER thirty_days AS trailing_spend,
    (sum(count(*)) OVER thirty_days)::BIGINT AS trailing_count
FROM fact_invoice JOIN dim_date USING (date_key) WHERE supplier_key IS NOT NULL
GROUP BY supplier_key, full_date
WINDOW thirty_days AS (
    PARTITION BY supplier_key ORDER BY full_date RANGE INTERVAL 29 DAYS PRECEDING)"""

EXPENSE_AREA_RANK_MOVEMENT = f"""
SELECT * EXCLUDE (month),
    lag(rank_position) OVER (PARTITION BY expense_area ORDER BY year, month) AS previous_rank,
    {_RANK_MOVEMENT_COLUMNS}
FROM {AREA_MONTHS} WHERE rank_position <= 10"""

RANK_AREAS_MONTHLY = f"SELECT * EXCLUDE (month_name) FROM {AREA_MONTHS}"

_MONTH_COLUMNS = ", ".join(
    f"sum(amount) FILTER (month_name = '{name}') AS {name.lower()}"
    for name in MONTH_NAMES
)
EXPENSE_AREA_MONTH_MATRIX = f"""
SELECT expense_area, cal_year AS year, {_MONTH_COLUMNS}, sum(amount) AS year_spend
FROM {AREA_FACTS} JOIN dim_date USING (date_key) GROUP BY ALL"""

EXPENSE_AREA_TREE_ROLLUP = f"""
SELECT array_to_string(levels[:depth], ' - ') AS area_path, depth::INT AS depth,
    count(*) AS payment_count, sum(amount) AS total_spend,
    sum(amount) FILTER (depth = len(levels)) AS own_spend
FROM (
    SELECT amount, levels, generate_subscripts(levels, 1) AS depth
    FROM (SELECT amount, string_split(lower(expense_area), ' - ') AS levels FROM {AREA_FACTS}))
GROUP BY 1, 2"""

EXPENSE_TYPE_YEAR_ON_YEAR = f"""
WITH months AS {TYPE_MONTHS}
SELECT m.expense_type, m.year, m.month, m.monthly_spend,
    sum(m.monthly_spend) OVER (PARTITION BY m.expense_type, m.year ORDER BY m.month)
        AS year_to_date_spend,
    p.monthly_spend AS prior_year_spend,
    CASE WHEN p.monthly_spend > 0
        THEN (m.monthly_spend - p.monthly_spend)::DOUBLE / p.monthly_spend END AS growth
FROM months m LEFT JOIN months p
    ON p.expense_type = m.expense_type AND p.year = m.year - 1 AND p.month = m.month"""

AVERAGE_OF_TOTALS = f"""
SELECT expense_type, sum(monthly_spend) AS total_spend, avg(total_spend) OVER () AS average_spend,
    coalesce(total_spend * count(total_spend) OVER () > sum(total_spend) OVER (), false)
        AS is_above_average
FROM {TYPE_MONTHS} GROUP BY expense_type"""

TWO_MONTH_TYPES_ABOVE_AVERAGE = f"""
SELECT *, avg(two_month_spend) OVER two_months AS average_spend
FROM (
    SELECT year, (month - 1) // 2 * 2 + 1 AS first_month, expense_type,
        sum(monthly_spend) AS two_month_spend
    FROM {TYPE_MONTHS} GROUP BY ALL)
WINDOW two_months AS (PARTITION BY year, first_month)
QUALIFY two_month_spend * count(two_month_spend) OVER two_months
    > sum(two_month_spend) OVER two_months"""

DEPARTMENT_SPEND = f"""
SELECT *, sum(total_spend) OVER (PARTITION BY department_key) AS department_spend
FROM (
    SELECT {member("clean_dept")} AS department_key, {member("entity")} AS entity_key,
        count(*) AS payment_count, count(DISTINCT {member("clean_supplier")}) AS supplier_count,
        sum(clean_amount) AS total_spend
    FROM {KEPT} GROUP BY ALL)"""

SPEND_OVERVIEW = f"""
SELECT sum(amount) AS total_spend, count(*) AS payment_count,
    count(DISTINCT supplier_name) AS supplier_count
FROM fact_invoice LEFT JOIN {SUPPLIERS} USING (supplier_key)"""

MONTHLY_SPEND_TREND = """
WITH months AS (
    SELECT cal_year AS year, cal_month AS month, month_name, count(*) AS payment_count,
        sum(amount) AS total_spend
    FROM fact_invoice JOIN dim_date USING (date_key) GROUP BY ALL)
SELECT m.*, m.total_spend - p.total_spend AS spend_change
FROM months m LEFT JOIN months p ON p.year * 12 + p.month + 1 = m.year * 12 + m.month"""


def _spend_breakdown_sql(facts_sql: str, name_column: str) -> str:
    return f"""
SELECT {name_column}, count(*) AS payment_count, sum(amount) AS total_spend,
    total_spend::DOUBLE / nullif(sum(total_spend) OVER (), 0) AS spend_share
FROM {facts_sql} GROUP BY {name_column}"""


EXPENSE_TYPE_BREAKDOWN = _spend_breakdown_sql(TYPE_FACTS, "expense_type")

EXPENSE_AREA_BREAKDOWN = _spend_breakdown_sql(AREA_FACTS, "expense_area")

CONTRACT_COVERAGE = f"""
WITH lines AS (
    SELECT *, {normalized("supplier")} AS name_key,
        regexp_matches(contract_number, '[0-9]') AS quoted
    FROM {KEPT})
SELECT {member("clean_dept")} AS department_key,
    CASE WHEN quoted THEN 'on_contract'
        WHEN name_key IN (SELECT name_key FROM lines WHERE quoted AND name_key NOT IN {PLACEHOLDER_NAME_KEYS})
        THEN 'off_contract' ELSE 'no_contract' END AS coverage,
    count(*) AS payment_count, sum(clean_amount) AS total_spend
FROM lines GROUP BY 1, 2"""

SUPPLIER_CONCENTRATION = f"""
SELECT expense_type, count(*) AS supplier_count, sum(spend) AS type_spend,
    max(part) AS largest_share, sum(part * part) AS concentration
FROM (
    SELECT expense_type, sum(amount) AS spend,
        spend::DOUBLE / sum(spend) OVER (PARTITION BY expense_type) AS part
    FROM {TYPE_FACTS} JOIN {SUPPLIERS} USING (supplier_key)
    GROUP BY expense_type, supplier_name HAVING spend > 0)
GROUP BY expense_type"""

RECURRING_CHARGES = """
WITH paid AS (
    SELECT *, cal_year * 12 + cal_month AS step FROM fact_invoice JOIN dim_date USING (date_key)
    WHERE amount > 0 AND supplier_key IS NOT NULL),
starts AS (
    SELECT supplier_key, amount, step AS start FROM paid
    EXCEPT SELECT supplier_key, amount, step + 1 FROM paid)
SELECT p.supplier_key, p.amount, min(full_date) AS first_date, max(full_date) AS last_date,
    count(DISTINCT step) AS months, count(*) AS payment_count, sum(p.amount) AS total_spend
FROM paid p ASOF JOIN starts s
    ON p.supplier_key = s.supplier_key AND p.amount = s.amount AND step >= start
GROUP BY p.supplier_key, p.amount, start HAVING months >= 3"""
