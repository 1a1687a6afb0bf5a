"""DuckDB reference SQL for the queries in ``publishing``."""

from outlay.queries import reporting_sql as reports
from outlay.queries.inputs_sql import CURRENT_ROWS, KEPT, kept
from outlay.queries.loading_sql import WITH_CLOSED_WAREHOUSE, with_new_warehouse

_TYPES_ABOVE_AVERAGE = f"""(
SELECT expense_type, total_spend AS spend
FROM ({reports.AVERAGE_OF_TOTALS}) WHERE is_above_average)"""

EXPENSE_TYPES_ABOVE_AVERAGE = f"""
SELECT concat(
    '{{"ExpenseTypesAboveAverage":[',
    string_agg('{{"ExpenseType":' || to_json(expense_type) || ',"TwoMonthSpend":' || spend || '}}',
        ',' ORDER BY spend DESC, lower(expense_type)),
    ']}}') AS report_json
FROM {_TYPES_ABOVE_AVERAGE}"""

SUPPLIER_TIME_HIERARCHY = f"""
SELECT *, rank() OVER (PARTITION BY year ORDER BY cumulative_spend DESC NULLS LAST) AS supplier_rank
FROM (
    SELECT year, month_name, supplier_name, monthly_spend,
        sum(monthly_spend) OVER (PARTITION BY supplier_name ORDER BY year, month)
            AS cumulative_spend
    FROM {reports.SUPPLIER_MONTHS})"""

SUPPLIER_STATEMENTS_JSON = f"""
SELECT supplier_name, concat(
    '{{"SupplierName":', to_json(supplier_name), ',"Months":[',
    string_agg(
        concat('{{"Year":', year, ',"MonthName":"', month_name, '"',
            ',"MonthlySpend":' || monthly_spend, '}}'),
        ',' ORDER BY year, month),
    ']}}') AS statement_json
FROM {reports.SUPPLIER_MONTHS} GROUP BY supplier_name"""

_DENORMALIZED_FACTS = """fact_invoice JOIN dim_date USING (date_key)
    JOIN dim_expense_type USING (expense_type_key) JOIN dim_expense_area USING (expense_area_key)"""

INVOICE_DETAIL_EXPORT = f"""
SELECT strftime(full_date, '%Y-%m') AS year_month, full_date, supplier_name, expense_type,
    expense_area, amount
FROM {_DENORMALIZED_FACTS} JOIN dim_supplier USING (supplier_key)"""

DASHBOARD_SLICES = f"""
SELECT strftime(full_date, '%Y-%m') AS year_month, expense_type_key, expense_area_key,
    count(*) AS payment_count, sum(amount) AS total_spend,
    count(DISTINCT supplier_key) AS supplier_count
FROM {_DENORMALIZED_FACTS}
GROUP BY CUBE (year_month, expense_type_key, expense_area_key) HAVING payment_count > 0"""

_REPORT_ROWS = f"""
SELECT 'expense_area_rank_movement' AS report, year, month_name, expense_area AS name,
    monthly_spend AS spend, rank_position, previous_rank
FROM ({reports.EXPENSE_AREA_RANK_MOVEMENT})
UNION ALL BY NAME
SELECT 'supplier_time_hierarchy' AS report, year, month_name, supplier_name AS name,
    monthly_spend AS spend, supplier_rank AS rank_position, cumulative_spend
FROM ({SUPPLIER_TIME_HIERARCHY})
UNION ALL BY NAME
SELECT 'top_suppliers_monthly' AS report, year, month_name, supplier_name AS name,
    monthly_spend AS spend, rank_position
FROM ({reports.TOP_SUPPLIERS_MONTHLY})
UNION ALL BY NAME
SELECT 'top_suppliers_overall' AS report, supplier_name AS name, total_spend AS spend
FROM ({reports.TOP_SUPPLIERS_OVERALL})
UNION ALL BY NAME
SELECT 'expense_types_above_average' AS report, expense_type AS name, spend
FROM {_TYPES_ABOVE_AVERAGE}"""

FULL_LOAD_AND_REPORTS = with_new_warehouse(KEPT) + _REPORT_ROWS

MONTHLY_CLOSE = WITH_CLOSED_WAREHOUSE + _REPORT_ROWS

FILES_TO_DASHBOARD = f"""{with_new_warehouse(kept(CURRENT_ROWS))}
SELECT 'overview' AS dataset, 'total' AS label, payment_count, total_spend
FROM ({reports.SPEND_OVERVIEW})
UNION ALL SELECT 'month', printf('%04d-%02d', year, month), payment_count, total_spend
FROM ({reports.MONTHLY_SPEND_TREND})
UNION ALL SELECT 'top_supplier', * FROM ({reports.TOP_SUPPLIERS})
UNION ALL SELECT 'expense_type', * EXCLUDE (spend_share) FROM ({reports.EXPENSE_TYPE_BREAKDOWN})
UNION ALL SELECT 'expense_area', * EXCLUDE (spend_share) FROM ({reports.EXPENSE_AREA_BREAKDOWN})"""
