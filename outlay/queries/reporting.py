"""Queries for reports, dashboard datasets and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.star import EXPENSE_AREA, EXPENSE_TYPE
from outlay.queries import inputs
from outlay.reports import dashboard, estimates, expenses, procurement, suppliers


def top_suppliers_overall(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` suppliers by total spend.

    Sorted by spend descending, with ties broken by name. Undated facts are included.
    """
    return suppliers.top_suppliers_overall(inputs.warehouse(spark, data_dir), k)


def top_suppliers_monthly(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` suppliers by spend in each month, including ties.

    One row per month and supplier with rank <= ``k``. Within a year, months are sorted by name.
    """
    return suppliers.top_suppliers_monthly(inputs.warehouse(spark, data_dir), k)


def top_suppliers_by_area(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` suppliers by spend in each expense area.

    One row per area and supplier with rank <= ``k``, including the supplier's share of the area's
    total spend with known suppliers.
    """
    return suppliers.top_suppliers_by_area(inputs.warehouse(spark, data_dir), k)


def supplier_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's monthly rank and month-over-month rank movement.

    One row per supplier and month with facts. A supplier that was not paid in the preceding
    calendar month is ``New``.
    """
    return suppliers.supplier_rank_movement(inputs.warehouse(spark, data_dir))


def supplier_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's total spend and rank by month, quarter, year and overall.

    One row per supplier and period with facts, for drill-down by date. Calendar columns at a
    finer grain than a row's ``period_level`` are null.
    """
    return suppliers.supplier_calendar_rollup(inputs.warehouse(spark, data_dir))


def supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend and compute their cumulative share for Pareto analysis.

    One row per supplier with a positive total. Tied suppliers have the same rank and cumulative
    values.
    """
    return suppliers.supplier_pareto(inputs.warehouse(spark, data_dir))


def supplier_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and departing suppliers per month.

    One row per month, showing churn in the supplier base. Any fact makes a supplier active,
    regardless of its amount.
    """
    return suppliers.supplier_turnover(inputs.warehouse(spark, data_dir))


def spend_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in spend.

    One row per month with facts for known suppliers. The four components (added suppliers,
    dropped suppliers, increases and decreases) sum to the total change.
    """
    return suppliers.spend_change_bridge(inputs.warehouse(spark, data_dir))


def supplier_trailing_spend(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute each supplier's spend over a trailing window to show spikes within a month.

    One row per supplier key and day with facts. The window spans ``days`` calendar days, including
    the row's date.
    """
    return suppliers.supplier_trailing_spend(inputs.warehouse(spark, data_dir), days)


def expense_area_rank_movement(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` expense areas, with rank movement since their last appearance.

    One row per month and area with rank <= ``k``, in calendar order. An area is ``New`` only on
    its first appearance in the top ``k``.
    """
    return expenses.expense_area_rank_movement(inputs.warehouse(spark, data_dir), k)


def rank_areas_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all expense areas by spend in each month.

    One row per area and month with facts, including areas that fall below the cutoff of
    ``expense_area_rank_movement``.
    """
    return expenses.rank_areas_monthly(inputs.warehouse(spark, data_dir))


def expense_area_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each expense area's yearly spend into one column per month.

    One row per area and year, for use in spreadsheets. A month without facts is null, not zero.
    """
    return expenses.expense_area_month_matrix(inputs.warehouse(spark, data_dir))


def expense_area_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend through the organisation hierarchy, from team to unit to group.

    One row per hierarchy node, parsed from names like ``Group - Unit - Team``. ``own_spend`` is
    the spend booked directly to the node, excluding its descendants.
    """
    return expenses.expense_area_tree_rollup(inputs.warehouse(spark, data_dir))


def expense_type_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend, year-to-date spend and year-on-year growth per expense type.

    One row per type and month with facts. Comparing the same month controls for seasonality.
    ``growth`` is a fraction, and is null unless the prior-year spend is positive.
    """
    return expenses.expense_type_year_on_year(inputs.warehouse(spark, data_dir))


def average_of_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each expense type's total with the average used as the JSON report's threshold.

    One row per type with dated facts, showing why that report includes or excludes the type.
    """
    return expenses.expense_types_against_average(inputs.warehouse(spark, data_dir))


def two_month_types_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense types with above-average spend in each two-month period.

    One row per period and qualifying type. Periods start in January, March and so on, and each
    period's average is computed over the types paid in it.
    """
    return expenses.two_month_types_above_average(inputs.warehouse(spark, data_dir))


def department_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate screened spend by paying department and entity.

    One row per entity, including its department's total. Reads the extracts because the star
    schema does not record the payer.
    """
    blocked_names = inputs.barred_names(spark, data_dir)
    return expenses.department_spend(
        inputs.read_cleaned(spark, data_dir), blocked_names
    )


def contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's on-contract, off-contract and no-contract spend.

    One row per department and ``coverage``. A line is ``off_contract`` if it has no contract number
    although its supplier has a contract, which may mean that agreed terms were missed.
    """
    blocked_names = inputs.barred_names(spark, data_dir)
    return procurement.contract_coverage(
        inputs.read_cleaned(spark, data_dir), blocked_names
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration for each expense type.

    One row per type, with its largest supplier's share and the Herfindahl index, which ranges from
    near 0 for many small suppliers to 1 for a sole supplier.
    """
    return procurement.supplier_concentration(inputs.warehouse(spark, data_dir))


def recurring_charges(
    spark: SparkSession, data_dir: str, *, least_months: int = 3
) -> DataFrame:
    """Find fixed amounts paid to a supplier in consecutive months.

    One row per supplier key, amount and run of at least ``least_months`` consecutive months.
    Helps identify standing charges that are no longer needed.
    """
    return procurement.recurring_charges(
        inputs.warehouse(spark, data_dir), least_months
    )


def spend_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: total spend, payment count and supplier count.

    One row over all facts, including those with unknown keys. Suppliers are counted by name.
    """
    return dashboard.spend_overview(inputs.warehouse(spark, data_dir))


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend and its month-over-month change.

    One row per month with facts, in calendar order. The change is null if the previous month has
    no facts.
    """
    return dashboard.monthly_spend_trend(inputs.warehouse(spark, data_dir))


def expense_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and share of total spend per expense type for the dashboard.

    One row per type with facts, including undated facts. Shares sum to 1, and credits can make a
    share negative.
    """
    star = inputs.warehouse(spark, data_dir)
    return dashboard.spend_by_dimension(star, EXPENSE_TYPE).drop("payment_share")


def expense_area_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and share of total spend per expense area for the dashboard.

    One row per area with facts, including undated facts. Shares sum to 1, and credits can make a
    share negative.
    """
    star = inputs.warehouse(spark, data_dir)
    return dashboard.spend_by_dimension(star, EXPENSE_AREA).drop("payment_share")


def approx_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct suppliers per month and expense area, with subtotals and a grand total.

    One row per month and area key, where null means all. Accurate to about 5%, and much cheaper
    than the exact counts in ``dashboard_slices``.
    """
    return estimates.approx_supplier_counts(inputs.warehouse(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles for each expense type.

    One row per type, with its median, 90th and 99th percentiles. Each estimate is an observed
    amount within 0.5% of the target rank.
    """
    return estimates.approx_amount_percentiles(inputs.warehouse(spark, data_dir))


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that appear on at least 0.5% of lines, with estimated counts.

    One row per qualifying normalized name; the count error is below 0.1% of all lines. These are
    the hot keys to expect during a load.
    """
    return estimates.approx_frequent_suppliers(inputs.read_staged(spark, data_dir))
