"""Spend reports by expense type, expense area and department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import MONTH_NAMES, month_name
from outlay.functions.documents import collect_sorted_list
from outlay.functions.money import payment_aggregates, share, total
from outlay.functions.names import member_key
from outlay.operators.ranking import rank_all, top_k_per_group
from outlay.operators.screening import BlockedNames
from outlay.operators.series import (
    filter_above_average,
    compare_with_average,
    lag_calendar_months,
    lag_observed_month,
    running_spend,
    with_rank_movement,
)
from outlay.operators.skew import with_group_aggregates
from outlay.operators.star import (
    EXPENSE_AREA,
    EXPENSE_TYPE,
    MONTHLY,
    StarSchema,
    aggregate_monthly_spend,
    reaggregate_spend,
    aggregate_spend,
    with_display_names,
)
from outlay.sources.scratch import materialize

AREA_LEVEL_SEPARATOR = " - "


def expense_types_against_average(star: StarSchema) -> DataFrame:
    """Compare each expense type's total over all dated facts with the mean of those totals."""
    yearly = aggregate_spend(star, EXPENSE_TYPE, periods=["year"])
    totals = compare_with_average(
        reaggregate_spend(yearly, [EXPENSE_TYPE.member]), "total_spend"
    )
    return with_display_names(totals, star, EXPENSE_TYPE).select(
        "expense_type", "total_spend", "average_spend", "is_above_average"
    )


def expense_types_above_average(star: StarSchema) -> DataFrame:
    """Collect above-average expense types into one row for JSON export, highest spend first.

    Downstream consumers expect the total as ``TwoMonthSpend``, although it covers all months.
    """
    above_average = expense_types_against_average(star).filter("is_above_average")
    entry = F.struct(
        F.col("expense_type").alias("ExpenseType"),
        F.col("total_spend").alias("TwoMonthSpend"),
    )
    entries = collect_sorted_list(
        entry, [-F.col("total_spend"), member_key("expense_type")]
    )
    return above_average.agg(entries.alias("ExpenseTypesAboveAverage"))


def two_month_types_above_average(star: StarSchema) -> DataFrame:
    """Return expense types with above-average spend per two-month period (Jan-Feb, Mar-Apr, ...)."""
    first_month = (F.col("month") - (F.col("month") - 1) % 2).alias("first_month")
    totals = (
        aggregate_monthly_spend(star, EXPENSE_TYPE)
        .groupBy("year", first_month, EXPENSE_TYPE.member)
        .agg(total("monthly_spend").alias("two_month_spend"))
    )
    above_average = filter_above_average(
        totals, "two_month_spend", ["year", "first_month"]
    )
    return with_display_names(above_average, star, EXPENSE_TYPE).select(
        "year", "first_month", "expense_type", "two_month_spend", "average_spend"
    )


def expense_type_year_on_year(star: StarSchema) -> DataFrame:
    """Return monthly spend, year-to-date spend and year-on-year growth per expense type."""
    monthly = aggregate_monthly_spend(star, EXPENSE_TYPE).withColumns(
        {
            "prior_year_spend": lag_calendar_months(
                "monthly_spend", 12, EXPENSE_TYPE.member
            ),
            "year_to_date_spend": running_spend(
                "monthly_spend", EXPENSE_TYPE.member, "year"
            ),
        }
    )
    prior = F.col("prior_year_spend")
    return with_display_names(monthly, star, EXPENSE_TYPE).select(
        "expense_type",
        *MONTHLY,
        "monthly_spend",
        "year_to_date_spend",
        "prior_year_spend",
        F.when(prior > 0, share(F.col("monthly_spend") - prior, prior)).alias("growth"),
    )


def rank_areas_monthly(star: StarSchema) -> DataFrame:
    """Rank all expense areas by spend in each month, sorted by calendar month and then rank."""
    ranked = rank_all(
        aggregate_monthly_spend(star, EXPENSE_AREA), "monthly_spend", MONTHLY
    )
    return (
        with_display_names(ranked, star, EXPENSE_AREA)
        .orderBy(*MONTHLY, "rank_position", EXPENSE_AREA.member)
        .select(*MONTHLY, "expense_area", "monthly_spend", "rank_position")
    )


def expense_area_rank_movement(star: StarSchema, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` areas, with rank movement since their last appearance."""
    top_areas = top_k_per_group(
        aggregate_monthly_spend(star, EXPENSE_AREA), "monthly_spend", MONTHLY, k
    )
    movements = with_rank_movement(
        top_areas, lag_observed_month("rank_position", EXPENSE_AREA.member)
    )
    return (
        with_display_names(movements, star, EXPENSE_AREA)
        .orderBy(*MONTHLY, "rank_position", EXPENSE_AREA.member)
        .select(
            "year",
            month_name("month").alias("month_name"),
            "expense_area",
            "monthly_spend",
            "rank_position",
            "previous_rank",
            "movement",
            "positions_moved",
        )
    )


def expense_area_month_matrix(star: StarSchema) -> DataFrame:
    """Pivot spend by month, with one row per area and year; months without facts are null."""
    month_columns = [
        total(F.when(F.col("month") == month_number, F.col("monthly_spend"))).alias(
            name.lower()
        )
        for month_number, name in enumerate(MONTH_NAMES, start=1)
    ]
    monthly = with_display_names(
        aggregate_monthly_spend(star, EXPENSE_AREA), star, EXPENSE_AREA
    )
    year_spend = total("monthly_spend").alias("year_spend")
    return monthly.groupBy("expense_area", "year").agg(*month_columns, year_spend)


def expense_area_tree_rollup(star: StarSchema) -> DataFrame:
    """Roll up spend to each hierarchy node, parsed from names like ``Group - Unit - Team``."""
    nodes = (
        aggregate_spend(star, EXPENSE_AREA)
        .withColumn("levels", F.split(EXPENSE_AREA.member, AREA_LEVEL_SEPARATOR))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("levels"))))
    )
    path = F.array_join(F.slice("levels", 1, "depth"), AREA_LEVEL_SEPARATOR)
    own_spend = F.when(F.col("depth") == F.size("levels"), F.col("total_spend"))
    return nodes.groupBy(path.alias("area_path"), "depth").agg(
        F.sum("payment_count").alias("payment_count"),
        total("total_spend").alias("total_spend"),
        total(own_spend).alias("own_spend"),
    )


def department_spend(cleaned: DataFrame, blocked_names: BlockedNames) -> DataFrame:
    """Aggregate screened spend by paying department and entity, which only staged lines record."""
    payer_keys = ["department_key", "entity_key"]
    by_raw_names = cleaned.groupBy("clean_dept", "entity", "supplier", "clean_supplier")
    supplier_totals = reaggregate_spend(
        blocked_names.exclude(by_raw_names.agg(*payment_aggregates("clean_amount"))),
        [
            member_key("clean_dept").alias("department_key"),
            member_key("entity").alias("entity_key"),
            member_key("clean_supplier").alias("supplier"),
        ],
    )
    entity_totals = supplier_totals.groupBy(payer_keys).agg(
        F.sum("payment_count").alias("payment_count"),
        F.count("supplier").alias("supplier_count"),
        total("total_spend").alias("total_spend"),
    )
    return with_group_aggregates(
        materialize(entity_totals, "entities"),
        ["department_key"],
        department_spend=total("total_spend"),
    )
