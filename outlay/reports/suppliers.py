"""Supplier spend reports: totals, rankings and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import calendar_month, month_index, month_name
from outlay.functions.documents import collect_sorted_list
from outlay.functions.money import payment_aggregates, share, total
from outlay.operators.ranking import rank_all, top_k, top_k_per_group
from outlay.operators.series import (
    lag_calendar_months,
    running_spend,
    with_rank_movement,
)
from outlay.operators.star import (
    EXPENSE_AREA,
    MONTHLY,
    SUPPLIER,
    StarSchema,
    dated_facts,
    aggregate_monthly_spend,
    aggregate_spend,
    with_display_names,
)
from outlay.schemas import SPEND
from outlay.sources.scratch import materialize


def top_suppliers(star: StarSchema, k: int = 3) -> DataFrame:
    """Return the top ``k`` suppliers by spend with payment counts, including undated facts."""
    totals = with_display_names(aggregate_spend(star, SUPPLIER), star, SUPPLIER)
    top_ranked = top_k(totals, "total_spend", k, tie_breaker=SUPPLIER.member)
    return top_ranked.select("supplier_name", "payment_count", "total_spend")


def top_suppliers_overall(star: StarSchema, k: int = 3) -> DataFrame:
    """Return the top ``k`` suppliers by descending spend, breaking ties by ascending name."""
    return top_suppliers(star, k).drop("payment_count")


def top_suppliers_monthly(star: StarSchema, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` suppliers with ties, ordered by year, month name and rank."""
    top_ranked = top_k_per_group(
        aggregate_monthly_spend(star, SUPPLIER), "monthly_spend", MONTHLY, k
    )
    return (
        with_display_names(top_ranked, star, SUPPLIER)
        .withColumn("month_name", month_name("month"))
        .orderBy("year", "month_name", "rank_position", SUPPLIER.member)
        .select("year", "month_name", "supplier_name", "monthly_spend", "rank_position")
    )


def supplier_time_hierarchy(star: StarSchema) -> DataFrame:
    """Return monthly and cumulative spend per supplier, ordered by year, rank and name.

    Cumulative spend does not reset each year. Ranking covers all supplier-month rows in a year,
    so a supplier can have several ranks in the same year.
    """
    running_totals = aggregate_monthly_spend(star, SUPPLIER).withColumn(
        "cumulative_spend", running_spend("monthly_spend", SUPPLIER.member)
    )
    running_totals = materialize(
        with_display_names(running_totals, star, SUPPLIER), "running-spend"
    )
    return (
        rank_all(running_totals, "cumulative_spend", ["year"], rank="supplier_rank")
        .orderBy("year", "supplier_rank", SUPPLIER.member, "month")
        .select(
            "year",
            month_name("month").alias("month_name"),
            "supplier_name",
            "monthly_spend",
            "cumulative_spend",
            "supplier_rank",
        )
    )


def supplier_rank_movement(star: StarSchema) -> DataFrame:
    """Return each supplier's monthly rank and its change from the previous calendar month."""
    ranked = rank_all(aggregate_monthly_spend(star, SUPPLIER), "monthly_spend", MONTHLY)
    rank_changes = with_rank_movement(
        ranked, lag_calendar_months("rank_position", 1, SUPPLIER.member)
    )
    return with_display_names(rank_changes, star, SUPPLIER).select(
        *MONTHLY,
        "supplier_name",
        "monthly_spend",
        "rank_position",
        "previous_rank",
        "movement",
        "positions_moved",
    )


def supplier_calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up and rank supplier spend by month, quarter, year and all time."""
    periods = ("year", "quarter", "month")
    monthly = with_display_names(
        aggregate_spend(star, SUPPLIER, periods=periods), star, SUPPLIER
    )
    grouping_sets = [
        ["supplier_name", *periods[:depth]] for depth in range(len(periods) + 1)
    ]
    totals = monthly.groupingSets(grouping_sets, "supplier_name", *periods).agg(
        F.sum("payment_count").alias("payment_count"),
        total("total_spend").alias("total_spend"),
    )
    year, quarter, month = map(F.zeroifnull, periods)
    period_key = year * 1000 + quarter * 100 + month
    totals = materialize(totals.withColumn("period", period_key), "periods")
    level_labels = (F.when(F.isnotnull(period), period) for period in reversed(periods))
    return rank_all(totals, "total_spend", ["period"]).select(
        F.coalesce(*level_labels, F.lit("all")).alias("period_level"),
        *periods,
        "supplier_name",
        "payment_count",
        "total_spend",
        "rank_position",
    )


def top_suppliers_by_area(star: StarSchema, k: int = 3) -> DataFrame:
    """Return each expense area's top ``k`` suppliers with ties, and their share of area spend."""
    totals = aggregate_spend(star, EXPENSE_AREA, SUPPLIER)
    area_totals = totals.groupBy(EXPENSE_AREA.member).agg(
        total("total_spend").alias("area_spend")
    )
    top_ranked = top_k_per_group(totals, "total_spend", [EXPENSE_AREA.member], k)
    with_names = with_display_names(
        top_ranked.join(area_totals, EXPENSE_AREA.member), star, EXPENSE_AREA, SUPPLIER
    )
    return with_names.select(
        "expense_area",
        "supplier_name",
        "total_spend",
        "rank_position",
        share(F.col("total_spend"), F.col("area_spend")).alias("area_share"),
    )


def supplier_pareto(star: StarSchema) -> DataFrame:
    """Rank suppliers with positive spend and compute their cumulative share, largest first."""
    totals = aggregate_spend(star, SUPPLIER).withColumn(
        "is_paid", F.col("total_spend") > 0
    )
    totals = totals.filter("is_paid").drop("payment_count")
    ranked = rank_all(totals, "total_spend", ["is_paid"], cumulative="cumulative_spend")
    grand_total = totals.agg(total("total_spend")).scalar()
    return with_display_names(ranked, star, SUPPLIER).select(
        "supplier_name",
        "total_spend",
        "rank_position",
        "cumulative_spend",
        share(F.col("cumulative_spend"), grand_total).alias("cumulative_share"),
    )


def supplier_turnover(star: StarSchema) -> DataFrame:
    """Count suppliers per month that are new, continuing, returning or paid for the last time."""
    supplier_window = Window.partitionBy(SUPPLIER.member).orderBy("index")
    activity = (
        aggregate_monthly_spend(star, SUPPLIER)
        .withColumn("index", month_index())
        .select(
            *MONTHLY,
            (F.col("index") - F.lag("index").over(supplier_window)).alias("gap"),
            F.lead("index").over(supplier_window).isNull().alias("is_final"),
        )
    )
    return activity.groupBy(*MONTHLY).agg(
        F.count("*").alias("active_suppliers"),
        F.count_if(F.isnull("gap")).alias("new_suppliers"),
        F.count_if(F.col("gap") == 1).alias("continuing_suppliers"),
        F.count_if(F.col("gap") > 1).alias("returning_suppliers"),
        F.count_if("is_final").alias("final_suppliers"),
    )


def spend_change_bridge(star: StarSchema) -> DataFrame:
    """Split each month's spend change into added and dropped suppliers, increases and decreases.

    The four components reconcile ``previous_spend`` to ``monthly_spend``. Null totals count as zero.
    """
    # Duplicate each total into the next month, where the supplier may have no row.
    exploded = aggregate_monthly_spend(star, SUPPLIER).withColumn(
        "ahead", F.explode(F.lit([0, 1]))
    )
    month_offset = F.col("ahead")
    amount = F.zeroifnull("monthly_spend")
    paired = exploded.groupBy(
        SUPPLIER.member, (month_index() + month_offset).alias("index")
    ).agg(
        F.max(F.when(month_offset == 0, amount)).alias("spend"),
        F.max(F.when(month_offset == 1, amount)).alias("before"),
    )
    spend = F.col("spend")
    previous_spend = F.col("before")

    def sum_if(value: Column, condition: Column) -> Column:
        return total(F.when(condition, value).otherwise(0))

    aggregates = {
        "previous_spend": sum_if(previous_spend, previous_spend.isNotNull()),
        "from_added_suppliers": sum_if(spend, previous_spend.isNull()),
        "from_dropped_suppliers": sum_if(-previous_spend, spend.isNull()),
        "from_increases": sum_if(spend - previous_spend, spend > previous_spend),
        "from_decreases": sum_if(spend - previous_spend, spend < previous_spend),
        "monthly_spend": total(spend),
    }
    monthly = paired.groupBy("index").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return monthly.dropna(subset="monthly_spend").select(
        *calendar_month(F.col("index")), *aggregates
    )


def supplier_trailing_spend(star: StarSchema, days: int = 30) -> DataFrame:
    """Compute trailing spend over ``days`` calendar days per supplier key and payment date."""
    payments = dated_facts(star).filter(F.isnotnull("supplier_key"))
    daily = payments.groupBy("supplier_key", "full_date").agg(*payment_aggregates())
    supplier_window = Window.partitionBy("supplier_key").orderBy(
        F.unix_date("full_date")
    )
    trailing_window = supplier_window.rangeBetween(1 - days, 0)
    return daily.select(
        "supplier_key",
        "full_date",
        F.col("total_spend").alias("daily_spend"),
        F.sum("total_spend").over(trailing_window).cast(SPEND).alias("trailing_spend"),
        F.sum("payment_count").over(trailing_window).alias("trailing_count"),
    )


def supplier_statements(star: StarSchema) -> DataFrame:
    """Return one row per supplier for JSON export, with monthly spend in chronological order."""
    month_struct = F.struct(
        F.col("year").alias("Year"),
        month_name("month").alias("MonthName"),
        F.col("monthly_spend").alias("MonthlySpend"),
    )
    months = collect_sorted_list(month_struct, MONTHLY).alias("Months")
    statements = (
        aggregate_monthly_spend(star, SUPPLIER).groupBy(SUPPLIER.member).agg(months)
    )
    with_names = with_display_names(statements, star, SUPPLIER)
    return with_names.select(F.col("supplier_name").alias("SupplierName"), "Months")
