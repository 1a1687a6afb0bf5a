"""Datasets for the spending dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import month_index, month_name, year_month
from outlay.functions.money import sum_counts, payment_aggregates, share, total
from outlay.functions.names import member_key
from outlay.operators.skew import with_group_aggregates
from outlay.operators.star import (
    DATE,
    DIMENSIONS,
    EXPENSE_AREA,
    EXPENSE_TYPE,
    MONTHLY,
    SUPPLIER,
    Dimension,
    StarSchema,
    dated_facts,
    reaggregate_spend,
    aggregate_spend,
    star_join,
    with_display_names,
)
from outlay.reports.suppliers import top_suppliers


def spend_overview(star: StarSchema) -> DataFrame:
    """Aggregate all facts into one row: total spend, payment count and distinct supplier count."""
    supplier_totals = star.facts.groupBy("supplier_key").agg(*payment_aggregates())
    return supplier_totals.join(star[SUPPLIER], "supplier_key", "left").agg(
        total("total_spend").alias("total_spend"),
        sum_counts("payment_count").alias("payment_count"),
        F.count_distinct(member_key("supplier_name")).alias("supplier_count"),
    )


def monthly_spend_trend(star: StarSchema) -> DataFrame:
    """Return monthly spend in calendar order, with the change from the previous calendar month."""
    monthly = dated_facts(star).groupBy(*MONTHLY).agg(*payment_aggregates())
    # Copy each row into the next month's group to compute the lag without a global window.
    exploded = monthly.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
    current_row = F.when(F.col("ahead") == 0, F.struct(*monthly.columns))
    previous_spend = F.when(F.col("ahead") == 1, F.col("total_spend"))
    with_previous = (
        exploded.groupBy(month_index() + F.col("ahead"))
        .agg(
            F.max(current_row).alias("own"), F.max(previous_spend).alias("spend_before")
        )
        .filter(F.isnotnull("own"))
        .select("own.*", "spend_before")
    )
    return with_previous.orderBy(*MONTHLY).select(
        *MONTHLY,
        month_name("month").alias("month_name"),
        "payment_count",
        "total_spend",
        (F.col("total_spend") - F.col("spend_before")).alias("spend_change"),
    )


def spend_by_dimension(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Return payment count, spend and their shares per dimension member, including undated facts."""
    totals = with_group_aggregates(
        aggregate_spend(star, dimension),
        [],
        payments=F.sum("payment_count"),
        spend=total("total_spend"),
    )
    return with_display_names(totals, star, dimension).select(
        dimension.value,
        "payment_count",
        "total_spend",
        share(F.col("total_spend"), F.col("spend")).alias("spend_share"),
        share(F.col("payment_count"), F.col("payments")).alias("payment_share"),
    )


def build_datasets(star: StarSchema, top_k: int = 3) -> dict[str, DataFrame]:
    """Build the five dashboard datasets, keyed by table name."""
    return {
        "spend_overview": spend_overview(star),
        "monthly_spend_trend": monthly_spend_trend(star),
        "top_suppliers": top_suppliers(star, top_k),
        "expense_type_breakdown": spend_by_dimension(star, EXPENSE_TYPE),
        "expense_area_breakdown": spend_by_dimension(star, EXPENSE_AREA),
    }


def dashboard_slices(star: StarSchema) -> DataFrame:
    """Compute the KPIs for every combination of month, type and area filters; null means all.

    Members are grouped by key, and supplier counts are exact. A cube with a distinct count would
    shuffle every fact eight times. Instead, facts are pre-aggregated by supplier, month and type,
    both per area and across all areas. The totals are then repartitioned by supplier and area, so
    the four month/type grouping sets can be aggregated per supplier within each partition.
    """
    filter_columns = ["year_month", EXPENSE_TYPE.key, EXPENSE_AREA.key]
    months = star[DATE].select("date_key", year_month("full_date").alias("year_month"))
    facts = star_join(star, [EXPENSE_TYPE, EXPENSE_AREA]).join(months, "date_key")

    def with_rollup_rows(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, F.explode(F.array(column, F.lit(None))))

    totals = with_rollup_rows(facts, EXPENSE_AREA.key).groupBy(
        SUPPLIER.key, *filter_columns
    )
    totals = totals.agg(*payment_aggregates()).repartition(
        SUPPLIER.key, EXPENSE_AREA.key
    )
    totals = with_rollup_rows(with_rollup_rows(totals, "year_month"), EXPENSE_TYPE.key)
    return (
        reaggregate_spend(totals, [SUPPLIER.key, *filter_columns])
        .groupBy(filter_columns)
        .agg(
            sum_counts("payment_count").alias("payment_count"),
            total("total_spend").alias("total_spend"),
            F.count(SUPPLIER.key).alias("supplier_count"),
        )
    )


def invoice_detail(star: StarSchema) -> DataFrame:
    """Return facts that match all four dimensions, with dimension values exactly as stored."""
    return star_join(star, DIMENSIONS).select(
        year_month("full_date").alias("year_month"),
        *(dimension.value for dimension in DIMENSIONS),
        "amount",
    )
