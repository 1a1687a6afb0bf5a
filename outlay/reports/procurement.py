"""Procurement reports: contract coverage, supplier concentration and recurring charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import month_index
from outlay.functions.money import payment_aggregates, share, total
from outlay.functions.names import is_valid_identifier, member_key, normalize_name
from outlay.operators.cleaning import NameMask
from outlay.operators.repeats import find_duplicate_candidates
from outlay.operators.screening import BlockedNames
from outlay.operators.skew import with_group_aggregates
from outlay.operators.star import (
    EXPENSE_TYPE,
    SUPPLIER,
    StarSchema,
    dated_facts,
    reaggregate_spend,
    aggregate_spend,
    with_display_names,
)
from outlay.sources.scratch import materialize


def contract_coverage(
    cleaned: DataFrame, blocked_names: BlockedNames, mask: NameMask = NameMask()
) -> DataFrame:
    """Aggregate screened payment counts and spend by department and ``coverage``.

    A line is ``on_contract`` if it has a contract number. Otherwise it is ``off_contract`` if its
    supplier is a named firm with a contract number on any other line, and ``no_contract`` if not.
    """
    by_raw_names = cleaned.groupBy(
        "clean_dept",
        "supplier",
        is_valid_identifier("contract_number").alias("quotes_contract"),
    )
    totals = blocked_names.exclude(
        by_raw_names.agg(*payment_aggregates("clean_amount"))
    )
    totals = materialize(
        totals.withColumn("name_key", normalize_name("supplier")), "contracts"
    )
    coverage = (
        F.when(F.col("quotes_contract"), "on_contract")
        .when(
            F.col("has_contract") & mask.names_a_firm(F.col("name_key")), "off_contract"
        )
        .otherwise("no_contract")
    )
    return reaggregate_spend(
        with_group_aggregates(
            totals, ["name_key"], has_contract=F.bool_or("quotes_contract")
        ),
        [member_key("clean_dept").alias("department_key"), coverage.alias("coverage")],
    )


def supplier_concentration(star: StarSchema) -> DataFrame:
    """Measure supplier concentration per expense type, over suppliers with a positive total.

    ``concentration`` is the Herfindahl index, the sum of the squared shares: 1 for a sole
    supplier, and 1/n for n suppliers with equal spend.
    """
    spend = F.col("total_spend").cast("double")
    totals = aggregate_spend(star, EXPENSE_TYPE, SUPPLIER).filter("total_spend > 0")
    stats = totals.groupBy(EXPENSE_TYPE.member).agg(
        F.count("*").alias("supplier_count"),
        total("total_spend").alias("type_spend"),
        share(F.max("total_spend"), total("total_spend")).alias("largest_share"),
        (F.sum(spend**2) / F.sum(spend) ** 2).alias("concentration"),
    )
    return with_display_names(stats, star, EXPENSE_TYPE).select(
        "expense_type", *stats.columns[1:]
    )


def recurring_charges(star: StarSchema, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a supplier key was paid the same positive amount.

    Payments are pre-aggregated by month, which limits each run to one row per calendar month.
    """
    charge_keys = ["supplier_key", "amount"]
    payments = dated_facts(star).filter("amount > 0 AND supplier_key IS NOT NULL")
    monthly_charges = (
        find_duplicate_candidates(payments, charge_keys)
        .groupBy(*charge_keys, month_index().alias("index"))
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            *payment_aggregates(),
        )
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = F.col("index") - F.row_number().over(
        Window.partitionBy(charge_keys).orderBy("index")
    )
    runs = (
        monthly_charges.withColumn("run", run_id)
        .groupBy(*charge_keys, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").alias("months"),
            F.sum("payment_count").alias("payment_count"),
            total("total_spend").alias("total_spend"),
        )
    )
    return runs.filter(F.col("months") >= min_months).drop("run")
