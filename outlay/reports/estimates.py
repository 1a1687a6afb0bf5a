"""Single-pass approximate aggregates that shuffle only mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import year_month
from outlay.functions.names import member_key, normalize_name
from outlay.operators.star import DATE, EXPENSE_TYPE, StarSchema, with_display_names
from outlay.schemas import AMOUNT

# 2^14 registers give a standard error of 0.8%, with near-exact counts at low cardinality.
_HLL_PRECISION = 14
# Bounds the quantile rank error to 0.1% with 99% confidence.
_KLL_SIZE = 2800
# Pre-merge frequent-item sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_supplier_counts(star: StarSchema) -> DataFrame:
    """Estimate distinct suppliers per month and area key to within about 5%; null means all."""
    months = star[DATE].select("date_key", year_month("full_date").alias("year_month"))
    facts = star.facts.dropna(subset=["supplier_key", "expense_area_key"])
    group_keys = ["year_month", "expense_area_key"]
    sketches = (
        facts.join(months, "date_key")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg("supplier_key", _HLL_PRECISION).alias("suppliers"),
        )
    )
    return sketches.cube(group_keys).agg(
        F.sum("payments").alias("payment_count"),
        F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias("supplier_estimate"),
    )


def approx_amount_percentiles(star: StarSchema) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per expense type, with a rank error within 0.5%.

    Amounts are sketched as integer pence, so every estimate is an observed amount.
    """
    type_member = member_key(EXPENSE_TYPE.value).alias(EXPENSE_TYPE.member)
    expense_types = star[EXPENSE_TYPE].select(EXPENSE_TYPE.key, type_member)
    amount_pence = (F.col("amount") * 100).cast("bigint")
    sketches = (
        star.facts.filter(F.isnotnull("amount"))
        .join(expense_types, EXPENSE_TYPE.key)
        .groupBy(EXPENSE_TYPE.member)
        .agg(
            F.count("*").alias("amount_count"),
            F.kll_sketch_agg_bigint(amount_pence, _KLL_SIZE).alias("sketch"),
        )
    )
    percentile_columns = (
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).cast(
                "decimal(18,0)"
            )
            / 100
        )
        .cast(AMOUNT)
        .alias(name)
        for name, quantile in PERCENTILES.items()
    )
    named_sketches = with_display_names(sketches, star, EXPENSE_TYPE)
    return named_sketches.select("expense_type", "amount_count", *percentile_columns)


def approx_frequent_suppliers(
    staged: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate line counts for normalized supplier names on at least ``min_share`` of lines.

    Lines without a supplier name are ignored. No name with a share below ``min_share - max_error``
    is reported, and the count error is less than ``max_error`` times the number of lines.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the line count. Allocating it half
    # the error budget allows a threshold midway between min_share - max_error and min_share.
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_names = math.ceil(1 / (min_share - max_error))
    names = staged.select(normalize_name("supplier").alias("name_key")).filter(
        "name_key != ''"
    )
    partial_sketches = names.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k_accumulate(name_key, {num_counters})").alias("sketch"),
    )
    # Group by a constant: on empty input, a global aggregate would combine zero sketches and fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("lines"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.select(
            "lines", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_names})"))
        )
        .filter(F.col("count") >= F.col("lines") * (min_share - max_error / 2))
        .selectExpr("item AS name_key", "count AS line_estimate")
    )
