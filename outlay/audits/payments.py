"""Anomaly detection, credit matching and audit sampling for payments."""

import math
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outlay.functions.evaluation import evaluate_once
from outlay.functions.money import sum_counts, total
from outlay.functions.names import member_key, normalize_name
from outlay.operators.cleaning import NameMask, filter_named_suppliers
from outlay.operators.quantiles import exact_quantiles
from outlay.operators.repeats import find_duplicate_candidates
from outlay.operators.sampling import (
    stratified_sample_by_hash,
    with_sampling_hash,
    with_sampling_hash_by_position,
)
from outlay.operators.skew import build_lookup_table
from outlay.operators.star import (
    EXPENSE_AREA,
    FACT_COLUMNS,
    StarSchema,
    dated_facts,
    with_display_names,
)
from outlay.sources.scratch import materialize

QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
# Benford's law: the expected frequency of each leading digit in naturally occurring amounts.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}


def find_suspected_duplicate_payments(
    cleaned: DataFrame, lookback_days: int = 7, mask: NameMask = NameMask()
) -> DataFrame:
    """Find payments that repeat another transaction's supplier and amount within ``lookback_days``.

    To avoid a pairwise self-join, ``similar_payments`` is a rolling sum of daily counts for the
    supplier and amount, minus the payments with the same transaction number.
    """
    daily_keys = ["name_key", "clean_amount", "clean_date"]
    name_key = normalize_name("supplier")
    payment = F.struct(
        name_key.alias("name_key"), *daily_keys[1:], "transaction_number"
    )
    payments = (
        find_duplicate_candidates(cleaned, [name_key, "clean_amount"])
        .select(evaluate_once(payment).alias("payment"))
        .select("payment.*")
        .filter(mask.names_a_firm(F.col("name_key")) & (F.col("clean_amount") > 0))
        .filter("clean_date IS NOT NULL AND transaction_number IS NOT NULL")
        .distinct()
    )

    def build_window(lookahead_days: int, *extra_keys: str) -> WindowSpec:
        window = Window.partitionBy("name_key", "clean_amount", *extra_keys)
        return window.orderBy("day").rangeBetween(-lookback_days, lookahead_days)

    candidate_days = (
        payments.groupBy(daily_keys)
        .count()
        .withColumn("day", F.unix_date("clean_date"))
        .withColumns(
            {
                "recent": F.sum("count").over(build_window(0)),
                "nearby": F.sum("count").over(build_window(lookback_days)),
            }
        )
        .filter("nearby > 1")
    )
    same_transaction_count = F.count("*").over(build_window(0, "transaction_number"))
    return (
        payments.join(candidate_days, daily_keys)
        .select(
            *payments.columns,
            (F.col("recent") - same_transaction_count).alias("similar_payments")
        )
        .filter("similar_payments > 0")
    )


def find_split_purchases(
    cleaned: DataFrame, approval_limit: int = 5000, mask: NameMask = NameMask()
) -> DataFrame:
    """Find days when an entity's below-limit transactions with one firm together reach the limit.

    Rows are grouped into transactions by transaction number. Only positive totals below
    ``approval_limit`` count, so each output row covers at least two transactions.
    """
    daily_keys = ["entity_key", "name_key", "clean_date"]
    transactions = (
        filter_named_suppliers(cleaned, mask)
        .withColumn("clean_date", evaluate_once("clean_date"))
        .withColumn("entity_key", member_key("entity"))
        .dropna(subset=["clean_date", "transaction_number"])
        .groupBy(*daily_keys, "transaction_number")
        .agg(total("clean_amount").alias("spend"))
    )
    below_limit = transactions.filter(
        (F.col("spend") > 0) & (F.col("spend") < approval_limit)
    )
    daily_totals = below_limit.groupBy(daily_keys).agg(
        F.count("*").alias("transactions"),
        F.max("spend").alias("largest_spend"),
        total("spend").alias("total_spend"),
    )
    return daily_totals.filter(F.col("total_spend") >= approval_limit)


def match_credits(star: StarSchema) -> DataFrame:
    """Match each credit to the latest payment, on or before its date, that it exactly reverses.

    This is an as-of join on supplier key and absolute amount. Facts are filtered to credited
    amounts and aggregated by day, so a hot key's window size is bounded by its distinct dates.
    """
    match_keys = ["supplier_key", "size"]
    daily_keys = [*match_keys, "full_date"]
    facts = (
        dated_facts(star).withColumn("size", F.abs("amount")).dropna(subset=daily_keys)
    )
    credits = materialize(
        facts.filter("amount < 0").select(*daily_keys, "amount"), "credits"
    )
    candidates = facts.join(
        build_lookup_table(credits, match_keys), match_keys, "left_semi"
    )
    daily_activity = build_lookup_table(
        candidates, daily_keys, F.bool_or(F.col("amount") > 0).alias("paid")
    )
    running_window = Window.partitionBy(match_keys).orderBy("full_date")
    last_payment_date = F.max(F.when(F.col("paid"), F.col("full_date"))).over(
        running_window
    )
    matched = daily_activity.withColumn("payment_date", last_payment_date)
    return credits.join(matched, daily_keys).select(
        "supplier_key",
        "amount",
        F.col("full_date").alias("credit_date"),
        "payment_date",
        F.datediff("full_date", "payment_date").alias("days_between"),
    )


def find_payment_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find payments above ``Q3 + iqr_multiplier * IQR`` for their expense type."""
    payments = facts.filter("amount > 0")
    quartiles = exact_quantiles(payments, "amount", "expense_type_key", QUARTILES)
    q1, q3 = map(F.col, QUARTILES)
    fences = quartiles.withColumn("fence", q3 + iqr_multiplier * (q3 - q1))
    joined = payments.join(materialize(fences, "fences"), "expense_type_key")
    return joined.filter("amount > fence").select(*FACT_COLUMNS, *QUARTILES)


def leading_digit_screen(star: StarSchema) -> DataFrame:
    """Compare the leading digits of positive amounts with Benford's law, per expense area.

    ``mean_deviation`` is the mean absolute deviation from the nine expected frequencies.
    ``overused_digit`` is the digit that most exceeds its expected frequency, by ``excess_share``.
    """
    first_digit = F.left(
        F.ltrim(F.col("amount").cast("string"), F.lit("0.")), F.lit(1)
    ).cast("int")
    grouped = star.facts.filter("amount > 0").groupBy(
        EXPENSE_AREA.key, first_digit.alias("digit")
    )
    digit_counts = grouped.count().join(star[EXPENSE_AREA], EXPENSE_AREA.key)
    excess_shares = (
        sum_counts(F.when(F.col("digit") == digit, F.col("count"))) / F.sum("count")
        - expected
        for digit, expected in BENFORD_PROBABILITIES.items()
    )
    area_stats = digit_counts.groupBy(
        member_key(EXPENSE_AREA.value).alias(EXPENSE_AREA.member)
    ).agg(
        F.sum("count").alias("payment_count"), F.array(*excess_shares).alias("excesses")
    )
    total_deviation = F.aggregate(
        "excesses", F.lit(0.0), lambda acc, excess: acc + F.abs(excess)
    )
    return with_display_names(area_stats, star, EXPENSE_AREA).select(
        "expense_area",
        "payment_count",
        (total_deviation / len(BENFORD_PROBABILITIES)).alias("mean_deviation"),
        F.array_position("excesses", F.array_max("excesses"))
        .cast("int")
        .alias("overused_digit"),
        F.array_max("excesses").alias("excess_share"),
    )


def draw_audit_sample(facts: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of one in ``one_in`` payments, stratified by expense area key.

    Facts read directly from Parquet files are pre-filtered before any shuffle.
    """
    try:
        hashed_facts = with_sampling_hash_by_position(facts, seed)
    except AnalysisException:
        hashed_facts = with_sampling_hash(facts, seed)
    return stratified_sample_by_hash(facts, hashed_facts, "expense_area_key", one_in)
