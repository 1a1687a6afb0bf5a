"""Anomaly scoring for payments, so that auditors can review the most anomalous first.

A payment's log amount is modelled as a sum of effects of its expense type, area, month of the year
and supplier, each shrunk towards zero when estimated from few payments. A payment is anomalous if
its residual is large, or if its supplier is rarely paid for that type or by that area. Supplier
statistics are leave-one-out, so a payment cannot mask its own anomaly.

The model is two aggregate tables: one row per *cell* (type, area and season) and one per *supplier
profile* (supplier, type and area). Window functions run over those rows only, never over payments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.operators.skew import join_null_safe, with_group_aggregates
from outlay.operators.star import (
    DATE,
    DIMENSIONS,
    EXPENSE_AREA,
    EXPENSE_TYPE,
    FACT_COLUMNS,
    SUPPLIER,
    Dimension,
    StarSchema,
    join_dimensions,
)
from outlay.sources.scratch import materialize

_CELL_KEYS = [EXPENSE_TYPE.key, EXPENSE_AREA.key, "season"]
_SUPPLIER_PROFILE_KEYS = [SUPPLIER.key, EXPENSE_TYPE.key, EXPENSE_AREA.key]
_PAIRING_DIMENSIONS = (EXPENSE_TYPE, EXPENSE_AREA)
# Shrinkage strength for each estimate, as a pseudo-count of average payments.
_CELL_PRIOR = 10
_SUPPLIER_PRIOR = 1
_SPREAD_PRIOR = 5
# Standard deviation floor: a fixed fee has no variance, but a 10% change is not worth auditing.
_MIN_SPREAD = 0.1


def score_payments(star: StarSchema) -> DataFrame:
    """Return all facts with dimension values, ``usual_amount``, ``anomaly_score`` and
    ``main_reason``.

    The score is a sum of surprisals in nats. Rows are sorted by descending score.
    """
    payments = _with_log_amount_and_season(star.facts, star)
    cells = _fit_cells(payments)
    profiles = _fit_suppliers(_with_residual(payments, cells))
    profiles = materialize(
        join_dimensions(profiles, star, [SUPPLIER], "left"), "records"
    )

    # Profiles scale with the supplier count, so join them while the fact rows are still narrow.
    facts = join_null_safe(star.facts, profiles, _SUPPLIER_PROFILE_KEYS)
    enriched = _with_residual(
        _with_log_amount_and_season(facts, star), cells
    ).withColumns(_leave_one_out_stats())
    surprisals = {"amount": _amount_surprisal()} | {
        d.value: _pairing_surprisal(d) for d in _PAIRING_DIMENSIONS
    }
    top_reason = F.greatest(
        *(
            F.struct(score.alias("size"), F.lit(reason).alias("why"))
            for reason, score in surprisals.items()
        )
    )
    scores = join_dimensions(enriched, star, _PAIRING_DIMENSIONS, "left").select(
        *FACT_COLUMNS,
        *(dimension.value for dimension in DIMENSIONS),
        _fast_round(F.exp(F.col("expected") + F.col("effect")), 2).alias(
            "usual_amount"
        ),
        _fast_round(sum(surprisals.values()), 4).alias("anomaly_score"),
        F.when(top_reason["size"] > 0, top_reason["why"]).alias("main_reason"),
    )
    # The partition id only breaks ties between duplicate rows, spreading their sort across tasks.
    return scores.orderBy(
        F.desc("anomaly_score"), *FACT_COLUMNS, F.spark_partition_id()
    )


def _with_log_amount_and_season(facts: DataFrame, star: StarSchema) -> DataFrame:
    with_dates = join_dimensions(facts, star, [DATE], "left")
    return with_dates.withColumns(
        {"size": F.log(F.abs("amount")), "season": F.month(DATE.value)}
    )


def _moments(column: str) -> list[Column]:
    return [
        F.count("*").alias("payments"),
        F.count(column).alias("sized"),
        F.zeroifnull(F.sum(column)).alias("sum"),
        F.zeroifnull(F.sum(F.col(column) * F.col(column))).alias("squares"),
    ]


def _sum_over_partition(column: Column | str, *partition_keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_keys))


def _fit_cells(payments: DataFrame) -> DataFrame:
    """Compute each cell's ``expected`` log amount and its type's and area's share of all payments.

    The effects are fitted sequentially. ``variance`` is the overall residual variance.
    """
    size_count = F.col("sized")
    size_sum = F.col("sum")
    expected = F.col("expected")
    cells = with_group_aggregates(
        materialize(payments.groupBy(_CELL_KEYS).agg(*_moments("size")), "cells"),
        [],
        expected=F.try_divide(F.sum(size_sum), F.sum(size_count)),
        everyone=F.sum("payments"),
    )
    for factor in _CELL_KEYS:
        residual_sum = _sum_over_partition(size_sum - size_count * expected, factor)
        cells = cells.withColumns(
            {
                "expected": expected
                + residual_sum
                / (_sum_over_partition(size_count, factor) + _CELL_PRIOR),
                f"{factor}_share": _sum_over_partition("payments", factor)
                / F.col("everyone"),
            }
        )
    squared_error = (
        F.col("squares") - 2 * expected * size_sum + size_count * expected * expected
    )
    shares = (f"{dimension.key}_share" for dimension in _PAIRING_DIMENSIONS)
    fitted = cells.select(
        *_CELL_KEYS, expected, *shares, size_count, squared_error.alias("scatter")
    )
    fitted = materialize(fitted, "expected")
    variance = F.try_divide(F.sum("scatter"), F.sum(size_count))
    return with_group_aggregates(fitted, [], variance=variance).drop("sized", "scatter")


def _with_residual(payments: DataFrame, cells: DataFrame) -> DataFrame:
    joined = join_null_safe(payments, cells, _CELL_KEYS)
    return joined.withColumn("residual", F.col("size") - F.col("expected"))


def _fit_suppliers(payments: DataFrame) -> DataFrame:
    """Build profiles with each supplier's residual moments and payment counts by type and area."""
    profiles = (
        payments.groupBy(_SUPPLIER_PROFILE_KEYS)
        .agg(*_moments("residual"))
        .repartition(SUPPLIER.key)
    )
    moments = profiles.columns[len(_SUPPLIER_PROFILE_KEYS) :]
    return profiles.select(
        *_SUPPLIER_PROFILE_KEYS,
        *(
            _sum_over_partition(moment, SUPPLIER.key).alias(moment)
            for moment in moments
        ),
        *(
            _sum_over_partition("payments", SUPPLIER.key, d.key).alias(
                f"{d.key}_payments"
            )
            for d in _PAIRING_DIMENSIONS
        ),
    )


def _leave_one_out_stats() -> dict[str, Column]:
    """Estimate the residual mean (``effect``) and standard deviation (``spread``) from the
    supplier's other payments.
    """
    residual = F.zeroifnull("residual")
    other_count = F.col("sized") - F.isnotnull("residual").cast("int")
    other_sum = F.col("sum") - residual
    other_squares = F.col("squares") - residual * residual
    squared_error = other_squares - F.zeroifnull(
        F.try_divide(other_sum * other_sum, other_count)
    )
    variance = (squared_error + _SPREAD_PRIOR * F.col("variance")) / (
        other_count + _SPREAD_PRIOR
    )
    return {
        "effect": other_sum / (other_count + _SUPPLIER_PRIOR),
        "spread": F.sqrt(F.greatest(variance, F.lit(_MIN_SPREAD**2))),
    }


def _amount_surprisal() -> Column:
    """Return half the squared z-score of the log amount, or 0 for a zero or null amount."""
    z_score = (F.col("residual") - F.col("effect")) / F.col("spread")
    return F.zeroifnull(z_score * z_score / 2)


def _pairing_surprisal(dimension: Dimension) -> Column:
    """Score how much rarer the type or area is in the supplier's other payments than overall."""
    overall_share = F.col(f"{dimension.key}_share")
    supplier_share = (F.col(f"{dimension.key}_payments") - 1 + overall_share) / F.col(
        "payments"
    )
    return F.greatest(F.log(overall_share / supplier_share), F.lit(0.0))


def _fast_round(value: Column, decimals: int) -> Column:
    """Round with ``rint``, avoiding the much slower BigDecimal conversion in Spark's ``round``."""
    return F.rint(value * 10**decimals) / 10**decimals
