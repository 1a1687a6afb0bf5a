"""Totals, shares and bands for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.schemas import SPEND

_BANDS_PER_LOG_UNIT = 64
_NULL_BAND = -(2**31)


def total(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or null if there are none."""
    return F.sum(amount).cast(SPEND)


def payment_aggregates(amount: Column | str = "amount") -> list[Column]:
    """Return the ``payment_count`` (including null amounts) and ``total_spend`` aggregates."""
    return [F.count("*").alias("payment_count"), total(amount).alias("total_spend")]


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles (decimal division keeps only six places); null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_band(amount: str) -> Column:
    """Bucket amounts into order-preserving bands about 1.6% wide, with nulls first.

    Bands distribute a sort by amount across tasks without sampling the data. The number of
    distinct amounts in a band is bounded by its width in pence, and there are under 11,000 bands.
    """
    value = F.col(amount).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    return F.coalesce(band, F.lit(_NULL_BAND))
