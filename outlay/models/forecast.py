"""Linear trend forecasting and backtesting of monthly spend per expense type.

All types share one date range, in which a month without spend counts as zero. Such months add
nothing to the least-squares sums, so they need no rows, and the sums stay exact decimals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import calendar_month, month_index
from outlay.functions.money import share, total
from outlay.operators.skew import with_group_aggregates
from outlay.operators.star import (
    EXPENSE_TYPE,
    StarSchema,
    aggregate_monthly_spend,
    with_display_names,
)
from outlay.sources.scratch import materialize


def spend_forecast(star: StarSchema, months_ahead: int = 3) -> DataFrame:
    """Extrapolate each type's least-squares trend beyond the last month with facts."""
    return _project_trend(_build_spend_history(star), months_ahead).select(
        "expense_type",
        *calendar_month(F.col("index")),
        "forecast_spend",
        "monthly_trend"
    )


def backtest_forecast(star: StarSchema, holdout_months: int = 3) -> DataFrame:
    """Forecast each type's latest months from the earlier ones and compare with actual spend.

    ``trend_error`` is the forecast's monthly mean absolute error, and ``flat_error`` is that of a
    historical-mean baseline. Types with no facts before the holdout period are omitted.
    """
    history = _build_spend_history(star)
    training = history.withColumn("last", F.col("last") - holdout_months).filter(
        "index <= last"
    )
    actuals = history.select("expense_type", "index", "spend")
    joined = _project_trend(training, holdout_months).join(
        actuals, ["expense_type", "index"], "left"
    )
    actual = F.zeroifnull("spend")
    return joined.groupBy("expense_type").agg(
        total(actual).alias("actual_spend"),
        F.sum("forecast_spend").alias("forecast_spend"),
        F.avg(F.abs(F.col("forecast_spend") - actual)).alias("trend_error"),
        F.avg(F.abs(F.col("average_spend") - actual)).alias("flat_error"),
    )


def _build_spend_history(star: StarSchema) -> DataFrame:
    """Return ``spend`` by type and month ``index``, with the global ``first``/``last`` index."""
    monthly = with_display_names(
        aggregate_monthly_spend(star, EXPENSE_TYPE), star, EXPENSE_TYPE
    ).select(
        "expense_type",
        month_index().alias("index"),
        F.zeroifnull("monthly_spend").alias("spend"),
    )
    monthly = materialize(monthly, "history")
    return with_group_aggregates(monthly, [], first=F.min("index"), last=F.max("index"))


def _project_trend(history: DataFrame, months_ahead: int) -> DataFrame:
    """Fit a linear trend and return one forecast row per type and future month ``index``."""
    first, last, spend, horizon = map(F.col, ("first", "last", "spend", "ahead"))
    sums = history.groupBy("expense_type", first, last).agg(
        F.sum(spend).alias("spend"), F.sum(spend * F.col("index")).alias("moment")
    )
    num_months = (last - first + 1).cast("double")
    centred_moment = 2 * F.col("moment") - (first + last) * spend
    slope = F.zeroifnull(
        share(6 * centred_moment, num_months * (num_months * num_months - 1))
    )
    average = share(spend, num_months)
    return sums.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
    ).select(
        "expense_type",
        (last + horizon).alias("index"),
        (average + slope * ((num_months - 1) / 2 + horizon)).alias("forecast_spend"),
        slope.alias("monthly_trend"),
        average.alias("average_spend"),
    )
