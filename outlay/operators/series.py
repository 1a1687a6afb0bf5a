"""Compare pre-aggregated totals across months and against group averages.

Each window partition holds a single member's months, so its size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outlay.functions.dates import month_index
from outlay.functions.money import share, total
from outlay.functions.movement import movement_label, positions_moved
from outlay.operators.skew import with_group_aggregates
from outlay.schemas import SPEND


def _monthly_window(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(month_index())


def running_spend(value_col: str, *partition_cols: str) -> Column:
    """Return the running total over the window partition, up to and including the current month."""
    window = _monthly_window(partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value_col).over(window).cast(SPEND)


def lag_observed_month(value_col: str, *partition_cols: str) -> Column:
    """Return the value from the window partition's previous observed month, skipping any gaps."""
    return F.lag(value_col).over(_monthly_window(partition_cols))


def lag_calendar_months(value_col: str, months: int, *partition_cols: str) -> Column:
    """Return the window partition's value exactly ``months`` calendar months earlier, or null."""
    return F.first(value_col).over(
        _monthly_window(partition_cols).rangeBetween(-months, -months)
    )


def with_rank_movement(ranked: DataFrame, previous_rank: Column) -> DataFrame:
    """Add ``previous_rank``, ``movement`` and ``positions_moved`` alongside ``rank_position``."""
    rank = F.col("rank_position")
    previous = F.col("previous_rank")
    return ranked.withColumn("previous_rank", previous_rank).withColumns(
        {
            "movement": movement_label(rank, previous),
            "positions_moved": positions_moved(rank, previous),
        }
    )


def compare_with_average(
    totals: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the unweighted mean of the group's totals (``average_spend``) and ``is_above_average``.

    Null totals are excluded from the mean. The comparison is strict, and avoids rounding error by
    multiplying by the number of totals instead of dividing.
    """
    aggregated = with_group_aggregates(
        totals, group_cols, sum=total(value_col), members=F.count(value_col)
    )
    is_above = F.col(value_col) * F.col("members") > F.col("sum")
    return aggregated.select(
        *totals.columns,
        share(F.col("sum"), F.col("members")).alias("average_spend"),
        is_above.eqNullSafe(True).alias("is_above_average"),
    )


def filter_above_average(
    totals: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the totals strictly above their group's mean, adding that mean as ``average_spend``."""
    compared = compare_with_average(totals, value_col, group_cols)
    return compared.filter("is_above_average").drop("is_above_average")
