"""Exact quantiles of amounts without sorting or shuffling the input rows."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.money import amount_band
from outlay.operators.ranking import sum_before
from outlay.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, value_col: str, group_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per non-null group, with a column per quantile.

    Each quantile is the value at position ceil(fraction * n). The first pass builds a histogram of
    amount bands to locate the band containing each position. The second pass counts the rows per
    distinct amount in those few bands only.
    """
    band_keys = [group_col, "band"]
    banded = (
        df.select(group_col, value_col)
        .dropna()
        .withColumn("band", amount_band(value_col))
    )
    histogram = (
        banded.groupBy(band_keys)
        .count()
        .withColumns(
            {
                "below": sum_before("count", [group_col], "band"),
                "size": F.sum("count").over(Window.partitionBy(group_col)),
            }
        )
    )
    targets = [
        F.struct(
            F.lit(name).alias("quantile"),
            F.expr(
                f"(size * {fraction.numerator} - 1) div {fraction.denominator} + 1 - below"
            ).alias("position"),
        )
        for name, fraction in quantiles.items()
    ]
    target_bands = histogram.select(*band_keys, "count", F.inline(F.array(*targets)))
    target_bands = target_bands.filter(
        F.col("position").between(1, F.col("count"))
    ).drop("count")
    value_counts = (
        banded.join(materialize(target_bands, "quantile-bands"), band_keys)
        .groupBy(group_col, "quantile", "position", value_col)
        .count()
        .withColumn("below", sum_before("count", [group_col, "quantile"], value_col))
    )
    candidates = value_counts.filter(F.col("below") < F.col("position"))
    return candidates.groupBy(group_col).agg(
        *(
            F.max(F.when(F.col("quantile") == name, F.col(value_col))).alias(name)
            for name in quantiles
        )
    )
