"""Ranking, top-k and row numbering without sorting a whole group in a single task.

Ranks are by descending value. Ties share a rank and leave gaps; nulls rank last.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.money import amount_band
from outlay.schemas import SPEND
from outlay.sources.scratch import materialize


def top_k(df: DataFrame, value_col: str, k: int, tie_breaker: str) -> DataFrame:
    """Return at most ``k`` rows by descending value, breaking ties by ascending ``tie_breaker``."""
    return df.orderBy(F.desc(value_col), tie_breaker).limit(k)


def top_k_per_group(
    df: DataFrame, value_col: str, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the rows with a ``rank_position`` of at most ``k`` in their group, including ties.

    Spark applies the limit in every task first, so only each task's top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))
    top_rows = df.withColumn("rank_position", rank).filter(F.col("rank_position") <= k)
    return top_rows.withColumn("rank_position", F.col("rank_position").cast("bigint"))


def sum_before(
    column: str, partition_cols: Sequence[str], order_by: Column | str
) -> Column:
    """Sum a column over the preceding rows of the window partition; the first row gets 0."""
    window = Window.partitionBy(*partition_cols).orderBy(order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding), F.lit(0))


def rank_all(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    rank: str = "rank_position",
    cumulative: str | None = None,
) -> DataFrame:
    """Rank every row by an amount within its group, however large the group is.

    Rows are first aggregated by distinct amount, so large numbers of ties do not cause skew. The
    amounts are ranked within narrow bands, each offset by the row count of the higher bands.
    ``cumulative`` names an extra column: the sum over all rows ranked at least as high.
    The group columns must not be null.
    """
    band_keys = [*group_cols, "band"]
    value_totals = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("rows"), F.sum(value_col).alias("sum"))
        .withColumn("band", amount_band(value_col))
    )
    band_offsets = (
        value_totals.groupBy(band_keys)
        .agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum"))
        .select(
            *band_keys,
            sum_before("rows", group_cols, F.desc("band")).alias("rows_above"),
            sum_before("sum", group_cols, F.desc("band")).alias("sum_above"),
        )
    )
    higher_rows = F.col("rows_above") + sum_before("rows", band_keys, F.desc(value_col))
    output_cols = {rank: higher_rows + 1}
    if cumulative:
        higher_sum = F.col("sum_above") + sum_before(
            "sum", band_keys, F.desc(value_col)
        )
        output_cols[cumulative] = (higher_sum + F.zeroifnull("sum")).cast(SPEND)
    rank_lookup = value_totals.join(band_offsets, band_keys).select(
        *(F.col(name).alias(f"level_{name}") for name in (*group_cols, value_col)),
        *(expr.alias(name) for name, expr in output_cols.items()),
    )
    join_conditions = [
        *(F.col(name) == F.col(f"level_{name}") for name in group_cols),
        F.col(value_col).eqNullSafe(F.col(f"level_{value_col}")),
    ]
    return df.join(rank_lookup, join_conditions).select(*df.columns, *output_cols)


def number_rows(
    df: DataFrame, order_by: str, output_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers, ordered by a column of unique values.

    The rows are range-partitioned, sorted and materialized once, which fixes the partition
    boundaries. Each partition is then offset by the sizes of those before it; only one small row
    per partition is collected to the driver.
    """
    sorted_df = df.orderBy(order_by).withColumns(
        {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_stats = (
        sorted_df.groupBy("range").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((row.range for row in partition_stats), default=0) + 1)
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = first - min_serial
        first += row_count
    # As JSON the list is one constant; a literal array would need an expression per partition.
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "range")
    return sorted_df.select(*df.columns, (F.col("serial") + offset).alias(output_col))
