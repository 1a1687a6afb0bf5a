"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 500


def build_lookup_table(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per distinct ``keys``, for use as a lookup table in a skewed join.

    Spark broadcasts the result if it is small. Otherwise it shuffles, and adaptive query execution
    (AQE) splits a hot key across tasks, but only if both sides are shuffled for that join alone.
    A plain ``groupBy`` would share its shuffle with an adjacent join; grouping by a struct
    prevents that.
    """
    key_struct = F.struct(*keys).alias("lookup_key")
    lookup = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return lookup.select("lookup_key.*", *lookup.columns[1:])


def will_broadcast(df: DataFrame, lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the auto-broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def join_skewed(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Inner or left join materialized rows to a unique-key lookup without shuffling hot keys.

    AQE cannot split the output of a single map task, and repeated rows compress so well that one
    task may read most of a hot key. If Spark will not broadcast the whole lookup table, a one-pass
    sketch finds at most ``MAX_HOT_KEYS`` frequent keys, and only their lookup rows are broadcast.
    """
    if will_broadcast(df, lookup):
        return df.join(lookup, key, how)
    hot_keys = df.freqItems([key], support=1 / MAX_HOT_KEYS).first()[0]
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    broadcast_joined = df.filter(is_hot | F.isnull(key)).join(
        F.broadcast(lookup.filter(is_hot)), key, how
    )
    return (
        df.filter(~is_hot & F.isnotnull(key))
        .join(lookup, key, how)
        .unionByName(broadcast_joined)
    )


def join_null_safe(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on shared key columns using null-safe equality."""
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **named_aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would send a group to one task.

    Null keys form their own group. If ``group_cols`` is empty, rows get the global aggregates.
    """
    aggregates = [expr.alias(name) for name, expr in named_aggs.items()]
    if not group_cols:
        global_aggs = df.agg(F.struct(*aggregates)).scalar()
        return df.withColumn("overall", global_aggs).select(*df.columns, "overall.*")
    return join_null_safe(
        df, build_lookup_table(df, group_cols, *aggregates), group_cols
    )
