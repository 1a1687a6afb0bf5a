"""Derive dimension members and fact rows from cleaned payment lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.functions.dates import date_key, date_parts
from outlay.functions.evaluation import evaluate_once
from outlay.functions.names import canonical_spelling, member_key
from outlay.operators.ranking import number_rows
from outlay.operators.screening import BlockedNames
from outlay.operators.skew import build_lookup_table, with_group_aggregates
from outlay.operators.staging import union_all
from outlay.operators.star import (
    DATE,
    EXPENSE_AREA,
    EXPENSE_TYPE,
    FACT_COLUMNS,
    SUPPLIER,
    Dimension,
)
from outlay.sources.scratch import materialize


def distinct_names(df: DataFrame, column: str) -> DataFrame:
    """Return one row per non-null name, with its match key ``member`` and canonical spelling.

    Exact duplicates are removed first with a hash aggregate, as picking a spelling needs a sort.
    """
    spellings = df.select(column).filter(F.isnotnull(column)).distinct()
    members = spellings.groupBy(member_key(column).alias("member"))
    return members.agg(canonical_spelling(column).alias(column))


def select_dimension_values(
    cleaned: DataFrame, blocked_names: BlockedNames, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Select the dimensions' source columns from unblocked rows. Duplicates may remain."""
    source_cols = [dimension.source for dimension in dimensions]
    if source_cols == [SUPPLIER.source]:
        # Screening depends only on the name, so deduplicate to check each spelling once.
        cleaned = cleaned.select("supplier", *source_cols).distinct()
    values = blocked_names.exclude(cleaned).select(*source_cols)
    # Materialize so that multiple dimensions share a single scan of the input.
    return materialize(values.distinct(), "values") if len(source_cols) > 1 else values


def build_new_members(
    df: DataFrame,
    dimension: Dimension,
    existing: DataFrame | None = None,
    first_key: int = 1,
) -> DataFrame:
    """Build rows for the values in ``df`` that are missing from the ``existing`` dimension.

    Date keys are yyyyMMdd. Names get sequential surrogate keys in sorted order from ``first_key``,
    so the same input always produces the same keys.
    """
    if dimension == DATE:
        return _build_new_date_members(df, existing)
    names = distinct_names(df, dimension.source)
    if existing is not None:
        names = names.join(
            existing, F.col("member") == member_key(dimension.value), "left_anti"
        )
    numbered = number_rows(names, "member", dimension.key, first_key)
    return numbered.select(
        dimension.key, F.col(dimension.source).alias(dimension.value)
    )


def _build_new_date_members(df: DataFrame, existing: DataFrame | None) -> DataFrame:
    dates = df.select(evaluate_once(DATE.source).alias(DATE.value)).dropna().distinct()
    if existing is not None:
        dates = dates.join(existing, DATE.value, "left_anti")
    keyed = dates.select(date_key(DATE.value).alias(DATE.key), DATE.value)
    return keyed.withColumns(date_parts(DATE.value))


def with_surviving_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add each name's lowest key to a name-based dimension as ``surviving_key``.

    A name duplicated under several keys gets the canonical spelling used in reports.
    """
    grouped = with_group_aggregates(
        members.withColumn("member", member_key(dimension.value)),
        ["member"],
        surviving_key=F.min(dimension.key),
        shared_spelling=F.when(F.count("*") > 1, canonical_spelling(dimension.value)),
    )
    spelling = F.coalesce("shared_spelling", dimension.value).alias(dimension.value)
    return grouped.select(dimension.key, spelling, "surviving_key")


def build_fact(
    df: DataFrame,
    dim_tables: Mapping[Dimension, DataFrame],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per payment line, replacing its date and names with dimension keys.

    The ``carried`` columns pass through unchanged. A null value gets a null key, and a name
    duplicated under several keys gets the lowest.
    """
    source_cols = (dimension.source for dimension in dim_tables)
    facts = df.select(*source_cols, F.col("clean_amount").alias("amount"), *carried)
    # Join suppliers last: if that join shuffles, the other names are already reduced to keys.
    for dimension in (DATE, EXPENSE_TYPE, EXPENSE_AREA, SUPPLIER):
        key_lookup = build_lookup_table(
            dim_tables[dimension],
            [dimension.identity(dimension.value).alias(dimension.member)],
            F.min(dimension.key).alias(dimension.key),
        )
        join_condition = dimension.identity(dimension.source) == F.col(dimension.member)
        facts = facts.join(key_lookup, join_condition, "left")
    return facts.select(*FACT_COLUMNS, *carried)


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows. Collisions are very unlikely."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(28,0)")
    return "{} rows, {}".format(*df.agg(F.count("*"), F.sum(row_hash)).first())


def validate_keys(dim_tables: Mapping[Dimension, DataFrame]) -> None:
    """Raise unless every dimension's keys are unique and not null; Parquet enforces neither."""
    keys = union_all(
        table.select(
            F.lit(dimension.table).alias("dimension"), F.col(dimension.key).alias("key")
        )
        for dimension, table in dim_tables.items()
    )
    key_counts = keys.groupBy("dimension", "key").agg(F.count("*").alias("members"))
    violation = key_counts.filter(F.isnull("key") | (F.col("members") > 1)).first()
    if violation:
        raise DataQualityError(
            f"{violation.dimension} has {violation.members} member(s) with key {violation.key}"
        )
