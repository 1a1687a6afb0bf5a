"""Align extracts with different layouts to a common schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.schemas import STAGING


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def ensure_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add missing schema columns as typed nulls, keeping all existing columns."""
    existing_cols = set(df.columns)
    missing_fields = [field for field in schema if field.name not in existing_cols]
    return df.select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
    )


def align_schema(df: DataFrame, schema: StructType = STAGING) -> DataFrame:
    """Return exactly the columns in ``schema``, matched by name."""
    return ensure_columns(df, schema).to(schema)


def union_extracts(extracts: Iterable[DataFrame]) -> DataFrame:
    """Align the extracts to the staging schema and union them."""
    return union_all(map(align_schema, extracts))
