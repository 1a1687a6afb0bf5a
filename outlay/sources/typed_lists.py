"""Manually entered supplier blocklists, loaded as a ``supplier_name`` column."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.text import BYTE_ORDER_MARK


def blocklist_from_names(spark: SparkSession, names: Iterable[str | None]) -> DataFrame:
    """Create a blocklist from names supplied in code or on the command line.

    Unlike a Python list, an Arrow table gives Spark the size statistics needed to broadcast it.
    """
    return spark.createDataFrame(
        pa.table({"supplier_name": pa.array(list(names), pa.string())})
    )


def read_text_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """Read a blocklist from UTF-8 text files with one name per line, skipping blank lines."""
    name = F.ltrim("value", F.lit(BYTE_ORDER_MARK)).alias("supplier_name")
    return spark.read.text(path).select(name).filter("trim(supplier_name) != ''")
