"""Aggregate rows into nested documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_list(entry: Column, order_by: Sequence[Column | str]) -> Column:
    """Collect a group's entries into an array, sorted ascending by ``order_by``.

    The array is a single value, so use this only on bounded groups, such as one entry per month.
    """
    keyed_entry = F.struct(F.struct(*order_by).alias("position"), entry.alias("entry"))
    return F.sort_array(F.collect_list(keyed_entry))["entry"]
