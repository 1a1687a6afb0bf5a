"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column | str) -> Column:
    """Wrap a value to block predicate pushdown; use at top level in ``select`` or ``withColumn``.

    The optimizer pushes a filter below a projection by inlining the projected expression once
    per reference. It cannot push the filter through a generator.
    """
    return F.explode(F.array(value))
