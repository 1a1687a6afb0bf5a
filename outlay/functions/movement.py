"""Expressions that compare current and previous ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def movement_label(rank: Column, previous_rank: Column) -> Column:
    """Return ``Up`` (towards rank 1), ``Down``, ``No Change`` or ``New`` (no previous rank)."""
    gain = previous_rank - rank
    return (
        F.when(gain > 0, "Up")
        .when(gain < 0, "Down")
        .when(gain == 0, "No Change")
        .otherwise("New")
    )


def positions_moved(rank: Column, previous_rank: Column) -> Column:
    """Return the absolute change in rank, or null if there is no previous rank."""
    return F.abs(previous_rank - rank)
