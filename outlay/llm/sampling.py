"""Deterministic, bounded-size sampling for fitting models and dictionaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lot() -> Column:
    """Return a deterministic sampling key in [0, 1), hashed from ``doc_id`` and ``text``."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)


def sampling_threshold(sample_size: int, n_rows: int) -> float:
    """Return a sampling key cutoff that selects ``sample_size`` rows plus a safety margin.

    Filtering on the cutoff first limits the number of rows to sort.
    """
    return (1.5 * sample_size + 50) / max(n_rows, 1)
