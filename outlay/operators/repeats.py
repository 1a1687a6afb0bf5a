"""Hash-based prefiltering for duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.sources.scratch import materialize


def find_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[Column | str]
) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    Most keys are unique, so counting 64-bit hashes first avoids shuffling the full rows.
    The caller must compare the remaining rows in full to get an exact result.
    """
    key_hash = F.xxhash64(*key_cols)
    hash_counts = df.groupBy(key_hash.alias("repeated_hash")).count()
    duplicate_hashes = materialize(
        hash_counts.filter("count > 1").drop("count"), "repeated"
    )
    return df.join(duplicate_hashes, key_hash == F.col("repeated_hash"), "left_semi")
