"""Exact edit-distance join that avoids a cross join.

Each string is split into five segments. Two edits affect at most two segments, so a match contains
the other three unchanged, shifted by at most two positions. Each pair of excluded segments defines
a bucket, and only strings in the same bucket are compared (based on Li, Deng, Wang and Feng,
"Pass-Join", 2011). Names with a long common suffix would skew one bucket, so oversized buckets are
split recursively by applying the same rule to the excluded segments.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.staging import union_all
from outlay.session import run_concurrently
from outlay.sources.scratch import materialize_with_count

MAX_EDITS = 2
BUCKET_SPLIT_THRESHOLD = 100
_NUM_SEGMENTS = 5
# Each entry explodes into up to 30 rows.
_ENTRIES_PER_TASK = 50_000


def fuzzy_join(
    texts: DataFrame, targets: DataFrame, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Return ``text``, ``target`` and ``distance`` for all pairs within Levenshtein distance 2.

    Each input must be a single column of distinct strings. ``targets`` is expanded about ten times
    as much as ``texts``, so it should be the smaller. ``split_threshold`` only affects performance.
    """
    return _join_by_buckets(
        _build_initial_entries(texts, 0, 0),
        _build_initial_entries(targets, MAX_EDITS, MAX_EDITS),
        split_threshold,
    )


def fuzzy_self_join(
    texts: DataFrame, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Self-join a column of distinct strings as in ``fuzzy_join``, returning each pair once.

    ``text`` is the shorter string, or the one that sorts first if the lengths are equal.
    """
    pairs = _join_by_buckets(
        _build_initial_entries(texts, 0, 0),
        _build_initial_entries(texts, MAX_EDITS, 0),
        split_threshold,
    )
    return pairs.filter("length(text) < length(target) OR text < target")


def _join_by_buckets(
    texts: DataFrame, targets: DataFrame, split_threshold: int
) -> DataFrame:
    """Match entries within each bucket, splitting oversized buckets until they are small enough."""
    candidates = []
    while True:
        texts, targets = run_concurrently(
            texts.sparkSession,
            partial(_repartition_by_row_count, texts),
            partial(_repartition_by_row_count, targets),
        )
        texts, targets = _split_buckets(texts, shifts=0), _split_buckets(
            targets, shifts=MAX_EDITS
        )
        bucket_sizes = (
            texts.filter(F.col("length") > MAX_EDITS).groupBy("bucket").count()
        )
        oversized, oversized_count = materialize_with_count(
            bucket_sizes.filter(F.col("count") > split_threshold).select("bucket"),
            "crowded",
        )
        small_bucket_targets = targets.join(
            oversized, "bucket", "left_anti"
        ).selectExpr("bucket", "text AS target")
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
        candidates.append(
            texts.join(small_bucket_targets.hint("merge"), "bucket").select(
                "text", "target"
            )
        )
        if not oversized_count:
            break
        texts, targets = (
            df.join(oversized, "bucket", "left_semi").distinct()
            for df in (texts, targets)
        )
    distance = F.levenshtein("text", "target", MAX_EDITS)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _repartition_by_row_count(entries: DataFrame) -> DataFrame:
    """Materialize and repartition by row count, as sizing by bytes makes tasks far too large."""
    entries, row_count = materialize_with_count(entries, "undecided")
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(
        max(parallelism, math.ceil(row_count / _ENTRIES_PER_TASK))
    )


def _build_initial_entries(
    texts: DataFrame, shorter_by: int, longer_by: int
) -> DataFrame:
    """Build one entry per string and possible match ``length``, with the full text as ``rest``."""
    text_length = F.length("text")
    match_lengths = F.sequence(
        F.greatest(text_length - shorter_by, F.lit(0)), text_length + longer_by
    )
    return texts.toDF("text").select(
        "text",
        F.lit(0).cast("bigint").alias("bucket"),
        F.col("text").alias("rest"),
        F.explode(match_lengths).alias("length"),
    )


def _split_buckets(entries: DataFrame, shifts: int) -> DataFrame:
    """Assign each entry to a sub-bucket per pair of excluded segments, which become its ``rest``.

    Segment boundaries are computed for a string of ``length``. If the entry's ``rest`` is longer or
    shorter, the two segments absorb the difference in every way possible with ``shifts`` edits.
    """
    first = F.col("first")
    second = F.col("second")
    length = F.col("length")
    shift = F.col("shift")
    length_diff = F.length("rest") - length

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return F.substr("rest", start + 1, end - start)

    first_start = segment_start(first)
    first_end = segment_start(first + 1) + shift
    second_start = segment_start(second) + shift
    second_end = segment_start(second + 1) + length_diff
    excluded = F.concat(
        slice_rest(first_start, first_end), slice_rest(second_start, second_end)
    )
    unchanged = [
        F.left("rest", first_start),
        slice_rest(first_end, second_start),
        F.substr("rest", second_end + 1),
    ]
    return (
        entries.withColumn(
            "shift", F.explode(F.sequence(F.lit(-shifts), F.lit(shifts)))
        )
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= shifts)
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SEGMENTS - 2))))
        .withColumn(
            "second", F.explode(F.sequence(first + 1, F.lit(_NUM_SEGMENTS - 1)))
        )
        .filter((first_start <= first_end) & (second_start <= second_end))
        .select(
            "text",
            F.xxhash64("bucket", length, first, second, *unchanged).alias("bucket"),
            excluded.alias("rest"),
            (first_end - first_start + second_end - second_start - length_diff).alias(
                "length"
            ),
        )
    )
