"""Exact-size stratified sampling that is deterministic for a given input and seed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.operators.ranking import sum_before
from outlay.sources.scratch import materialize

COPIES_PER_BLOCK = 10_000
# Oversampling margin in standard deviations: the chance of too few candidates is below 1e-21.
_SPARE = 10


def with_sampling_hash(
    df: DataFrame, seed: int, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Add ``lot``, a seeded 64-bit hash of each row's values and its index among duplicates.

    Unlike ``rand``, the hash is stable across task retries and file rewrites. Duplicates are
    counted before the shuffle and expanded again in blocks, so no task holds all copies of a row.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    block_starts = F.sequence(F.lit(1), "copies", F.lit(copies_per_block))
    blocks = row_counts.withColumn("start", F.explode(block_starts))
    overflow_blocks = blocks.filter("start > 1").repartition(
        df.sparkSession.sparkContext.defaultParallelism, "start"
    )
    block_end = F.least("copies", F.col("start") + copies_per_block - 1)
    expanded = (
        blocks.filter("start = 1")
        .unionByName(overflow_blocks)
        .withColumn("copy", F.explode(F.sequence("start", block_end)))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    sampling_hash = F.xxhash64(
        F.lit(seed), "copy", *df.columns, *map(F.isnull, df.columns)
    )
    return expanded.select(*df.columns, sampling_hash.alias("lot"))


def with_sampling_hash_by_position(scan: DataFrame, seed: int) -> DataFrame:
    """Add the ``lot`` hash to a Parquet scan, distinguishing duplicates by file name and row index.

    This needs no shuffle and is stable across task retries, but file rewrites change the hashes.
    """
    metadata = scan.metadataColumn("_metadata")
    sampling_hash = F.xxhash64(
        F.lit(seed), metadata.file_name, metadata.row_index, *scan.columns
    )
    return scan.withColumn("lot", sampling_hash)


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows, adding n as ``stratum_rows``."""
    return stratified_sample_by_hash(
        df, with_sampling_hash(df, seed), stratum_col, one_in
    )


def stratified_sample_by_hash(
    df: DataFrame, hashed: DataFrame, stratum_col: str, one_in: int
) -> DataFrame:
    """Like ``stratified_sample``, but ``hashed`` supplies the same rows with their ``lot`` hash.

    Each stratum is hashed into sqrt(n) buckets, which are taken in order until the quota is met.
    Only the first buckets can be selected, so the rest are filtered out before sorting (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", 2013). Each bucket is sorted
    independently. The job fails if the remaining buckets cannot fill a quota.
    """
    sizes = df.groupBy(F.col(stratum_col).alias("stratum")).agg(
        F.count("*").alias("stratum_rows")
    )
    same_stratum = F.col(stratum_col).eqNullSafe(F.col("stratum"))
    quota = F.expr(f"(stratum_rows - 1) div {one_in} + 1")
    num_buckets = F.ceil(F.sqrt("stratum_rows"))
    bucket_cutoff = (
        num_buckets
        * (quota + _SPARE * F.sqrt(quota) + _SPARE**2)
        / F.col("stratum_rows")
    )
    candidates = materialize(
        hashed.join(materialize(sizes, "strata"), same_stratum)
        .select(
            *df.columns, "stratum_rows", "lot", F.pmod("lot", num_buckets).alias("slot")
        )
        .filter(F.col("slot") < bucket_cutoff),
        "candidates",
    )
    can_fill_quota = F.sum("count").over(Window.partitionBy(stratum_col)) >= quota
    remaining = F.when(
        can_fill_quota, quota - sum_before("count", [stratum_col], "slot")
    )
    bucket_quotas = (
        candidates.groupBy(stratum_col, "stratum_rows", "slot")
        .count()
        .select(
            F.col(stratum_col).alias("stratum"),
            F.col("slot").alias("open_slot"),
            remaining.otherwise(
                F.raise_error("Too few candidates; try another seed")
            ).alias("places"),
        )
        .filter("places > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy(stratum_col, "slot").orderBy("lot", *df.columns)
    )
    return (
        candidates.join(
            bucket_quotas, same_stratum & (F.col("slot") == F.col("open_slot"))
        )
        .withColumn("place", row_number)
        .filter("place <= places")
        .select(*df.columns, "stratum_rows")
    )
