"""Readers for input tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from outlay.schemas import TABLES
from outlay.sources.files import SharedPath

EXTRACT_TABLES = ("payment_extracts", "payment_extracts_short")
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_extracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the imported monthly extracts, returning one DataFrame per layout."""
    return [read_table(spark, data_dir, name) for name in EXTRACT_TABLES]


def spread(df: DataFrame, by: str = "transaction_number") -> DataFrame:
    """Rebalance a scan that would leave most cores idle during expensive per-row processing.

    A month's extracts or a micro-batch is often a single file. Large inputs are never shuffled.
    """
    if 2 * df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.hint("rebalance", by)


def file_stream(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that splits a large backlog into multiple micro-batches."""
    # The default maxFileAge silently skips files more than a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        # The file source requires a folder or glob pattern, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return file_stream(spark, files_per_batch).schema(TABLES[name]).parquet(path)
