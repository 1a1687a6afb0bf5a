"""Exactly-once publishing of micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outlay.errors import OutputFolderError
from outlay.session import apply_load_settings
from outlay.sources.output import Load
from outlay.sources.scratch import short_lived_scratch

# Folder count above which small folders are compacted in tables that every batch rereads.
MAX_FOLDERS = 16

# Spark stores the query ID in the checkpoint and exposes it to each batch as this local property.
_QUERY_ID = "sql.streaming.queryId"


def publish_batches(
    stream_df: DataFrame,
    output: str,
    name: str,
    write_batch: Callable[[Load, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and publishes it as one load.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is
    detected and skipped. ``every`` is the trigger interval, such as ``"5 minutes"``; if omitted,
    the query processes the available data and stops. A new stream first publishes empty tables,
    so that they can be read before any data arrives.
    """
    _declare_tables(stream_df, output, name, write_batch)
    checkpoint = f"{output}/_checkpoints/{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        load = Load(spark, output)
        query_id = spark.sparkContext.getLocalProperty(_QUERY_ID)
        if load.notes.setdefault(f"query_of_{name}", query_id) != query_id:
            raise OutputFolderError(
                f"{checkpoint} is not the checkpoint that wrote these tables"
            )
        if batch_id <= load.notes.get(f"last_batch_of_{name}", -1):
            return
        with apply_load_settings(spark), short_lived_scratch(spark):
            write_batch(load, batch_df)
        load.notes[f"last_batch_of_{name}"] = batch_id
        load.publish()

    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def _declare_tables(
    stream_df: DataFrame,
    output: str,
    name: str,
    write_batch: Callable[[Load, DataFrame], None],
) -> None:
    spark = stream_df.sparkSession
    load = Load(spark, output)
    if f"query_of_{name}" not in load.notes:
        with apply_load_settings(spark), short_lived_scratch(spark):
            write_batch(load, spark.createDataFrame([], stream_df.schema).limit(0))
        load.publish()


def batch_month_filter(batch_df: DataFrame) -> Column:
    """Build a predicate matching the ``year_month`` values in the batch, including null.

    The distinct months are collected to the driver because literals enable partition pruning.
    """
    months = [
        row.year_month for row in batch_df.select("year_month").distinct().collect()
    ]
    in_months = F.col("year_month").isin(
        [month for month in months if month is not None]
    )
    return in_months | F.isnull("year_month") if None in months else in_months
