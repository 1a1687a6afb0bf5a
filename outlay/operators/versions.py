"""Track and compare versions of redelivered files.

Versions are ordered by publication time and then by delivery ID, never by arrival order.
``deliveries`` always has one row per delivery, with its header validation result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.dates import utc_date
from outlay.schemas import LINE_COLUMNS
from outlay.sources.csv_deliveries import (
    split_records,
    repartition_large_files,
    is_header,
    parse_records,
)
from outlay.sources.scratch import materialize

VERSION_ORDER = ("published_at", "delivery_id")


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest accepted ``published_at`` and ``delivery_id`` for each ``file_name``."""
    latest_version = F.max(F.struct(*VERSION_ORDER)).alias("newest")
    accepted = deliveries.filter("accepted")
    return (
        accepted.groupBy("file_name")
        .agg(latest_version)
        .select("file_name", "newest.*")
    )


def successions(deliveries: DataFrame) -> DataFrame:
    """Return pairs of an accepted ``delivery_id`` and the ``previous_id`` it supersedes.

    Versions are linked within each day and then across day boundaries, so a frequently
    redelivered file name is not sorted in a single task.
    """
    day_window = Window.partitionBy("file_name", utc_date("published_at")).orderBy(
        *VERSION_ORDER
    )
    file_window = Window.partitionBy("file_name").orderBy(*VERSION_ORDER)
    intraday_links = deliveries.filter("accepted").select(
        "file_name",
        *VERSION_ORDER,
        F.lag("delivery_id").over(day_window).alias("previous_id"),
        F.lead("delivery_id").over(day_window).isNull().alias("ends_day"),
    )
    is_first_of_day = F.isnull("previous_id")
    cross_day_links = (
        intraday_links.filter(is_first_of_day | F.col("ends_day"))
        .withColumn("last_of_earlier_day", F.lag("delivery_id").over(file_window))
        .filter(is_first_of_day)
        .select("delivery_id", F.col("last_of_earlier_day").alias("previous_id"))
    )
    return (
        intraday_links.select("delivery_id", "previous_id")
        .unionByName(cross_day_links)
        .dropna()
    )


def diff_delivery_versions(files: DataFrame) -> DataFrame:
    """Return the lines whose occurrence count differs between a delivery and its predecessor.

    Each row counts as "after" for its own delivery and as "before" for the next one, so a single
    aggregation replaces an outer join. File contents are read once, and files with only one
    delivery are never decoded.
    """
    redelivered = materialize(
        files.groupBy("file_name").count().filter("count > 1"), "resent"
    )
    records = split_records(files.join(redelivered, "file_name", "left_semi"))
    records = materialize(records, "records")
    comparison_ids = successions(records.filter(is_header())).select(
        F.col("delivery_id").alias("later_id"),
        F.explode(F.array("previous_id", "delivery_id")).alias("delivery_id"),
    )
    comparison_ids = materialize(comparison_ids, "successions")
    is_after = F.col("delivery_id") == F.col("later_id")
    return (
        parse_records(repartition_large_files(records))
        .filter("NOT is_header AND reason IS NULL")
        .join(comparison_ids, "delivery_id")
        .groupBy("later_id", "source_file", *LINE_COLUMNS)
        .agg(
            F.count_if(~is_after).alias("copies_before"),
            F.count_if(is_after).alias("copies_after"),
        )
        .filter("copies_before != copies_after")
        .withColumnRenamed("later_id", "delivery_id")
    )
