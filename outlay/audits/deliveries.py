"""Audits of received and missing CSV deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.dates import file_month, file_sender, utc_date, year_month
from outlay.functions.money import sum_counts
from outlay.operators.skew import with_group_aggregates
from outlay.sources.csv_deliveries import (
    LARGE_FILE_BYTES,
    validate_headers,
    split_records,
    field_count,
    is_header,
)
from outlay.sources.scratch import materialize


def audit_delivered_files(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Report missing columns and good and bad record counts per delivery, accepted or not."""
    delivery_columns = (
        "delivery_id",
        "file_name",
        "accepted",
        "header_fields",
        "missing_columns",
    )
    is_large = F.col("is_large")
    # Small files shuffle only partial counts; large files shuffle records to parallelize parsing.
    grouped = split_records(files, large_file_bytes).groupBy(
        *delivery_columns,
        F.when(~is_large & ~is_header(), field_count("record")).alias("fields"),
        F.when(is_large, F.col("record")).alias("unparsed"),
    )
    matches_header = F.coalesce("fields", field_count("unparsed")) == F.col(
        "header_fields"
    )
    return (
        grouped.count()
        .groupBy(*delivery_columns)
        .agg(
            sum_counts(F.when(matches_header, F.col("count"))).alias("good_records"),
            sum_counts(F.when(~matches_header, F.col("count"))).alias("bad_records"),
        )
    )


def build_delivery_calendar(files: DataFrame) -> DataFrame:
    """Return the delivery status and the lag in days after month end, per sender and month.

    A file is expected for every month from the sender's first to the latest reported by any sender.
    A file published before its month began counts for its own sender, but does not extend the
    expected range for others. Files without a month in their name are ignored.
    """
    month = F.col("month")
    published = F.col("published")
    file_metadata = validate_headers(files).select(
        file_sender("file_name").alias("sender"),
        file_month("file_name").try_cast("date").alias("month"),
        utc_date("published_at").alias("published"),
        "accepted",
    )
    delivered = (
        file_metadata.filter(month.isNotNull())
        .groupBy("sender", month)
        .agg(
            F.bool_or(month <= published).alias("had_begun"),
            F.count("*").alias("deliveries"),
            F.min(F.when(F.col("accepted"), published)).alias("first_accepted"),
        )
    )
    delivered = materialize(delivered, "delivered")
    latest_month = F.max(F.when(F.col("had_begun"), month))
    in_range = with_group_aggregates(delivered, [], latest=latest_month).filter(
        month <= F.col("latest")
    )
    months = F.sequence(F.min(month), F.col("latest"), F.expr("INTERVAL '1' MONTH"))
    expected = in_range.groupBy("sender", "latest").agg(
        F.explode(months).alias("month")
    )
    status = (
        F.when(F.isnotnull("first_accepted"), "received")
        .when(F.isnotnull("deliveries"), "rejected")
        .otherwise("missing")
    )
    return expected.join(delivered, ["sender", "month"], "full").select(
        "sender",
        year_month(month).alias("year_month"),
        status.alias("status"),
        F.zeroifnull("deliveries").alias("deliveries"),
        F.datediff("first_accepted", F.last_day(month)).alias("days_after_month"),
    )
