"""Queries for ingesting, versioning and auditing CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from outlay.audits import deliveries
from outlay.operators.versions import diff_delivery_versions
from outlay.plans.deliveries import IMPORTED_ROWS, import_deliveries, upsert_deliveries
from outlay.queries import inputs
from outlay.sources.output import new_load


def csv_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all deliveries as string rows tagged by source file, quarantining malformed data.

    One row per valid record in every delivery, including superseded versions. Each file is parsed
    with its own encoding and header, so both can vary between senders.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        import_deliveries(load, inputs.deliveries(spark, data_dir))
    return load.table(IMPORTED_ROWS)


def redelivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each delivered file into staging.

    One row per record in the current versions. Versions are ordered by publication time rather than
    arrival time. If a delivery is rejected, the previous version remains current.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return upsert_deliveries(load, inputs.deliveries(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the records added or removed by each republished file.

    One row per redelivery and record whose occurrence count differs from the previous version. An
    updated record appears as one removal and one addition.
    """
    return diff_delivery_versions(inputs.deliveries(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's header and count its valid and malformed records.

    One row per delivery, including rejected ones. Missing columns are listed so that senders can
    be told why a file was rejected.
    """
    return deliveries.audit_delivered_files(inputs.deliveries(spark, data_dir))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery status by sender and month to identify outstanding files.

    One row per sender and month, from the sender's first month: ``received``, ``rejected`` (no
    valid delivery) or ``missing``. Monthly totals are understated until all files are received.
    """
    return deliveries.build_delivery_calendar(inputs.deliveries(spark, data_dir))
