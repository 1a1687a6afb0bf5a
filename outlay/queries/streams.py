"""Streaming jobs that process all available files of a source table and then stop.

When rerun with the same ``output``, a job processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.conversions import parse_amount
from outlay.functions.money import total
from outlay.operators.screening import KEPT, NAME_LIST, XML_LIST
from outlay.operators.staging import union_all, union_extracts
from outlay.operators.star import StarSchema, denormalize_facts, with_comparable_names
from outlay.plans.deliveries import CURRENT_DELIVERIES, CURRENT_STAGING
from outlay.plans.staging import SCREENED_TABLES
from outlay.queries import inputs
from outlay.sources.output import OutputFolder
from outlay.sources.tables import EXTRACT_TABLES, stream_table
from outlay.streaming import ingest, totals


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest deliveries incrementally and summarise the current version of each file.

    One row per file name, with the row count and spend of its latest accepted version. A
    late-arriving older version does not overwrite a newer one.
    """
    output = inputs.resolve_output_folder(spark, output)
    files = stream_table(spark, data_dir, "extract_files")
    ingest.ingest_deliveries(files, output).awaitTermination()
    folder = OutputFolder(spark, output)
    delivery_totals = (
        folder.table(CURRENT_STAGING)
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("rows"),
            total(parse_amount("amount")).alias("total_amount"),
        )
    )
    return (
        folder.table(CURRENT_DELIVERIES)
        .join(delivery_totals, "delivery_id", "left")
        .select(
            "file_name",
            "delivery_id",
            F.zeroifnull("rows").alias("row_count"),
            "total_amount",
        )
    )


def stream_clean_and_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming lines from both extract layouts and screen them against the blocklists.

    One row per non-blank line, with its ``outcome``. Accepted lines are written to cleaned staging
    and blocked lines to separate tables.
    """
    output = inputs.resolve_output_folder(spark, output)
    lines = union_extracts(
        stream_table(spark, data_dir, name) for name in EXTRACT_TABLES
    )
    ingest.screen_lines(
        lines, inputs.read_blocklists(spark, data_dir), output
    ).awaitTermination()
    folder = OutputFolder(spark, output)
    screened = union_all(
        folder.table(SCREENED_TABLES[o]) for o in (KEPT, XML_LIST, NAME_LIST)
    )
    clean_columns = ("clean_supplier", "clean_date", "clean_amount")
    return screened.select(
        "source_file", "transaction_number", *clean_columns, "outcome"
    )


def stream_warehouse_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming lines into a copy of the existing warehouse and return all its facts.

    One row per existing or new fact. A new dimension member takes its spelling from the first
    batch it appears in, so names are normalized for comparison. Assigned keys never change.
    """
    output = inputs.resolve_output_folder(spark, output)
    lines = stream_table(spark, data_dir, "payment_extracts")
    blocklists = inputs.read_blocklists(spark, data_dir)
    star = inputs.warehouse(spark, data_dir)
    ingest.merge_lines(lines, blocklists, output, star).awaitTermination()
    facts = denormalize_facts(StarSchema(OutputFolder(spark, output).table)).drop(
        "date_key"
    )
    return with_comparable_names(facts)


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain spend totals per month and expense area, with no cutoff for late data.

    One row per payment month and area; a missing month or area is grouped under null. The
    dashboard can read the ``area_totals`` table at any time.
    """
    output = inputs.resolve_output_folder(spark, output)
    lines = stream_table(spark, data_dir, "payment_extracts")
    totals.track_monthly_spend(
        lines, inputs.read_blocklists(spark, data_dir), output
    ).awaitTermination()
    return OutputFolder(spark, output).table(totals.AREA_TOTALS)


def stream_top_suppliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each month's top three suppliers by spend as payments and credits arrive.

    One row per month and supplier with a current rank <= 3. A supplier's row is removed if credits
    or other suppliers' payments push it out of the top three.
    """
    output = inputs.resolve_output_folder(spark, output)
    lines = stream_table(spark, data_dir, "payment_extracts")
    totals.track_top_suppliers(
        lines, inputs.read_blocklists(spark, data_dir), output
    ).awaitTermination()
    return OutputFolder(spark, output).table(totals.SUPPLIER_RANKING)


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming payment lines, including those republished in later extracts.

    One row per distinct non-blank line, without its source file. Duplicates are dropped regardless
    of how late they arrive.
    """
    output = inputs.resolve_output_folder(spark, output)
    lines = stream_table(spark, data_dir, "payment_extracts")
    ingest.deduplicate_lines(lines, output).awaitTermination()
    return OutputFolder(spark, output).table(ingest.DISTINCT_LINES)
