"""End-to-end jobs and exports. Each returns its output, read back from the written files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.operators.cleaning import NameMask
from outlay.operators.staging import align_schema, union_all
from outlay.plans.closing import close_month
from outlay.plans.publishing import (
    REPORTS,
    export_report,
    load_and_report,
    refresh_dashboard,
)
from outlay.queries import inputs
from outlay.reports import dashboard, suppliers
from outlay.sources.formats import CSV, JSON
from outlay.sources.output import OutputFolder, new_load

_REPORT_ROW = """
    report string, year int, month_name string, name string, spend decimal(38,2),
    rank_position bigint, previous_rank bigint, cumulative_spend decimal(38,2)
"""
# Maps report-specific column names to the common report schema.
_COMMON_NAMES = {
    "supplier_name": "name",
    "expense_area": "name",
    "ExpenseType": "name",
    "total_spend": "spend",
    "monthly_spend": "spend",
    "TwoMonthSpend": "spend",
    "supplier_rank": "rank_position",
}


def full_load_and_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mask: NameMask = NameMask(),
) -> DataFrame:
    """Build a warehouse from the extracts and export the five standard reports.

    Returns all report rows in a common schema, with nulls for columns a report lacks. The
    warehouse and exports are published together, so they are always consistent.
    """
    folder = load_and_report(
        inputs.read_staged_for_loading(spark, data_dir),
        inputs.read_blocklists(spark, data_dir),
        inputs.resolve_output_folder(spark, output),
        mask,
    )
    return _union_reports(folder)


def monthly_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge, deduplicate, incrementally load and restate a copy of the stored warehouse.

    Returns the rows of all five reports, as in ``full_load_and_reports`` but with lowercase names.
    The job is idempotent, and reruns never revert corrections.
    """
    folder = close_month(
        inputs.warehouse(spark, data_dir),
        inputs.read_staged_for_loading(spark, data_dir),
        inputs.corrections(spark, data_dir),
        inputs.read_blocklists(spark, data_dir),
        inputs.resolve_output_folder(spark, output),
    )
    return _union_reports(folder).withColumn("name", F.lower("name"))


def _union_reports(folder: OutputFolder) -> DataFrame:
    def read_aligned_report(report_name: str) -> DataFrame:
        report_df = folder.table(report_name)
        if report_name == "expense_types_above_average":
            report_df = report_df.select(F.inline("ExpenseTypesAboveAverage"))
        renamed_df = report_df.withColumnsRenamed(_COMMON_NAMES).withColumn(
            "report", F.lit(report_name)
        )
        return align_schema(renamed_df, StructType.fromDDL(_REPORT_ROW))

    return union_all(map(read_aligned_report, REPORTS))


def files_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a warehouse from the delivered files, publish the dashboard and return its metrics.

    Returns one row per dataset and label, with its payment count and total spend. Only the current
    version of each file is loaded, and all five datasets come from the same load.
    """
    folder = refresh_dashboard(
        inputs.deliveries(spark, data_dir),
        inputs.read_blocklists(spark, data_dir),
        inputs.resolve_output_folder(spark, output),
    )
    dataset_specs = [
        ("overview", "spend_overview", F.lit("total")),
        ("month", "monthly_spend_trend", F.format_string("%04d-%02d", "year", "month")),
        ("top_supplier", "top_suppliers", F.col("supplier_name")),
        ("expense_type", "expense_type_breakdown", F.col("expense_type")),
        ("expense_area", "expense_area_breakdown", F.col("expense_area")),
    ]
    return union_all(
        folder.table(table).select(
            F.lit(dataset).alias("dataset"),
            label.alias("label"),
            "payment_count",
            "total_spend",
        )
        for dataset, table, label in dataset_specs
    )


def expense_types_above_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the expense types with above-average total spend as one JSON document.

    Returns a single row containing the document. The average is computed from per-type totals over
    all dated facts, not from individual payments.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        export_report(
            load, inputs.warehouse(spark, data_dir), "expense_types_above_average"
        )
    return load.lines("expense_types_above_average").toDF("report_json")


def supplier_time_hierarchy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each supplier's monthly and cumulative spend as CSV, ranked within each year.

    Returns one row per supplier and month with facts. Cumulative spend does not reset each year,
    and ranks compare supplier-month rows rather than suppliers. When the files are read in
    filename order, rows are sorted by year, rank and supplier.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return export_report(
            load, inputs.warehouse(spark, data_dir), "supplier_time_hierarchy"
        )


def supplier_statements_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one JSON document per supplier with its monthly spend.

    Returns one row per supplier, containing a standalone statement. Files are written in JSON
    Lines format.
    """
    statements_df = suppliers.supplier_statements(inputs.warehouse(spark, data_dir))
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        load.replace("supplier_statements", statements_df, format=JSON)
    return load.lines("supplier_statements").select(
        F.get_json_object("value", "$.SupplierName").alias("supplier_name"),
        F.col("value").alias("statement_json"),
    )


def invoice_detail_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export denormalized payments as CSV, partitioned by month.

    Returns one row per fact with a known date, supplier, type and area, for tools that cannot join
    a star schema. All strings round-trip unchanged, and empty strings remain distinct from nulls.
    """
    detail_df = dashboard.invoice_detail(inputs.warehouse(spark, data_dir))
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return load.replace(
            "invoice_detail", detail_df, partition_by="year_month", format=CSV
        )


def dashboard_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube of the dashboard's summary metrics by month, expense type and expense area.

    Returns one row per filter combination with facts; null means all values. Distinct supplier
    counts are non-additive, so every combination must be precomputed.
    """
    slices_df = dashboard.dashboard_slices(inputs.warehouse(spark, data_dir))
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return load.replace("dashboard_slices", slices_df)
