"""End-to-end jobs that load the warehouse and publish reports and dashboard datasets."""

from functools import partial

from pyspark.sql import DataFrame

from outlay.operators.cleaning import NameMask
from outlay.operators.staging import align_schema
from outlay.operators.star import StarSchema, aggregate_monthly_subtotals
from outlay.plans.blocklists import Blocklists
from outlay.plans.corrections import restate_extracts
from outlay.plans.deliveries import upsert_deliveries
from outlay.plans.warehouse import check_conversions, load_warehouse, merge_extracts
from outlay.reports import dashboard, expenses, suppliers
from outlay.session import run_concurrently
from outlay.sources.formats import CSV, JSON
from outlay.sources.output import Load, OutputFolder, new_load

# Maps each standard report name to its builder function and export format.
REPORTS = {
    "top_suppliers_overall": (suppliers.top_suppliers_overall, CSV),
    "top_suppliers_monthly": (suppliers.top_suppliers_monthly, CSV),
    "expense_types_above_average": (expenses.expense_types_above_average, JSON),
    "expense_area_rank_movement": (expenses.expense_area_rank_movement, CSV),
    "supplier_time_hierarchy": (suppliers.supplier_time_hierarchy, CSV),
}

# Load modes control how an existing warehouse in the output folder is handled.
LOAD_MODES = {
    "rebuild": load_warehouse,
    "merge": merge_extracts,
    "restate": restate_extracts,
}


def export_report(load: Load, star: StarSchema, name: str) -> DataFrame:
    """Export a standard report in sort order and return it as read back from the output files."""
    build_report, file_format = REPORTS[name]
    return load.replace(name, build_report(star), format=file_format)


def export_reports(load: Load, star: StarSchema) -> None:
    """Export all five standard reports with a single scan of the fact table."""
    subtotals = aggregate_monthly_subtotals(star)
    run_concurrently(
        load.spark, *(partial(export_report, load, subtotals, name) for name in REPORTS)
    )


def publish_dashboard(load: Load, star: StarSchema) -> None:
    """Write the dashboard's five datasets."""
    datasets = dashboard.build_datasets(star).items()
    run_concurrently(
        load.spark, *(partial(load.replace, name, df) for name, df in datasets)
    )


def refresh_published_outputs(
    load: Load, reports: bool = False, datasets: bool = False
) -> None:
    """Refresh any existing reports and dashboard datasets after a warehouse change.

    Set ``reports`` or ``datasets`` to write them even if they are not yet in the output folder.
    """
    star = StarSchema(load.table)
    if reports or any(name in load for name in REPORTS):
        export_reports(load, star)
    if datasets or "spend_overview" in load:
        publish_dashboard(load, star)


def load_and_report(
    staged: DataFrame,
    blocklists: Blocklists,
    output_path: str,
    mask: NameMask = NameMask(),
    mode: str = "rebuild",
    max_failure_rate: float | None = None,
) -> OutputFolder:
    """Build a warehouse from staged lines and export the five reports in a single load.

    ``rebuild`` overwrites the warehouse in ``output_path``, ``merge`` adds only new files, and
    ``restate`` also replaces previously loaded files. Nothing is published if, in any file, the
    fraction of lines with a failed date or amount conversion exceeds ``max_failure_rate``.
    """
    with new_load(staged.sparkSession, output_path) as load:
        LOAD_MODES[mode](load, staged, blocklists, mask)
        if max_failure_rate is not None:
            check_conversions(load, max_failure_rate)
        refresh_published_outputs(load, reports=True)
    return load


def refresh_dashboard(
    files: DataFrame,
    blocklists: Blocklists,
    output_path: str,
    mask: NameMask = NameMask(),
) -> OutputFolder:
    """Import new deliveries, rebuild the warehouse and write the dashboard in a single load."""
    with new_load(files.sparkSession, output_path) as load:
        load_warehouse(
            load, align_schema(upsert_deliveries(load, files)), blocklists, mask
        )
        refresh_published_outputs(load, datasets=True)
    return load
