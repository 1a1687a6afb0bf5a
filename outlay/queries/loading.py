"""Queries that load extracts into staging and the warehouse."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.operators.staging import union_all
from outlay.operators.star import (
    DATE,
    EXPENSE_AREA,
    EXPENSE_TYPE,
    FACT_COLUMNS,
    FACTS,
    SUPPLIER,
    Dimension,
    StarSchema,
    denormalize_facts,
    denormalize_facts_with_source,
    with_comparable_names,
)
from outlay.plans.blocklists import Blocklists, load_blocklists
from outlay.plans.corrections import (
    deduplicate_dimensions,
    purge_warehouse,
    reinstate_suppliers,
    restate_extracts,
)
from outlay.plans.staging import load_staging, purge_staging, write_clean_staging
from outlay.plans.warehouse import (
    build_dimensions,
    copy_dimensions,
    copy_warehouse,
    extend_dimensions,
    load_warehouse,
    merge_extracts,
)
from outlay.queries import inputs
from outlay.sources.output import new_load
from outlay.sources.tables import read_extracts, read_table
from outlay.sources.typed_lists import blocklist_from_names


def staging_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the staging table from both extract layouts, preserving the raw values.

    Returns one row per source line, as strings. Columns are matched by name and missing ones are
    null, so downstream steps share one schema and can always refer to the source values.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return load_staging(load, read_extracts(spark, data_dir))


def staging_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop blank lines, parse dates and amounts, and mask withheld names, keeping raw columns.

    Returns one row per non-blank line, with six ``clean_`` columns appended. Unparseable dates and
    amounts are null in those columns, and their rows are retained.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return write_clean_staging(
            load, inputs.read_staged_for_loading(spark, data_dir)
        )


def xml_blocklist_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and parse the XML blocklists into a table of blocked names.

    Returns one row per entry, numbered within its blocklist. A malformed blocklist is skipped
    entirely and reported in ``malformed_lists``, so the others still load.
    """
    blocklists = Blocklists(xml_documents=read_table(spark, data_dir, "blocklist_xml"))
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return load_blocklists(load, blocklists).xml


def xml_blocklist_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter out suppliers on the XML blocklists, ignoring case and surrounding spaces.

    Returns one row per remaining cleaned line. Removed lines are written to ``barred_by_xml_list``
    and their count is logged.
    """
    blocklists = Blocklists(xml_documents=read_table(spark, data_dir, "blocklist_xml"))
    return _run_staging_purge(spark, data_dir, output, blocklists)


def name_blocklist_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Filter out suppliers on the name blocklist, ignoring case and spacing.

    If given, ``names`` overrides the stored blocklist. Returns one row per remaining cleaned line.
    Removed lines are written to ``barred_by_name_list`` and their count is logged.
    """
    if names is None:
        blocklists = Blocklists(
            typed_names=read_table(spark, data_dir, "blocklist_names")
        )
    else:
        blocklists = Blocklists(typed_names=blocklist_from_names(spark, names))
    return _run_staging_purge(spark, data_dir, output, blocklists)


def date_dimension_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension from the payment dates of the screened lines.

    Returns one row per distinct payment date, keyed as yyyyMMdd, with the calendar columns that
    reports group by. Dates without payments are omitted.
    """
    return _build_dimensions(spark, data_dir, output, [DATE])[DATE]


def supplier_dimension_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the supplier dimension from the screened lines, with surrogate keys starting at 1.

    Returns one row per distinct name, ignoring case and trailing spaces. Keys are assigned in name
    order, so they are deterministic across reruns.
    """
    return _build_dimensions(spark, data_dir, output, [SUPPLIER])[SUPPLIER]


def expense_dimensions_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the expense type and expense area dimensions, each with surrogate keys starting at 1.

    Returns one row per member of either dimension. Deduplication and key assignment follow the
    same rules as the supplier dimension.
    """
    dimension_dfs = _build_dimensions(
        spark, data_dir, output, [EXPENSE_TYPE, EXPENSE_AREA]
    )
    return union_all(
        df.select(F.lit(dimension.value), "*").toDF(
            "dimension", "member_key", "member_name"
        )
        for dimension, df in dimension_dfs.items()
    )


def supplier_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the extracts' new suppliers into a copy of the stored dimension, preserving its keys.

    Returns one row per member, with a null ``stored_key`` for new members. New keys start above
    the highest existing key, so foreign keys in previously loaded facts remain valid.
    """
    existing_df = read_table(spark, data_dir, SUPPLIER.table)
    cleaned_df = inputs.read_cleaned(spark, data_dir)
    blocklists = inputs.read_blocklists(spark, data_dir)
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        copy_dimensions(load, {SUPPLIER: existing_df})
        merged_df = extend_dimensions(load, cleaned_df, blocklists, [SUPPLIER])[
            SUPPLIER
        ]
    existing_keys_df = existing_df.selectExpr(
        "supplier_key", "supplier_key AS stored_key"
    )
    return merged_df.join(existing_keys_df, "supplier_key", "left").select(
        "supplier_key", "stored_key", "supplier_name"
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the extracts into a new star schema and return the denormalized facts.

    Returns one row per line that is neither blank nor blocked; missing dates and names are null.
    Excluded lines and lines with unparseable values are also written to the output folder.
    """
    staged_df = inputs.read_staged_for_loading(spark, data_dir)
    blocklists = inputs.read_blocklists(spark, data_dir)
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return denormalize_facts(load_warehouse(load, staged_df, blocklists))


def warehouse_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load the extracts into a copy of the stored warehouse.

    Returns one row per existing or new fact, with its date and names. Dimensions are append-only.
    Source files are tracked in ``loaded_files``, so reloading a file is a no-op.
    """
    staged_df = inputs.read_staged_for_loading(spark, data_dir)
    blocklists = inputs.read_blocklists(spark, data_dir)
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        copy_warehouse(load, inputs.warehouse(spark, data_dir))
        return denormalize_facts(merge_extracts(load, staged_df, blocklists)).drop(
            "date_key"
        )


def warehouse_blocklist_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete blocked suppliers and their past payments from a copy of the stored warehouse.

    Returns one row per remaining fact. Use this when a supplier is blocked after its payments were
    loaded. Deleted rows are archived in ``barred_suppliers`` and ``barred_facts``.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        purge_warehouse(
            load,
            inputs.read_blocklists(spark, data_dir),
            inputs.warehouse(spark, data_dir),
        )
        return load.table(FACTS).select(*FACT_COLUMNS)


def warehouse_member_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate dimension members in a copy of the stored warehouse.

    Returns one row per fact, with foreign keys remapped to the lowest key for each name, so tools
    that group by key agree with the reports. Null and orphaned keys are unchanged.
    """
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        deduplicate_dimensions(load, inputs.warehouse(spark, data_dir))
        return load.table(FACTS).select(*FACT_COLUMNS)


def warehouse_restate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a warehouse, then replace all facts of each source file that has a corrected extract.

    Returns one row per resulting fact, with its source file and normalized names. Facts from other
    files and all keys are unchanged. Replacements are recorded in ``restated_files``.
    """
    output = inputs.resolve_output_folder(spark, output)
    blocklists = inputs.read_blocklists(spark, data_dir)
    with new_load(spark, output) as initial_load:
        load_warehouse(
            initial_load, inputs.read_staged_for_loading(spark, data_dir), blocklists
        )
    with new_load(spark, output) as load:
        star = restate_extracts(load, inputs.corrections(spark, data_dir), blocklists)
    return with_comparable_names(denormalize_facts_with_source(star))


def supplier_reinstatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a warehouse, then reinstate the payments excluded only by the XML blocklists.

    Returns one row per resulting fact, with its source file, normalized names and a ``reinstated``
    flag. Payments are restored from the lines quarantined by the initial load, without rereading
    the extracts.
    """
    output = inputs.resolve_output_folder(spark, output)
    blocklists = inputs.read_blocklists(spark, data_dir)
    with new_load(spark, output) as initial_load:
        load_warehouse(
            initial_load, inputs.read_staged_for_loading(spark, data_dir), blocklists
        )
    with new_load(spark, output) as load:
        reinstated_df = reinstate_suppliers(
            load, Blocklists(typed_names=blocklists.typed_names)
        )
    star = StarSchema(load.table)
    denormalized_df = union_all(
        denormalize_facts_with_source(star.with_facts(facts_df)).withColumn(
            "reinstated", F.lit(facts_df is reinstated_df)
        )
        for facts_df in (initial_load.table(FACTS), reinstated_df)
    )
    return with_comparable_names(denormalized_df)


def _run_staging_purge(
    spark: SparkSession, data_dir: str, output: str | None, lists: Blocklists
) -> DataFrame:
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        screened_df = purge_staging(
            load, inputs.read_staged_for_loading(spark, data_dir), lists
        )
    raw_cols = ("source_file", "transaction_number", "supplier")
    return screened_df.select(*raw_cols, "clean_date", "clean_amount")


def _build_dimensions(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    dimensions: Sequence[Dimension],
) -> dict[Dimension, DataFrame]:
    cleaned_df = inputs.read_cleaned(spark, data_dir)
    blocklists = inputs.read_blocklists(spark, data_dir)
    with new_load(spark, inputs.resolve_output_folder(spark, output)) as load:
        return build_dimensions(load, cleaned_df, blocklists, dimensions)
