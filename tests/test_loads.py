"""Tests for write job guarantees: idempotency, failure recovery, merges and load metadata."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outlay import NameMask, OutputFolder, new_load
from outlay.errors import OutputFolderError
from outlay.operators.star import DIMENSIONS, FACTS, denormalize_facts
from outlay.plans.corrections import purge_warehouse
from outlay.plans.deliveries import (
    CURRENT_STAGING,
    IMPORTED_ROWS,
    QUARANTINE,
    import_deliveries,
    upsert_deliveries,
)
from outlay.plans.maintenance import compact
from outlay.plans.staging import CONVERSION_FAILURES, SCREENED_TABLES, load_staging
from outlay.plans.warehouse import (
    BLOCKED_FACTS,
    BLOCKED_SUPPLIERS,
    LOADED_FILES,
    copy_warehouse,
    load_warehouse,
    merge_extracts,
)
from outlay.queries import auditing, inputs, loading, publishing
from outlay.queries.catalog import discover_queries
from outlay.sources.tables import read_extracts, read_table
from tests import awkward
from tests.compare import assert_same_as_sql, sort_rows, get_reference_sql
from tests.faults import Stopped, stop_after_writing, with_task_failures

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "stop_after"),
    [
        ("staging_load", "staging"),
        ("supplier_dimension_build", "dim_supplier"),
        ("supplier_dimension_upsert", "dim_supplier"),
        ("warehouse_load", "dim_expense_area"),
        ("warehouse_merge", "loaded_files"),
        ("warehouse_blocklist_purge", "fact_invoice"),
        ("warehouse_member_merge", "fact_invoice"),
        ("redelivery_upsert", "deliveries"),
        ("invoice_detail_export", "invoice_detail"),
        ("full_load_and_reports", "top_suppliers_monthly"),
        ("files_to_dashboard", "fact_invoice"),
    ],
)
def test_job_is_idempotent_across_restart_and_rerun(
    spark, awkward_dir, output, name, stop_after
):
    with stop_after_writing(stop_after), pytest.raises(Stopped):
        QUERIES[name](spark, awkward_dir, output)
    assert OutputFolder(spark, output).row_counts() == {}

    row_counts = []
    for _ in range(2):
        result = QUERIES[name](spark, awkward_dir, output)
        assert_same_as_sql(result, get_reference_sql(name), awkward_dir)
        row_counts.append(OutputFolder(spark, output).row_counts())
    assert row_counts[0] == row_counts[1]


def test_load_row_counts_reconcile_with_input(spark, awkward_dir, output):
    facts = loading.warehouse_load(spark, awkward_dir, output)
    folder = OutputFolder(spark, output)
    outcomes = Counter()
    for row in auditing.load_reconciliation(spark, awkward_dir).collect():
        outcomes[row.outcome] += row.row_count
    assert all(
        outcomes[o] == folder.row_count(table) > 0
        for o, table in SCREENED_TABLES.items()
    )
    assert folder.row_count(FACTS) == outcomes["kept"]
    assert (
        folder.table(LOADED_FILES).agg(F.sum("row_count")).first()[0]
        == outcomes.total()
    )
    conversion_failures = facts.filter("full_date IS NULL OR amount IS NULL")
    assert folder.row_count(CONVERSION_FAILURES) == conversion_failures.count()
    assert all(
        folder.table(name).count() == count
        for name, count in folder.row_counts().items()
    )


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, awkward_dir, output
):
    staged = with_task_failures(inputs.read_staged(spark, awkward_dir))
    with new_load(spark, output) as load:
        star = load_warehouse(load, staged, inputs.read_blocklists(spark, awkward_dir))
    assert_same_as_sql(
        denormalize_facts(star), get_reference_sql("warehouse_load"), awkward_dir
    )
    assert all(
        load.table(name).count() == count for name, count in load.row_counts().items()
    )


def test_load_scans_input_once(spark, awkward_dir, output):
    staged = inputs.read_staged(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with new_load(spark, output) as load:
        instrumented = staged.mapInArrow(count_rows, staged.schema)
        load_warehouse(load, instrumented, inputs.read_blocklists(spark, awkward_dir))
    assert rows_read.value == staged.count()


def test_queries_can_read_load_output(spark, awkward_dir, output):
    facts = loading.warehouse_load(spark, awkward_dir, output)
    assert_same_as_sql(
        inputs.read_staged(spark, output),
        get_reference_sql("staging_load"),
        awkward_dir,
    )
    assert (
        QUERIES["spend_overview"](spark, output).first().payment_count == facts.count()
    )


def test_rejects_jobs_that_would_break_referential_integrity(
    spark, awkward_dir, output
):
    loading.warehouse_blocklist_purge(spark, awkward_dir, output)
    with pytest.raises(OutputFolderError, match="would not fit the facts"):
        loading.supplier_dimension_build(spark, awkward_dir, output)
    staged = inputs.read_staged(spark, awkward_dir)
    blocklists = inputs.read_blocklists(spark, awkward_dir)
    with pytest.raises(OutputFolderError, match="facts without"), new_load(
        spark, output
    ) as load:
        merge_extracts(load, staged, blocklists)


@pytest.mark.parametrize(
    ("first", "refused", "accepted"),
    [
        (
            "supplier_dimension_build",
            ["supplier_dimension_upsert", "warehouse_merge", "stream_warehouse_merge"],
            "staging_clean",
        ),
        (
            "supplier_dimension_upsert",
            ["warehouse_merge", "stream_warehouse_merge", "monthly_close"],
            "supplier_dimension_build",
        ),
        (
            "warehouse_merge",
            ["stream_warehouse_merge", "staging_clean", "name_blocklist_purge"],
            "supplier_dimension_upsert",
        ),
        (
            "stream_warehouse_merge",
            [
                "warehouse_merge",
                "supplier_dimension_upsert",
                "supplier_dimension_build",
            ],
            "warehouse_load",
        ),
        (
            "warehouse_load",
            ["warehouse_merge", "staging_clean"],
            "warehouse_member_merge",
        ),
        ("staging_clean", ["warehouse_merge"], "supplier_dimension_upsert"),
        ("csv_import", [], "redelivery_upsert"),
    ],
)
def test_jobs_sharing_an_output_folder_return_correct_rows_or_publish_nothing(
    spark, awkward_dir, output, first, refused, accepted
):
    QUERIES[first](spark, awkward_dir, output)
    version = OutputFolder(spark, output).version
    for name in refused:
        with pytest.raises(OutputFolderError):
            QUERIES[name](spark, awkward_dir, output)
    assert OutputFolder(spark, output).version == version
    # New surrogate keys vary depending on whether keys used by existing facts had to be skipped.
    result = QUERIES[accepted](spark, awkward_dir, output)
    result = result.drop("supplier_key") if "stored_key" in result.columns else result
    expected_sql = (
        f"SELECT {', '.join(result.columns)} FROM ({get_reference_sql(accepted)})"
    )
    assert_same_as_sql(result, expected_sql, awkward_dir)


def test_member_merge_deduplicates_dimensions_without_changing_reports(
    spark, awkward_dir, output
):
    loading.warehouse_member_merge(spark, awkward_dir, output)
    before, after = (
        auditing.warehouse_key_check(spark, path) for path in (awkward_dir, output)
    )
    assert before.filter("repeated_values > 0").count() == 3
    assert after.filter("repeated_values > 0").isEmpty()
    orphan_columns = ("dimension", "null_key_facts", "orphan_facts")
    assert sort_rows(after.select(*orphan_columns)) == sort_rows(
        before.select(*orphan_columns)
    )
    for report in ("top_suppliers_by_area", "expense_type_breakdown"):
        assert_same_as_sql(
            QUERIES[report](spark, output), get_reference_sql(report), awkward_dir
        )


def test_staging_supports_appending_each_extract_layout_separately(
    spark, awkward_dir, output
):
    for extract in reversed(read_extracts(spark, awkward_dir)):
        with new_load(spark, output) as load:
            staging = load_staging(load, [extract], append=True)
    assert_same_as_sql(staging, get_reference_sql("staging_load"), awkward_dir)


def test_purge_accepts_literal_names(spark, awkward_dir):
    result = loading.name_blocklist_purge(spark, awkward_dir, names=["big  supplier"])
    expected = inputs.read_cleaned(spark, awkward_dir).filter(
        "supplier IS DISTINCT FROM 'BIG SUPPLIER'"
    )
    assert sort_rows(result) == sort_rows(expected.select(result.columns))


def test_name_mask_marker_and_token_are_configurable(spark, awkward_dir):
    mask = NameMask(marker="big supplier", token="HIDDEN")
    rows = publishing.full_load_and_reports(spark, awkward_dir, mask=mask).collect()
    assert {row.name for row in rows} & {"HIDDEN", "BIG SUPPLIER"} == {"HIDDEN"}


def test_overlapping_merges_load_each_file_once_and_preserve_dimension_members(
    spark, awkward_dir, output
):
    original_files = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    staged = inputs.read_staged(spark, awkward_dir)
    blocklists = inputs.read_blocklists(spark, awkward_dir)
    star = inputs.warehouse(spark, awkward_dir)
    for files in (awkward.FILES[:2], awkward.FILES[1:4], awkward.FILES):
        previous_star = star
        with new_load(spark, output) as load:
            copy_warehouse(load, inputs.warehouse(spark, awkward_dir))
            star = merge_extracts(
                load, staged.filter(F.col("source_file").isin(files)), blocklists
            )
        assert all(previous_star[d].exceptAll(star[d]).isEmpty() for d in DIMENSIONS)

    def collect_lowercased(facts):
        name_columns = (F.lower(dimension.value) for dimension in DIMENSIONS)
        return sort_rows(facts.select(*name_columns, "amount"))

    single_merge_facts = loading.warehouse_merge(spark, awkward_dir)
    assert collect_lowercased(denormalize_facts(star)) == collect_lowercased(
        single_merge_facts
    )
    assert original_files == {
        path: path.read_bytes() for path in Path(awkward_dir).iterdir()
    }


def test_warehouse_purge_archives_deleted_rows_and_is_idempotent(
    spark, awkward_dir, output
):
    remaining = loading.warehouse_blocklist_purge(spark, awkward_dir, output)
    folder = OutputFolder(spark, output)
    purge_counts = {
        name: folder.table(name).count() for name in (BLOCKED_SUPPLIERS, BLOCKED_FACTS)
    }
    assert folder.notes["purge"] == purge_counts and all(purge_counts.values())
    all_facts = remaining.unionByName(folder.table(BLOCKED_FACTS).drop("source_file"))
    assert sort_rows(all_facts) == sort_rows(read_table(spark, awkward_dir, FACTS))
    with new_load(spark, output) as load:
        purge_warehouse(load, inputs.read_blocklists(spark, awkward_dir))
    assert not any(load.notes["purge"].values())
    assert load.row_counts() == folder.row_counts()


def test_upsert_handles_out_of_order_and_duplicate_deliveries(
    spark, awkward_dir, output, tmp_path
):
    files = read_table(spark, awkward_dir, "extract_files")
    shuffled_ids = random.Random(8).sample(range(1, 61), 60)
    for batch in (
        shuffled_ids[:25],
        shuffled_ids[15:45],
        shuffled_ids[45:],
        shuffled_ids[:10],
    ):
        with new_load(spark, output) as load:
            upsert_deliveries(load, files.filter(F.col("delivery_id").isin(batch)))
    published = spark.read.parquet(
        *OutputFolder(spark, output).folders(CURRENT_STAGING)
    )
    assert_same_as_sql(published, get_reference_sql("redelivery_upsert"), awkward_dir)

    with new_load(spark, str(tmp_path / "at-once")) as full_load:
        import_deliveries(full_load, files)
    assert (
        sort_rows(load.table(QUARANTINE))
        == sort_rows(full_load.table(QUARANTINE))
        != []
    )

    with new_load(spark, output) as load:
        compact(load)
    assert_same_as_sql(
        load.table(CURRENT_STAGING), get_reference_sql("redelivery_upsert"), awkward_dir
    )
    assert_same_as_sql(
        load.table(IMPORTED_ROWS), get_reference_sql("csv_import"), awkward_dir
    )


def test_redelivery_rewrites_only_affected_folders(spark, awkward_dir, output):
    files = read_table(spark, awkward_dir, "extract_files")
    is_first_file = F.col("file_name") == awkward.DELIVERED_FILES[0]
    is_early = F.col("delivery_id") < 30
    folders = []
    for batch_filter in (is_first_file, ~is_first_file & is_early, ~is_first_file):
        with new_load(spark, output) as load:
            upsert_deliveries(load, files.filter(batch_filter))
        folders.append(set(load.folders(CURRENT_STAGING)))
    assert folders[1] & folders[2] == folders[0]


def test_detail_export_is_partitioned_by_month(spark, awkward_dir, output):
    rows = publishing.invoice_detail_export(spark, awkward_dir, output).collect()
    (folder,) = OutputFolder(spark, output).folders("invoice_detail")
    partitions = {path.parent.name for path in Path(folder).glob("*/*.csv")}
    assert partitions == {f"year_month={row.year_month}" for row in rows}
