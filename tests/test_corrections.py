"""Tests that a corrected warehouse matches a full load of the correct input."""

import pytest
from pyspark.sql import functions as F

from outlay import Blocklists, OutputFolder, StarSchema, new_load
from outlay.audits.warehouse import check_keys
from outlay.operators import screening
from outlay.operators.staging import align_schema
from outlay.operators.star import DIMENSIONS, FACTS, join_dimensions
from outlay.plans.closing import close_month
from outlay.plans.corrections import (
    deduplicate_dimensions,
    purge_warehouse,
    reinstate_suppliers,
    restate_extracts,
    delete_file_records,
)
from outlay.plans.staging import CONVERSION_FAILURES, SCREENED_TABLES, append_screened
from outlay.plans.warehouse import (
    BLOCKED_FACTS,
    BLOCKED_SUPPLIERS,
    LOADED_FILES,
    RESTATED_FILES,
    copy_warehouse,
    load_warehouse,
    merge_extracts,
)
from outlay.queries import inputs, loading, publishing
from outlay.session import session_settings
from outlay.sources.typed_lists import blocklist_from_names
from tests.awkward import FILES, TEXT_BLOCKLIST
from tests.compare import assert_same_as_sql, sort_rows, get_reference_sql
from tests.faults import Stopped, stop_after_writing
from tests.traffic import counted_traffic

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def staged(spark, awkward_dir):
    return inputs.read_staged(spark, awkward_dir)


@pytest.fixture
def lists(spark, awkward_dir):
    return inputs.read_blocklists(spark, awkward_dir)


def read_comparable_tables(folder: OutputFolder) -> dict[str, list[tuple]]:
    """Return sorted rows per table, ignoring surrogate keys and casing that depend on load order."""
    star = StarSchema(folder.table)
    dimension_values = (F.lower(dimension.value) for dimension in DIMENSIONS)
    facts_df = join_dimensions(star.traced_facts, star, DIMENSIONS, "left")
    table_names = (*SCREENED_TABLES.values(), CONVERSION_FAILURES, LOADED_FILES)
    rows_by_table = {name: sort_rows(folder.table(name)) for name in table_names}
    rows_by_table[FACTS] = sort_rows(
        facts_df.select(*dimension_values, "amount", "source_file")
    )
    assert all(
        len(rows_by_table[name]) == folder.row_count(name) for name in rows_by_table
    )
    return rows_by_table


def run_full_load(staged_df, blocklists, path) -> OutputFolder:
    with new_load(staged_df.sparkSession, str(path)) as load:
        load_warehouse(load, staged_df, blocklists)
    return load


def test_restates_and_deletes_files_without_rewriting_other_loads(
    spark, staged, lists, output, tmp_path
):
    source_file = F.col("source_file")
    initial_load = run_full_load(
        staged.filter(source_file.isin(FILES[:2])), lists, output
    )
    with new_load(spark, output) as load:
        merge_extracts(load, staged, lists)
    is_restated = source_file == FILES[2]
    is_deleted = source_file == FILES[5]
    corrected_df = staged.filter(is_restated & (F.col("entity") == "Board")).replace(
        "£100.00", "£10.00"
    )
    with new_load(spark, output) as load:
        delete_file_records(load, staged.filter(is_deleted))
        restate_extracts(load, corrected_df, lists)

    reload_df = staged.filter(~is_restated & ~is_deleted).unionByName(corrected_df)
    assert read_comparable_tables(load) == read_comparable_tables(
        run_full_load(reload_df, lists, tmp_path / "afresh")
    )
    assert all(
        set(initial_load.folders(name)) < set(load.folders(name))
        for name in (FACTS, LOADED_FILES)
    )


def test_reinstatement_restores_blocked_rows_and_purged_facts_idempotently(
    spark, staged, lists, output, tmp_path
):
    run_full_load(staged, lists, output)
    with new_load(spark, output) as load:
        purge_warehouse(
            load, Blocklists(typed_names=blocklist_from_names(spark, ["Big Supplier"]))
        )
    assert load.row_count(BLOCKED_FACTS) > 0

    reduced_blocklists = Blocklists(
        typed_names=blocklist_from_names(spark, TEXT_BLOCKLIST[3:5])
    )
    expected = read_comparable_tables(
        run_full_load(staged, reduced_blocklists, tmp_path / "afresh")
    )
    for _ in range(2):
        with new_load(spark, output) as load:
            reinstate_suppliers(load, reduced_blocklists)
        assert read_comparable_tables(load) == expected


def test_reinstated_fact_keys_resolve_after_dimension_deduplication(
    spark, awkward_dir, lists, output
):
    source_star = inputs.warehouse(spark, awkward_dir)
    with new_load(spark, output) as load:
        copy_warehouse(load, source_star)
        purge_warehouse(load, lists)
        deduplicate_dimensions(load)
        reinstate_suppliers(load, Blocklists())
        orphan_counts_df = check_keys(StarSchema(load.table)).select(
            "dimension", "orphan_facts"
        )
        deduplicate_dimensions(load)
    assert sort_rows(orphan_counts_df) == sort_rows(
        check_keys(source_star).select(*orphan_counts_df.columns)
    )
    facts_df = StarSchema(load.table).facts
    assert_same_as_sql(
        facts_df, get_reference_sql("warehouse_member_merge"), awkward_dir
    )


def test_close_is_atomic_and_idempotent_and_reconciles_fact_counts(
    spark, awkward_dir, output
):
    with stop_after_writing(RESTATED_FILES), pytest.raises(Stopped):
        publishing.monthly_close(spark, awkward_dir, output)
    assert OutputFolder(spark, output).row_counts() == {}

    source_star = inputs.warehouse(spark, awkward_dir)
    expected_count = source_star.facts.count()
    for _ in range(2):
        reports_df = publishing.monthly_close(spark, awkward_dir, output)
        assert_same_as_sql(reports_df, get_reference_sql("monthly_close"), awkward_dir)
        folder = OutputFolder(spark, output)
        expected_count += sum(
            step["added"] - step["removed"] for step in folder.notes["close"].values()
        )
        assert folder.table(FACTS).count() == expected_count
    assert all(
        step["added"] == step["removed"] for step in folder.notes["close"].values()
    )
    unpurged_df = source_star.facts.join(
        folder.table(BLOCKED_SUPPLIERS), "supplier_key", "left_anti"
    )
    before_df, after_df = (
        check_keys(star).filter("dimension != 'dim_date'")
        for star in (source_star.with_facts(unpurged_df), StarSchema(folder.table))
    )
    orphan_columns = ("dimension", "orphan_facts")
    assert sort_rows(after_df.select(*orphan_columns)) == sort_rows(
        before_df.select(*orphan_columns)
    )
    corrected_files_df = (
        inputs.corrections(spark, awkward_dir).select("source_file").distinct()
    )
    assert sort_rows(
        folder.table(RESTATED_FILES).filter("version = 2").drop("version")
    ) == sort_rows(corrected_files_df)


@pytest.fixture
def many_lines(spark):
    """Return 20,000 synthetic rows distributed evenly across 20 files and 100 suppliers."""
    df = spark.range(20_000, numPartitions=2).select(
        F.format_string("firm %d", F.col("id") % 100).alias("supplier"),
        F.format_string("file-%d.csv", F.expr("id div 1000")).alias("source_file"),
        F.lit("03-07-2015").alias("date_of_payment"),
        F.lit("10.00").alias("amount"),
    )
    return align_schema(df)


def test_close_writes_existing_facts_once(spark, awkward_dir, staged, lists, output):
    source_star = inputs.warehouse(spark, awkward_dir)
    folder = close_month(source_star, staged.limit(0), staged.limit(0), lists, output)
    purged_count = folder.row_count(BLOCKED_FACTS)
    assert purged_count and folder.row_count("retired_supplier_keys")
    assert folder.notes["close"]["purge"] == {"added": 0, "removed": purged_count}
    assert folder.notes["close"]["member_merge"] == {"added": 0, "removed": 0}
    all_written_df = spark.read.parquet(f"{output}/{FACTS}")
    assert (
        all_written_df.count()
        == folder.row_count(FACTS)
        == source_star.facts.count() - purged_count
    )


def test_close_does_not_rewrite_uncorrected_files(spark, empty_dir, many_lines, output):
    corrected_df = many_lines.filter(
        "source_file = 'file-3.csv' AND supplier != 'firm 0'"
    )
    source_star = inputs.warehouse(spark, empty_dir)
    folder = close_month(source_star, many_lines, corrected_df, Blocklists(), output)
    assert folder.notes["close"]["new_extracts"] == {"added": 20_000, "removed": 0}
    assert folder.notes["close"]["corrections"] == {"added": 990, "removed": 1000}
    for name in (FACTS, SCREENED_TABLES[screening.KEPT]):
        assert folder.table(name).count() == 19_990
        assert (
            spark.read.parquet(f"{output}/{name}", recursiveFileLookup=True).count()
            == 20_990
        )


def test_screening_without_broadcast_shuffles_few_unblocked_rows(
    spark, many_lines, output
):
    blocked_names = screening.BlockedNames(
        typed=blocklist_from_names(spark, ["FIRM 7", "Firm8"])
    )
    with session_settings(spark, NO_BROADCAST), counted_traffic(spark) as metrics:
        with new_load(spark, output) as load:
            append_screened(load, many_lines, blocked_names)
    assert load.row_counts() == dict(zip(SCREENED_TABLES.values(), (19_600, 0, 400, 0)))
    assert (
        metrics["rows_shuffled"] < 2000 and 20_000 <= metrics["rows_written"] < 22_000
    )


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_bloom_filter_preserves_results_regardless_of_saturation(
    spark, staged, lists, tmp_path, monkeypatch, filter_words
):
    unmatched_names_df = blocklist_from_names(
        spark, [f"never paid {i}" for i in range(200)]
    )
    lists = Blocklists(
        lists.xml_documents, lists.typed_names.unionByName(unmatched_names_df)
    )
    expected = read_comparable_tables(
        run_full_load(staged, lists, tmp_path / "unsifted")
    )
    monkeypatch.setattr(screening, "_FILTER_WORDS", filter_words)
    with session_settings(spark, NO_BROADCAST):
        prefiltered_load = run_full_load(staged, lists, tmp_path / "sifted")
    assert read_comparable_tables(prefiltered_load) == expected


def test_reinstatement_reports_restored_supplier_and_fact_counts(
    spark, awkward_dir, output
):
    restored_df = loading.supplier_reinstatement(spark, awkward_dir, output).filter(
        "reinstated"
    )
    suppliers = [row.supplier_name for row in restored_df.collect()]
    reported_counts = OutputFolder(spark, output).notes["reinstatement"]
    assert reported_counts == {
        "suppliers": len(set(suppliers)),
        "facts": len(suppliers),
    }
    assert suppliers
