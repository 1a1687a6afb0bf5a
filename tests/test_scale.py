"""Test the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from outlay import OutputFolder, StarSchema, new_load
from outlay.audits.blocklists import summarize_blocked_spend
from outlay.audits.deliveries import audit_delivered_files
from outlay.operators.dimensions import build_fact, build_new_members
from outlay.operators.ranking import rank_all
from outlay.operators.screening import BlockedNames
from outlay.operators.skew import with_group_aggregates
from outlay.operators.staging import align_schema
from outlay.operators.star import DIMENSIONS, FACTS, denormalize_facts
from outlay.operators.versions import diff_delivery_versions
from outlay.plans.deliveries import import_deliveries
from outlay.queries import inputs, loading
from outlay.queries.catalog import discover_queries
from outlay.reports.dashboard import dashboard_slices
from outlay.session import session_settings
from outlay.sources.scratch import materialize
from outlay.sources.tables import read_table
from outlay.sources.typed_lists import blocklist_from_names
from outlay.streaming.batches import batch_month_filter, publish_batches
from outlay.streaming.ingest import SEEN_LINES, seen_before
from tests.compare import assert_same_as_sql, sort_rows, get_reference_sql

QUERIES = discover_queries()

# Simulate large tables: disable automatic broadcasts and treat a few KB as a large partition.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return execution.executedPlan().toString().split("\n+- == Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_lines(spark):
    """Return skewed payment lines, a third of which share the same supplier and amount."""
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("description"),
        F.format_string("firm %d", skewed_id).alias("clean_supplier"),
        F.format_string("type %d", F.col("id") % 97).alias("clean_expense_type"),
        F.format_string("area %d", F.col("id") % 89).alias("clean_expense_area"),
        F.date_from_unix_date((F.col("id") % 83).cast("int")).alias("clean_date"),
        skewed_id.cast("decimal(18,2)").alias("clean_amount"),
    )


def screen(lines):
    names_df = lines.selectExpr("upper(clean_supplier) AS supplier_name").where(
        "id < 50"
    )
    return BlockedNames(typed=names_df).with_outcome(lines, "clean_supplier")


def look_up_keys(lines):
    return build_fact(
        lines,
        {dimension: build_new_members(lines, dimension) for dimension in DIMENSIONS},
    )


def count_per_supplier(lines):
    return with_group_aggregates(lines, ["clean_supplier"], lines=F.count("*"))


def rank_amounts(lines):
    return rank_all(lines, "clean_amount", [])


@pytest.mark.parametrize(
    "operator", [screen, look_up_keys, count_per_supplier, rank_amounts]
)
def test_skewed_partition_is_split_when_broadcast_is_disabled(
    spark, hot_lines, operator
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        result_df = operator(hot_lines).withColumn("task", F.spark_partition_id())
        assert "skew=true" in executed_plan(result_df)
        rows_per_task = result_df.toPandas()["task"].value_counts()
    assert rows_per_task.sum() == 60_000
    assert rows_per_task.max() < 10_000


def test_blocked_spend_uses_skew_join_despite_downstream_aggregation(spark, hot_lines):
    lines_df = hot_lines.selectExpr(
        "clean_supplier AS supplier", "description AS amount"
    )
    staged_df = align_schema(lines_df)
    blocked_names = BlockedNames(typed=blocklist_from_names(spark, ["Firm 0"]))
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in executed_plan(
            summarize_blocked_spend(staged_df, blocked_names)
        )


def test_skewed_partition_is_split_in_micro_batches(spark, hot_lines, tmp_path, output):
    hot_lines.write.parquet(str(tmp_path / "lines"))
    stream_df = spark.readStream.schema(hot_lines.schema).parquet(
        str(tmp_path / "lines")
    )
    blocked_names = BlockedNames(
        typed=hot_lines.selectExpr("clean_supplier AS supplier_name")
    )
    plans = []

    def capture_plan(load, batch_df):
        plans.append(
            executed_plan(blocked_names.with_outcome(batch_df, "clean_supplier"))
        )

    with session_settings(spark, LARGE_SCALE_SETTINGS):
        publish_batches(stream_df, output, "screening", capture_plan).awaitTermination()
    assert "skew=true" in plans[-1]


def test_both_blocklist_types_share_one_join(spark, hot_lines):
    names_df = hot_lines.selectExpr("clean_supplier AS supplier_name")
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = executed_plan(
            BlockedNames(names_df, names_df).with_outcome(hot_lines, "clean_supplier")
        )
    assert plan.count("Join") == 1


def test_batch_month_filter_prunes_seen_lines_partitions(spark, awkward_dir, output):
    QUERIES["stream_distinct_lines"](spark, awkward_dir, output)
    batch_df = spark.createDataFrame([("2015-12",), (None,)], "year_month string")
    seen_df = (
        OutputFolder(spark, output)
        .table(SEEN_LINES)
        .where(batch_month_filter(batch_df))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2015-12", executed_plan(seen_df))
    assert {row.year_month for row in seen_df.collect()} == {"2015-12", None}


def test_small_batch_does_not_shuffle_seen_lines(spark, awkward_dir, output):
    QUERIES["stream_distinct_lines"](spark, awkward_dir, output)
    seen_df = OutputFolder(spark, output).table(SEEN_LINES)
    plan = executed_plan(seen_before(inputs.read_staged(spark, awkward_dir), seen_df))
    assert "LeftSemi, BuildRight" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("job", ["import", "audit", "changes"])
def test_delivered_file_bytes_are_read_once(spark, awkward_dir, output, job):
    files_df = read_table(spark, awkward_dir, "extract_files")
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("binary", useArrow=False)
    def count_reads(content):
        read_count.add(1)
        return content

    files_df = files_df.withColumn(
        "file_bytes", count_reads.asNondeterministic()("file_bytes")
    )
    if job == "import":
        with new_load(spark, output) as load:
            import_deliveries(load, files_df, large_file_bytes=1500)
    else:
        (
            audit_delivered_files(files_df, 1500)
            if job == "audit"
            else diff_delivery_versions(files_df)
        ).collect()
    assert read_count.value == files_df.count()


@pytest.fixture(scope="module")
def hot_star(hot_lines):
    members = {
        dim: materialize(build_new_members(hot_lines, dim), dim.table)
        for dim in DIMENSIONS
    }
    tables = {dim.table: dim_df for dim, dim_df in members.items()}
    return StarSchema(
        (tables | {FACTS: materialize(build_fact(hot_lines, members), FACTS)}).get
    )


def test_denormalize_facts_uses_broadcast_join_for_hot_supplier_key(spark, hot_star):
    expected = sort_rows(denormalize_facts(hot_star))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        denormalized_df = denormalize_facts(hot_star)
        plan = executed_plan(denormalized_df)
        assert sort_rows(denormalized_df) == expected
    assert re.search(
        r"PushedFilters: \[.*Not\((In|EqualTo)\(supplier_key, ?\[?1\b", plan
    )
    assert re.search(r"BroadcastHashJoin \[supplier_key", plan)


def test_dashboard_slices_do_not_partition_by_supplier_key_alone(spark, hot_star):
    plan = executed_plan(dashboard_slices(hot_star))
    assert not re.search(r"hashpartitioning\(supplier_key#\w+, \d+\)", plan)
    assert len(re.findall(r"FileScan.*amount", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "top_suppliers_overall",
        "top_suppliers_by_area",
        "supplier_rank_movement",
        "supplier_pareto",
        "rank_areas_monthly",
        "average_of_totals",
        "two_month_types_above_average",
        "expense_type_breakdown",
        "monthly_spend_trend",
        "warehouse_key_check",
        "supplier_concentration",
        "leading_digit_screen",
    ],
)
def test_reports_scan_fact_table_once(spark, sample_dir, name):
    plan = executed_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"ColumnarToRow\n.*FileScan.*fact_invoice", plan)) == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_suppliers_monthly_limits_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = executed_plan(QUERIES["top_suppliers_monthly"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)
    assert "struct<date_key:bigint,supplier_key:bigint,amount:decimal(18,2)>" in plan


def test_month_range_prunes_fact_partitions(spark, awkward_dir, output):
    loading.warehouse_load(spark, awkward_dir, output)
    facts_df = (
        StarSchema(OutputFolder(spark, output).table).between(201512, 201601).facts
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*year_month\S* >= 201512", executed_plan(facts_df)
    )
    assert {row.date_key for row in facts_df.collect()} == {20151231, 20160101}


@pytest.mark.parametrize(
    "name",
    [
        "full_load_and_reports",
        "files_to_dashboard",
        "redelivery_changes",
        "spend_forecast",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, name):
    overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.caseSensitive": "true",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, overrides):
        assert_same_as_sql(
            QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )
