"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from outlay.queries import inputs, reporting
from outlay.queries.inputs_sql import STAGED, normalized
from outlay.queries.reporting_sql import TYPE_FACTS
from outlay.reports.estimates import PERCENTILES, approx_frequent_suppliers
from tests import awkward
from tests.compare import run_sql


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write a dataset with enough suppliers and amounts to force every sketch to discard values."""
    folder = awkward.write_tables(tmp_path_factory.mktemp("large"), awkward.tables())
    facts_sql = """
        SELECT * REPLACE (
            (hash(copy, supplier_key) % 200000)::BIGINT AS supplier_key,
            (amount + hash(copy, date_key) % 10000000 / 100)::DECIMAL(18, 2) AS amount)
        FROM (SELECT *, unnest(range(400)) AS copy FROM fact_invoice)"""
    pq.write_table(
        run_sql(facts_sql, folder).to_arrow_table(), f"{folder}/fact_invoice.parquet"
    )
    return folder


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_supplier_counts_are_within_error_bounds(spark, data_dir):
    reference_sql = """
        SELECT strftime(full_date, '%Y-%m') AS paid, expense_area_key, count(*),
            count(DISTINCT supplier_key)
        FROM fact_invoice JOIN dim_date USING (date_key)
        WHERE supplier_key IS NOT NULL AND expense_area_key IS NOT NULL
        GROUP BY CUBE (paid, expense_area_key) HAVING count(*) > 0"""
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(reference_sql, data_dir).fetchall()
    }
    for *group_key, payment_count, estimate in reporting.approx_supplier_counts(
        spark, data_dir
    ).collect():
        exact_payment_count, exact_supplier_count = exact_counts.pop(tuple(group_key))
        assert payment_count == exact_payment_count
        assert estimate == pytest.approx(exact_supplier_count, rel=0.05, abs=3)
    assert not exact_counts


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    reference_sql = f"""
        SELECT expense_type, list(amount ORDER BY amount) FROM {TYPE_FACTS}
        WHERE amount IS NOT NULL GROUP BY expense_type"""
    amounts_by_type = dict(run_sql(reference_sql, data_dir).fetchall())
    for row in reporting.approx_amount_percentiles(spark, data_dir).collect():
        amounts = amounts_by_type.pop(row.expense_type)
        assert row.amount_count == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for name, fraction in PERCENTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.005 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(amounts) <= max_rank + tolerance
            )
    assert not amounts_by_type


def assert_frequency_bounds(estimates: dict, exact_counts: dict) -> None:
    total_rows = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.004 * total_rows
        assert abs(estimate - exact_counts[name]) <= 0.001 * total_rows


def test_frequent_suppliers_are_within_error_bounds(spark, data_dir):
    reference_sql = f"""
        SELECT {normalized("supplier")} AS name, count(*) FROM {STAGED}
        WHERE name <> '' GROUP BY name"""
    estimates_df = approx_frequent_suppliers(inputs.read_staged(spark, data_dir))
    assert_frequency_bounds(
        dict(estimates_df.collect()), dict(run_sql(reference_sql, data_dir).fetchall())
    )


def test_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {f"rare{n}": 1 for n in range(150_000)} | {
        f"near{n}": 900 + 25 * n for n in range(40)
    }
    exact_counts["hot"] = 100_000
    counts_df = spark.createDataFrame(
        list(exact_counts.items()), "supplier string, lines int"
    )
    exploded_df = counts_df.withColumn(
        "line", F.explode(F.sequence(F.lit(1), "lines"))
    ).repartition(7)
    assert_frequency_bounds(
        dict(approx_frequent_suppliers(exploded_df).collect()), exact_counts
    )
