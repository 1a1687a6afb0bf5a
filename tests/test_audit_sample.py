"""Tests for the stratified audit sample drawn from the fact table."""

import math
from collections import Counter

import pytest

from outlay.audits.payments import draw_audit_sample
from outlay.queries import auditing, inputs
from outlay.session import session_settings
from tests.compare import sort_rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sample_is_subset_of_facts_and_meets_each_area_quota(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts = inputs.warehouse(spark, data_dir).facts.collect()
    sample_rows = auditing.audit_sample(spark, data_dir).collect()
    stratum_sizes = Counter(fact.expense_area_key for fact in facts)
    quotas = {
        (area, size): math.ceil(size / 100) for area, size in stratum_sizes.items()
    }
    assert (
        Counter((row.expense_area_key, row.stratum_rows) for row in sample_rows)
        == quotas
    )
    assert Counter(row[:-1] for row in sample_rows) <= Counter(map(tuple, facts))


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    sample_rows = sort_rows(auditing.audit_sample(spark, sample_dir))
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, partition_conf):
        assert sort_rows(auditing.audit_sample(spark, sample_dir)) == sample_rows
    assert sort_rows(auditing.audit_sample(spark, sample_dir, seed=1)) != sample_rows


def test_samples_in_memory_facts(spark):
    facts_df = spark.createDataFrame(
        [(1, 5)] * 30, "expense_area_key bigint, amount bigint"
    )
    assert sort_rows(draw_audit_sample(facts_df, one_in=10)) == [(1, 5, 30)] * 3
