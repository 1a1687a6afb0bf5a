"""Test that shards are balanced and complete with contiguous slots, even when a third of the rows share one text."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from outlay.llm.sharding import (
    BalanceConfig,
    Boundary,
    assign_shards,
    find_splitters,
    write_shards,
)
from tests.compare import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(22)
    texts = [random_text(rng, rng.randrange(40), "de") for _ in range(2000)] + [
        random_text(rng, 20)
    ] * 1000
    return assign_doc_ids(texts + EDGE_CASE_TEXTS) + [
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]


@pytest.mark.parametrize(
    ("shards", "balance"),
    [(1, BalanceConfig()), (40, BalanceConfig()), (7, BalanceConfig(0, 20_000, 1024))],
)
def test_shards_are_balanced_within_one_row_and_slots_are_contiguous(
    spark, corpus, shards, balance
):
    sharded_rows = assign_shards(documents(spark, corpus), shards, balance).collect()
    assert sort_rows(row[:3] for row in sharded_rows) == sort_rows(
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in corpus
    )
    rows_by_shard = defaultdict(list)
    sizes = [row.size for row in sharded_rows]
    for row in sharded_rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(shards))
    for rows in rows_by_shard.values():
        assert sum(row.size for row in rows) == pytest.approx(
            sum(sizes) / shards, abs=max(sizes)
        )
        assert sorted(row.slot for row in rows) == list(range(len(rows)))


def test_splitters_match_nearest_boundaries_from_full_sort(spark):
    rng = random.Random(23)
    clustered_keys = [2**50 + offset for offset in range(150)]
    keys = sorted(clustered_keys + [rng.randrange(2**62) for _ in range(150)])
    sizes = [rng.randrange(1, 1000) for _ in keys]
    cumulative_sizes = [0, *accumulate(sizes)]
    sizes_df = spark.createDataFrame(
        zip(keys, sizes), "key bigint, size bigint"
    ).coalesce(2)
    splitters = find_splitters(
        sizes_df,
        Boundary(2**62, cumulative_sizes[-1], 300),
        9,
        BalanceConfig(tolerance=0),
    )
    for i, splitter in enumerate(splitters):
        nearest = min(
            cumulative_sizes, key=lambda size: abs(size - i * cumulative_sizes[-1] / 9)
        )
        assert splitter.bytes_below == cumulative_sizes[splitter.rows_below] == nearest
        assert splitter.rows_below == sum(key < splitter.key for key in keys)


def test_documents_are_shuffled_once_and_written_in_slot_order(spark, corpus, output):
    docs_df = documents(spark, corpus[:3000])
    sharded_df = assign_shards(docs_df, 5)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(docs_df.repartition(7), output, 5)
    assert sort_rows(
        spark.read.parquet(output).select(sharded_df.columns)
    ) == sort_rows(sharded_df)
    slots = [row.slot for row in spark.read.parquet(f"{output}/shard=3").collect()]
    assert slots == sorted(slots)


def test_slots_of_duplicate_texts_are_independent_of_input_order(spark):
    # Use enough duplicates that some IDs collide on the sort key.
    duplicates_df = spark.range(200_000).selectExpr("id AS doc_id", "'a copy' AS text")
    ascending_df = assign_shards(duplicates_df, 3)
    descending_df = assign_shards(
        duplicates_df.selectExpr("199999 - doc_id AS doc_id", "text"), 3
    )
    assert ascending_df.exceptAll(descending_df).count() == 0


def test_handles_fewer_rows_than_shards_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "x" * 2_000_000), (2, None)])
    )
    sharded_df = assign_shards(docs_df, 40)
    assert [name.lower() for name in sharded_df.columns] == [
        name.lower() for name in docs_df.columns
    ]
    assert all(row.key == "key" and 0 <= row.shard < 40 for row in sharded_df.collect())
