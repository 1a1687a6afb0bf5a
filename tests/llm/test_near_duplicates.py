"""Test SuperMinHash signatures against the published algorithm and groups against all-pairs comparison."""

import random

import numpy as np
import pytest

from outlay.llm.arrays import GOLDEN_GAMMA, mix64
from outlay.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from outlay.llm.superminhash import EMPTY_SLOT, Banding, compute_signatures
from outlay.llm.tasks import ship_library
from outlay.llm.union_find import LINKS_SCHEMA, find_connected_components
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    random_text,
    with_conflicting_columns,
)


def signature_without_early_stop(elements, num_slots):
    signature = [EMPTY_SLOT] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        draws = mix64(
            element + GOLDEN_GAMMA * np.arange(1, num_slots + 1, dtype=np.uint64)
        )
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([3, 0, 5000, 1, 40, 2])
    elements = np.random.default_rng(1).integers(0, 2**64, sizes.sum(), np.uint64)
    sets = np.split(elements, sizes.cumsum()[:-1])
    assert compute_signatures(elements, sizes, 48).tolist() == [
        signature_without_early_stop(members, 48) for members in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 600, 128
    union = np.random.default_rng(2).integers(0, 2**64, (num_pairs, 60), np.uint64)
    overlapping_sets = union[:, :45], union[:, 15:]
    left, right = (
        compute_signatures(sets.ravel(), np.full(num_pairs, 45), num_slots)
        for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / num_slots


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.85, 0.99, 1])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-6


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_finds_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    ship_library(spark)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(500, 600)]
        + [(7, 7)]
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, LINKS_SCHEMA), links_per_task
    )
    expected = [(n, 0) for n in range(1, 151)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert sort_rows(components_df) == expected


@pytest.fixture(scope="module")
def corpus():
    """Return near-duplicates above and below the threshold, a chain of successive edits, and edge cases."""
    rng = random.Random(3)
    original = random_text(rng, 120)
    edit_chain = [random_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    variants = [
        replace_random_words(rng, original, rng.randrange(9)) for _ in range(120)
    ]
    edited_variants = [replace_random_words(rng, text, 1) for text in variants[:60]]
    unrelated = [random_text(rng, rng.randrange(1, 60)) for _ in range(40)]
    long_text = random_text(rng, 60_000)
    reformatted = [original.upper(), original.replace(" ", "\n\t")]
    texts = (
        variants
        + edited_variants
        + edit_chain
        + unrelated
        + reformatted
        + [long_text, replace_random_words(rng, long_text, 300)]
    )
    return assign_doc_ids(texts + EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize(
    ("width", "threshold", "tile_bytes"),
    [(3, 0.85, 2 << 20), (3, 0.85, 30_000), (5, 0.8, 60_000)],
)
def test_groups_match_brute_force(spark, corpus, width, threshold, tile_bytes):
    config = SimilarityConfig(width, threshold)
    groups_df = find_near_duplicate_groups(documents(spark, corpus), config, tile_bytes)
    assert sort_rows(groups_df) == sort_rows(
        brute_force.near_duplicate_groups(corpus, width, threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(1, 0.85)
    )
    assert sort_rows(groups_df.select("doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(4), 50)
    rows = [(2, text), (1, text), (1, text), (None, text), (3, None), (4, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert (None, 46, None, True) in sort_rows(find_near_duplicate_groups(docs_df))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in sort_rows(deduplicated_df)] == [
        (None, text),
        (1, text),
        (3, None),
        (4, None),
    ]


def test_keeps_each_distinct_text_once_with_duplicate_or_null_ids(spark):
    rng = random.Random(5)
    rows = [(doc_id, random_text(rng, 30)) for doc_id in (None, None, 1, 1, 2)]
    assert sort_rows(
        drop_near_duplicates(documents(spark, rows + rows[:3]))
    ) == sort_rows(rows)


def test_retained_documents_with_unique_ids_are_not_shuffled(spark, sample_dir):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
