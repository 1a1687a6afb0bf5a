"""Test phrase and proximity matching against a brute-force sliding window."""

import random
from itertools import combinations

import numpy as np
import pytest

from outlay.llm.decontamination import MatchConfig, PositionalIndex, drop_contaminated
from outlay.llm.phrases import Postings
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "which of the nine planets is the closest one to the sun"


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_postings_find_phrase_matches_within_slop(slop):
    rng = np.random.default_rng(24)
    terms = rng.integers(0, 6, 300)
    phrases = rng.integers(0, 6, (200, 4))
    inverted = Postings.invert(terms)
    postings = Postings.from_gaps(inverted.gaps(), inverted.counts)
    actual = {match for batch in postings.find(phrases, slop) for match in zip(*batch)}
    spans = {
        (tuple(terms[[first, *rest]]), first, rest[-1])
        for first in range(len(terms))
        for rest in combinations(range(first + 1, min(first + 4 + slop, len(terms))), 3)
    }
    expected = {
        (phrase_id, first, last)
        for phrase_id, phrase in enumerate(map(tuple, phrases))
        for span_terms, first, last in spans
        if span_terms == phrase
    }
    assert actual <= expected
    for phrase_id, first, last in expected:
        assert any(
            phrase_id == matched_id and first <= start and end <= last
            for matched_id, start, end in actual
        )


@pytest.mark.parametrize(
    ("segment_bytes", "block_bytes"), [(8 << 20, 2 << 20), (6000, 1500)]
)
def test_overlap_report_matches_brute_force(spark, segment_bytes, block_bytes):
    rng = random.Random(25)
    passages = [random_text(rng, rng.randint(2, 40), "de") for _ in range(25)]
    items = list(enumerate([*passages, passages[0], "la " * 12, *EDGE_CASE_TEXTS]))
    items += [(3, "a second text of one item"), (None, "an item without an id")]

    def make_contaminated_text():
        words = rng.choice(items[:26] + items[-2:])[1].split()
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = rng.choice([" ", ",\n", "_"]).join(
            words[start : start + rng.randint(8, 14)]
        )
        return f"{random_text(rng, rng.randrange(9))} {rng.choice([str, str.title])(excerpt)}"

    item_halves = ["la " * 6, "la " * 6]
    texts = [
        *item_halves,
        *(make_contaminated_text() for _ in range(200)),
        "la " * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = assign_doc_ids(texts) + [
        (None, passages[1]),
        (5, passages[2]),
        (5, passages[2]),
    ]
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=segment_bytes)
    report_df = index.report(
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        MatchConfig(block_bytes=block_bytes),
    )
    assert sort_rows(report_df.drop("near_items")) == sort_rows(
        brute_force.benchmark_overlap(rows, items, 10)
    )


def test_persisted_index_distinguishes_exact_and_near_matches(spark, output):
    variants = [
        QUESTION.replace("is the", f"is {'very ' * count}the") for count in range(4)
    ]
    rows = [(doc_id, f"Q: {text}?") for doc_id, text in enumerate(variants)]
    PositionalIndex.build(documents(spark, rows), output)
    index = PositionalIndex(spark, output)
    benchmark_df = spark.createDataFrame([(7, QUESTION)], BENCHMARK_SCHEMA)
    assert sort_rows(index.matches(benchmark_df)) == [
        (0, "7", 1, 13, True),
        (1, "7", 1, 14, False),
        (2, "7", 1, 15, False),
    ]
    near_matches_df = index.report(benchmark_df).select("doc_id", "near_items")
    assert sort_rows(near_matches_df) == [(0, []), (1, ["7"]), (2, ["7"]), (3, [])]
    assert index.report(benchmark_df.limit(0)).filter("n_hit = 0").count() == 4


def test_drops_contaminated_documents_and_preserves_columns(spark):
    rows = [
        (1, QUESTION),
        (2, "clean"),
        (2, "clean"),
        (None, QUESTION),
        (None, "clean"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(7, QUESTION)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df) == sort_rows(
        row for row in docs_df.collect() if row.text != QUESTION
    )
