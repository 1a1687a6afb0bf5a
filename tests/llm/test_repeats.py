"""Test passage deduplication against a brute-force reference that stores every window."""

import random

import pytest

from outlay.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_doc_ids,
    random_text,
)


@pytest.fixture(scope="module")
def corpus():
    """Return excerpts of one passage at varying lengths and offsets, duplicates, periodic texts and texts with a two-word vocabulary."""
    rng = random.Random(5)
    passage = random_text(rng, 60).split()
    long_text = random_text(rng, 30_000)

    def make_text_with_excerpt():
        start = rng.randrange(30)
        excerpt = " ".join(passage[start : start + rng.randint(8, 30)])
        return f"{random_text(rng, rng.randrange(25))} {excerpt}\n{random_text(rng, rng.randrange(25))}"

    texts = [make_text_with_excerpt() for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(15)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        "la " * 5000,
        (random_text(rng, 23) + "\n") * 40,
    ]
    return assign_doc_ids(texts + texts[:10] + EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(20, 9000, 64),
        RepeatSearchConfig(7, 30_000),
        RepeatSearchConfig(1, 50_000),
    ],
    ids=str,
)
def test_remove_repeats_matches_brute_force(spark, corpus, search):
    deduplicated_df = remove_repeats(documents(spark, corpus), search).drop("removed")
    assert sort_rows(deduplicated_df) == sort_rows(
        brute_force.remove_repeated_spans(corpus, search.min_words)
    )


def test_repeats_are_maximal_exact_matches_of_earlier_passages(spark, corpus):
    words_by_id = {
        doc_id: [doc_id, *brute_force.split_words(text), doc_id]
        for doc_id, text in corpus
    }
    config = RepeatSearchConfig(segment_bytes=20_000, excerpt_words=100_000)
    repeats = find_repeats(documents(spark, corpus), config).collect()
    assert len(repeats) > 100
    for doc_id, start, end, source_id, source_start in repeats:
        repeat_words = words_by_id[doc_id][start : end + 2]
        source_words = words_by_id[source_id][
            source_start : source_start + len(repeat_words)
        ]
        assert end - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            repeat_words[1:-1] == source_words[1:-1]
            and repeat_words[0] != source_words[0]
            and repeat_words[-1] != source_words[-1]
        )


def test_null_ids_sort_last_and_one_duplicate_row_retains_text(spark):
    text = random_text(random.Random(6), 25)
    rows = [(None, text), (9, text), (9, text), (10, f"new {text} words")]
    deduplicated_rows = remove_repeats(documents(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in deduplicated_rows
    ) == [
        (None, "", [(0, 25)]),
        (9, "", [(0, 25)]),
        (9, text, []),
        (10, "new words", [(1, 26)]),
    ]
