"""Test the corpus queries and pipeline on realistic, edge-case and empty tables."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from outlay.llm import queries
from outlay.sources.scratch import materialize
from tests.compare import sort_rows
from tests.faults import with_task_failures
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    read_rows,
    write_corpus,
)

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.stored_tokens,
        queries.pseudonymized_texts,
        queries.secret_findings,
        queries.identified_languages,
        queries.quality_verdicts,
        queries.balanced_shards,
        queries.benchmark_overlap,
        queries.deduplicated_passages,
        queries.token_round_trip,
    ],
)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return sorted(read_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(26), 5000)]
    docs = [(n, text, ("en", "de", None)[n % 3]) for n, text in enumerate(texts)]
    docs += (
        docs[-3:] + [(None, text, "en") for text in texts] + [(3, "another text", None)]
    )
    benchmark = [(1, "two words"), (1, "two words"), (None, "word"), (2, None)]
    labels = [(None, 0), (10, None), (10, 1), (10, 1), (3, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        docs,
        benchmark,
        labels,
        CONFLICTING_COLUMN_NAMES,
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@parametrize_queries
def test_returns_one_row_per_document_for_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, query
):
    result_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    doc_ids = read_rows(odd_corpus, "documents", "doc_id")
    assert sort_rows(row[:1] for row in result_df.collect()) == sort_rows(doc_ids)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.benchmark_overlap, queries.balanced_shards],
)
def test_task_failures_do_not_change_results(spark, odd_corpus, monkeypatch, query):
    expected = sort_rows(query(spark, odd_corpus))
    read_table = queries.corpus_table
    monkeypatch.setattr(
        queries,
        "corpus_table",
        lambda *args: with_task_failures(select_first_two_columns(read_table(*args))),
    )
    assert sort_rows(query(spark, odd_corpus)) == expected


def select_first_two_columns(df):
    return df.select(df.columns[:2])


def test_near_duplicates(spark, sample_dir, sample):
    expected = brute_force.near_duplicate_groups(sample, 3, 0.85)
    assert sort_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_stored_tokens(spark, sample_dir, sample, library_ids):
    encoded_docs = [np.array([*library_ids(text), 2], "<u4") for _, text in sample]
    assert sort_rows(queries.stored_tokens(spark, sample_dir)) == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), start, token_ids in zip(
            sample, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_pseudonymized_texts(spark, sample_dir, sample):
    kind_counts = Counter()
    for (_, before), (_, after, count, spans) in zip(
        sample, sort_rows(queries.pseudonymized_texts(spark, sample_dir)), strict=True
    ):
        assert len(after) == len(before) and (after != before) == (count > 0)
        assert "example.com" not in after
        kind_counts.update(span.partition(":")[0] for span in spans.split(",") if span)
    assert set(kind_counts) == {"card", "email", "ipv4", "phone"}


def test_secret_findings(spark, sample_dir, sample):
    def compute_expected(text):
        spans = brute_force.strong_secrets(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in brute_force.STRONG_SECRETS
        )
        return *counts, digest(",".join("{}:{}:{}".format(*span) for span in spans))

    actual = sort_rows(queries.secret_findings(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (doc_id, *compute_expected(text)) for doc_id, text in sample
    ]


def test_identified_languages(spark, sample_dir):
    lang_by_id = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.identified_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )


def test_quality_verdicts(spark, sample_dir, sample):
    rows = sorted(queries.quality_verdicts(spark, sample_dir).collect())
    assert [row[:6] for row in rows] == [
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in sample
    ]
    quality_by_id = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    evaluation_rows = [
        row for row in rows if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert (
        np.mean([row.kept == quality_by_id[row.doc_id] for row in evaluation_rows])
        > 0.99
    )


def test_balanced_shards(spark, sample_dir, sample):
    rows = sort_rows(queries.balanced_shards(spark, sample_dir))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample
    ]
    assert {row[4] for row in rows} == set(range(40))


def test_benchmark_overlap(spark, sample_dir, sample):
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    assert [
        row[:6] for row in sort_rows(queries.benchmark_overlap(spark, sample_dir))
    ] == [
        (
            doc_id,
            num_words,
            num_hits,
            len(item_ids),
            digest(",".join(item_ids)),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, item_ids in brute_force.benchmark_overlap(
            sample, items, 10
        )
    ]


def test_deduplicated_passages(spark, sample_dir, sample):
    expected = [
        (*row[:3], digest(row[3]))
        for row in brute_force.remove_repeated_spans(sample, 20)
    ]
    assert sort_rows(queries.deduplicated_passages(spark, sample_dir)) == expected


def test_token_round_trip(spark, sample_dir, sample, library_ids):
    assert sort_rows(queries.token_round_trip(spark, sample_dir)) == [
        (doc_id, len(token_ids), digest(",".join(map(str, token_ids))), digest(text))
        for doc_id, text in sample
        for token_ids in [library_ids(text)]
    ]


def test_each_pipeline_stage_affects_only_targeted_documents(
    spark, tmp_path, library_ids
):
    rng = random.Random(27)
    docs = [
        (n, random_text(rng, 150, lang), lang)
        for n, lang in enumerate(["en", "de", "es"] * 15)
    ]
    question = random_text(rng, 15)
    # The password is fake.
    target_texts = [
        "12 34",
        replace_random_words(rng, docs[0][1], 1),
        f"{random_text(rng, 50)} {question}",
    ]
    target_texts += [f"{random_text(rng, 50)} password=not-a-real-one"]
    docs += [(100 + n, text, "en") for n, text in enumerate(target_texts)]
    data_dir = write_corpus(
        tmp_path, docs, [(1, question)], extra_columns=CONFLICTING_COLUMN_NAMES
    )

    expected = {doc_id: text for doc_id, text, _ in docs}
    current_df = original_df = queries.corpus_table(spark, data_dir)
    for target_id, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=100):
        current_df = materialize(stage(spark, current_df, data_dir), name)
        if "password" in (text := expected.pop(target_id)):
            expected[target_id] = text.replace("not-a-real-one", "[REDACTED]")
        assert current_df.dtypes == original_df.dtypes
        assert sort_rows(current_df.select("doc_id", "text", "n_chars", "key")) == [
            (doc_id, text, len(text), "key") for doc_id, text in expected.items()
        ]
    encoded_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids")
    assert sort_rows(encoded_df) == [
        (doc_id, library_ids(text)) for doc_id, text in expected.items()
    ]


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, odd_corpus).collect()
    ].count(10) == 1
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
