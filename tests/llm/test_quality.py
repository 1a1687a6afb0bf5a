"""Test text statistics against a pure Python reference and rule learning against ground-truth rules."""

import random

import pytest
from pyspark.sql import functions as F

from outlay.llm.decision_lists import DecisionList, learn_decision_list
from outlay.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_document_stats,
)
from outlay.sources.scratch import materialize
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, random_text

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_counts_match_python_reference(spark):
    rng = random.Random(19)
    fragments = ["a ", "a ", "b ", "é😀\t", "\n", "\r\n", " \n", "#|", "c d e f g h "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    long_text = random_text(rng, 60_000)
    rows = assign_doc_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "a " * 8,
            "a " * 9,
            long_text + long_text[:5000],
            "la " * 50_000,
        ]
    )
    stats_df = compute_document_stats(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sort_rows(stats_df) == sort_rows(
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("section_size", [1, 25, 100_000])
def test_counts_are_independent_of_section_size(spark, section_size):
    rng = random.Random(29)
    fragments = ["a ", "a ", "B7 ", "é😀\t", "\n", "\r\n", " \n", "#|", "c d e f g h "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    rows = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "a😀" * 60_000, " " * 100_001]
    )
    docs_df = documents(
        spark, rows + rows[:20] + [(None, text) for text in texts[:20] * 2]
    )
    expected_df = compute_document_stats(docs_df)
    sectioned_df = compute_document_stats(docs_df, section_size)
    assert sectioned_df.dtypes == expected_df.dtypes and sort_rows(
        sectioned_df
    ) == sort_rows(expected_df)


@pytest.mark.parametrize("noise", [0, 0.03])
def test_decision_list_recovers_ground_truth_rules(spark, noise):
    rng = random.Random(20)

    def make_example():
        x, y, z, irrelevant_feature = (rng.randrange(20) for _ in range(4))
        true_label = (x > 9 and y <= 7) or z > 17
        return (
            x,
            y,
            z,
            irrelevant_feature,
            true_label,
            true_label != (rng.random() < noise),
            rng.random() < 1 / 3,
        )

    schema = (
        "x int, y int, z int, idle int, truth boolean, bad boolean, for_pruning boolean"
    )
    train_df, test_df = (
        materialize(
            spark.createDataFrame([make_example() for _ in range(3000)], schema),
            "examples",
        )
        for _ in range(2)
    )
    model = learn_decision_list(train_df, ["idle", "x", "y", "z"])
    rule_conditions = [
        sorted(c.statistic + c.operator for c in rule.conditions)
        for rule in model.rules
    ]
    assert sorted(rule_conditions) == [["x>", "y<="], ["z>"]]
    assert test_df.filter(model.first_rule().isNotNull() != F.col("truth")).isEmpty()
    assert model.sql().startswith(f"CASE\n  WHEN {model.rules[0]} THEN")


def test_learned_rules_generalize_to_unlabelled_documents_of_any_length(spark):
    rng = random.Random(21)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [
        (n, transforms[n % 5](random_text(rng, rng.randint(25, 200))))
        for n in range(400)
    ]
    rows += [
        (400, random_text(rng, 40_000)),
        (403, "too short"),
        (404, "again and " * 50),
    ]
    labels = [(n, int(n % 5 < 3)) for n in range(200)] + [
        (0, None),
        (None, 0),
        (3, 1),
        (999, 0),
    ]
    stats_df = compute_document_stats(documents(spark, rows))
    model = learn_quality_rules(stats_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    result_df = apply_quality_rules(stats_df, model).select(
        "doc_id", "kept", "base_failed"
    )
    assert sort_rows(result_df) == [(n, n % 5 < 3, n > 400) for n, _ in rows]
    assert len(model.rules) == 2


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_single_class_or_null_labels_produce_no_rules(spark, quality):
    rows = [(n, random_text(random.Random(n), 30 + n)) for n in range(20)]
    labels_df = spark.createDataFrame([(n, quality) for n, _ in rows], LABELS_SCHEMA)
    assert (
        learn_quality_rules(compute_document_stats(documents(spark, rows)), labels_df)
        == DecisionList()
    )
