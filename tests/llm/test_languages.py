"""Test language identification on held-out texts in synthetic languages, some closely related."""

import random

import numpy as np
import pytest

from outlay.llm.languages import LanguageModel, TrainingConfig, draw_sample
from outlay.llm.svm import fit_svm
from tests.compare import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Made-up sentences in scripts that none of the synthetic languages use.
FOREIGN_TEXTS = [
    "Это предложение написано по-русски, и модель его никогда не видела.",
    "هذه جملة مكتوبة باللغة العربية ولم يرها النموذج من قبل",
    "Αυτή η πρόταση είναι γραμμένη στα ελληνικά",
    "这是一段模型从未见过的中文文本",
    "यह वाक्य हिन्दी में लिखा गया है",
]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(15)
    languages = ["en"] * 400 + list(SYLLABLES) * 60
    rows = [
        (n, random_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [(None, None, "fr"), (None, "1234", "it"), (1, "unlabelled", None)]
    return spark.createDataFrame(
        rows + rows[:20] + edge_case_rows, LABELLED_DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, TrainingConfig(rows_per_class=100))


def test_svm_maximizes_margin():
    points = np.array([[1.0, 1.0], [4.0, 2.0], [-1.0, 1.0], [-2.0, 5.0]])
    vectors = [(np.arange(2), point) for point in points]
    weights = fit_svm(vectors, np.array([1, 1, -1, -1]), 2, cost=1000)
    assert weights == pytest.approx([1, 0], abs=0.05)


def test_languages_are_compared_pairwise_only_within_families(model):
    assert model.families.classes == [["de", "en", "nl"], ["es", "pt"]]
    assert len(model.weights) == 1 + 3 + 1


@pytest.mark.parametrize(("words", "least_accuracy"), [(4, 0.9), (30, 0.995)])
def test_held_out_accuracy_meets_threshold(model, words, least_accuracy):
    rng = random.Random(16)
    for language in SYLLABLES:
        predictions = [
            model.identify(random_text(rng, words, language))[0] for _ in range(200)
        ]
        assert predictions.count(language) >= least_accuracy * 200


def test_long_text_is_not_classified_by_prefix_alone(model):
    rng = random.Random(17)
    assert (
        model.identify(
            f"{random_text(rng, 20_000, 'es')} {random_text(rng, 200_000, 'de')}"
        )[0]
        == "de"
    )


def test_model_is_independent_of_partitioning(labelled, model):
    retrained_model = LanguageModel.fit(
        labelled.repartition(5), TrainingConfig(rows_per_class=100)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_sampling_limits_long_texts_and_retains_short_texts(spark):
    rng = random.Random(30)
    config = TrainingConfig(rows_per_class=30, bytes_per_row=1000)
    short_rows = [(n, random_text(rng, 40), "en") for n in range(20)]
    long_rows = [
        (n, random_text(rng, 8000, lang), lang)
        for n, lang in enumerate(["en", "es"] * 10, 20)
    ]
    docs_df = spark.createDataFrame(short_rows + long_rows, LABELLED_DOCS_SCHEMA)
    sample = sort_rows(draw_sample(docs_df, {"en": 30, "es": 10}, config).drop("rank"))
    assert sample[:20] == short_rows and set(sample[20:]) < set(long_rows)
    assert sorted(lang for *_, lang in sample[20:]) == ["en", "es"]
    assert (
        LanguageModel.fit(docs_df, config).identify(random_text(rng, 40, "es"))[0]
        == "es"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    for row in model.predict(docs_df).select("text", "lang_pred", "score").collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_rejects_texts_in_unknown_languages(spark, model):
    rows = list(
        enumerate(
            [
                random_text(random.Random(18), 9, "pt"),
                "日本語のテキストです",
                "42",
                None,
            ]
        )
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert model.keep_identified(docs_df).collect() == docs_df.collect()[:1]


@pytest.mark.parametrize("languages", [["en"], ["en", "de"], ["en", "de", "es", "pt"]])
def test_rejects_unknown_scripts_regardless_of_language_count(spark, languages):
    rng = random.Random(28)
    known_rows = [
        (n, random_text(rng, 40, lang), lang) for n, lang in enumerate(languages * 40)
    ]
    mixed_script_rows = [(-1, f"{random_text(rng, 40)} {FOREIGN_TEXTS[0]}", None)]
    mislabelled_rows = [(-2, FOREIGN_TEXTS[0] * 1000, "en")]
    foreign_rows = [(-3, text, None) for text in FOREIGN_TEXTS]
    docs_df = spark.createDataFrame(
        known_rows + mixed_script_rows + mislabelled_rows + foreign_rows,
        LABELLED_DOCS_SCHEMA,
    )
    assert sort_rows(LanguageModel.fit(docs_df).keep_identified(docs_df)) == sort_rows(
        known_rows + mixed_script_rows
    )


def test_learns_script_of_rare_language(spark, labelled):
    rare_language_df = spark.createDataFrame(
        [(-1, FOREIGN_TEXTS[0], "ru")], LABELLED_DOCS_SCHEMA
    )
    model = LanguageModel.fit(
        labelled.union(rare_language_df), TrainingConfig(rows_per_class=100)
    )
    language, score = model.identify("Модель никогда не видела это предложение")
    assert model.scripts == {"CYRILLIC", "LATIN"}
    assert language == "ru" and score > 0.8


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("xx", ("xx", 1))])
def test_model_supports_zero_or_one_language(spark, lang, expected):
    docs_df = spark.createDataFrame(
        [(1, "some words", lang), (2, "42", lang)], LABELLED_DOCS_SCHEMA
    )
    model = LanguageModel.fit(docs_df)
    assert model.identify("anything") == expected
    assert model.keep_identified(docs_df).count() == 1
