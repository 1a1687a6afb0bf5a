"""Corpus pipeline: language ID, near-deduplication, decontamination, redaction, tokenization.

Each stage takes the previous stage's output and returns documents with the same columns, except
the last, which returns token ids. Nulls and duplicates are handled as each operator documents,
extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.bpe import encode_and_decode
from outlay.llm.columns import document_text
from outlay.llm.decontamination import drop_contaminated
from outlay.llm.languages import LanguageModel
from outlay.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from outlay.llm.queries import corpus_table
from outlay.llm.secrets import redact_secrets
from outlay.llm.tasks import materialize_and_release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot identify."""
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping the first of each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text changed."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and a round-trip flag."""
    return encode_and_decode(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == document_text()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared cluster storage."""
    docs = corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir), name)
    return docs
