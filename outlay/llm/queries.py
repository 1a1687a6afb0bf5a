"""Queries that run each operator on a data directory and summarize large outputs as digests.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality), each as ``<name>.parquet``. Every query returns one row per document.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.bpe import encode_and_decode
from outlay.llm.decontamination import MatchConfig, PositionalIndex
from outlay.llm.languages import LanguageModel
from outlay.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from outlay.llm.pseudonyms import pseudonymize
from outlay.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_document_stats,
)
from outlay.llm.repeats import RepeatSearchConfig, remove_repeats
from outlay.llm.secrets import DETECTORS, find_secrets
from outlay.llm.sharding import assign_shards
from outlay.llm.token_store import write_token_store
from outlay.sources.scratch import scratch_path

# Spark redacts a config value in its logs when the key contains "secret".
KEY_SETTING = "spark.outlay.pseudonyms.secret"
# This key is public and offers no protection. It exists for demos and reproducible runs.
EXAMPLE_KEY = "an example key that everybody knows"

log = logging.getLogger(__name__)


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share at least 85% of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(corpus_table(spark, data_dir), config)


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    path = output or scratch_path(spark, "tokens")
    tokens_df = write_token_store(corpus_table(spark, data_dir), path, end_id=2).read(
        packed=True
    )
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text pseudonymized with the session's key, along with its PII spans."""
    key = spark.conf.get(KEY_SETTING, EXAMPLE_KEY)
    if key == EXAMPLE_KEY:
        log.warning(
            "Anyone can undo these pseudonyms; set %s to a key of your own", KEY_SETTING
        )
    pseudonymized_df = pseudonymize(
        corpus_table(spark, data_dir).select("doc_id", "text"), key.encode()
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        _array_size("pii").alias("n_pii"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts and digest, and all spans, linked or not."""

    def count_findings(kind: str) -> Column:
        return _array_size(
            F.filter("secrets", lambda finding: finding.kind == kind)
        ).alias(f"n_{kind}")

    strong_findings = F.filter("secrets", lambda finding: finding.strong)
    return find_secrets(corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS if detector.strong),
        F.sha2(_format_spans(strong_findings), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        _array_size(F.filter("secrets", lambda finding: finding.linked)).alias(
            "n_linked"
        ),
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    docs_df = corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = LanguageModel.fit(docs_df.filter(~is_held_out)).predict(
        docs_df.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, ``kept`` flag and first matching learned rule."""
    stats_df = compute_document_stats(corpus_table(spark, data_dir))
    rules = learn_quality_rules(stats_df, corpus_table(spark, data_dir, "labels"))
    log.info("Learned quality rules: %s", rules.sql())
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(stats_df, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot. Balancing is by bytes, so ``grown_shard`` is null."""
    docs_df = corpus_table(spark, data_dir)
    checksum = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_crc32"
    )
    return assign_shards(docs_df.select("doc_id", "text", checksum), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matched benchmark items, by 10-grams."""
    index = PositionalIndex.build(corpus_table(spark, data_dir))
    return index.report(
        corpus_table(spark, data_dir, "benchmark"), MatchConfig(window=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _array_size("near_items").alias("n_near_items"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20+ words and return word counts and a digest of each remaining text."""
    deduplicated_df = remove_repeats(
        corpus_table(spark, data_dir), RepeatSearchConfig(min_words=20)
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    round_trip_df = encode_and_decode(
        corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return round_trip_df.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
