"""Judging documents by two fixed rules and a learned decision list, in built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.llm.columns import document_id, document_text
from outlay.llm.decision_lists import CoveringConfig, DecisionList, learn_decision_list
from outlay.llm.text_statistics import long_text_counts, text_counts, text_ratios
from outlay.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SECTION_SIZE = 1 << 20


def compute_document_stats(
    docs: DataFrame, section_size: int = SECTION_SIZE
) -> DataFrame:
    """Per row: ``doc_id`` and the counts of its whole text, stored so that texts are read once.

    A null text counts as empty. Ids may be null or repeat, and other columns are ignored. A text
    of more than ``section_size`` bytes is set aside and counted in sections, with the same result.
    """
    texts = docs.select(document_id().alias("doc_id"), document_text().alias("text"))
    is_long = F.octet_length("text") > section_size
    routed = texts.select(
        "doc_id",
        F.when(is_long, F.monotonically_increasing_id()).alias("row"),
        F.when(is_long, F.col("text")).alias("text"),
        F.when(is_long, "").otherwise(F.col("text")).alias("short"),
    )
    counted = routed.select(
        "doc_id", "row", "text", F.inline(F.array(text_counts(F.col("short"))))
    )
    counted = materialize(counted, "statistics")
    short = counted.filter(F.col("row").isNull()).drop("row", "text")
    long = counted.filter(F.col("row").isNotNull()).select("doc_id", "row", "text")
    long = materialize(
        long_text_counts(long, section_size).drop("row"), "long_statistics"
    )
    return short.unionByName(long)


def learn_quality_rules(
    measured: DataFrame, labels: DataFrame, covering: CoveringConfig = CoveringConfig()
) -> DecisionList:
    """Learn what else is junk from all labelled documents that pass the fixed rules.

    ``labels`` has ``doc_id`` and ``quality``, 0 for junk. Null labels and ids are left out, and a
    document that is labelled both ways counts as junk. Without labels no rule is learned.
    """
    verdicts = labels.groupBy(document_id().alias("doc_id")).agg(
        (F.min(F.col("quality").cast("int")) == 0).alias("bad")
    )
    ratios = text_ratios()
    labelled = measured.filter(~_fails_fixed_rules()).join(verdicts.dropna(), "doc_id")
    labelled = labelled.select(
        "n_words",
        *(ratio.alias(name) for name, ratio in ratios.items()),
        "bad",
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("for_pruning"),
    )
    labelled = materialize(labelled.hint("rebalance"), "labelled")
    return learn_decision_list(labelled, [*ratios, "n_words"], covering)


def apply_quality_rules(measured: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule``, the first learned rule that marks it as junk.

    A document is kept if it passes the fixed rules and no learned one holds.
    """
    return measured.withColumns(text_ratios()).select(
        *measured.columns,
        _fails_fixed_rules().alias("base_failed"),
        (~_fails_fixed_rules() & rules.first_rule().isNull()).alias("kept"),
        rules.first_rule().alias("rule"),
    )


def _fails_fixed_rules() -> Column:
    words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
