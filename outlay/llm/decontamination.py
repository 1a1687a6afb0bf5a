"""Benchmark decontamination using a persisted positional inverted index.

The index is built once, without a shuffle, and can be reused across benchmarks. It is partitioned
by document into *segments* of a few megabytes, which keeps posting lists short even for the most
frequent terms. A benchmark is partitioned into *blocks* of bounded size. Each task searches one
segment for one block, using the postings of that block's terms and anchoring each phrase on its
rarest term.

Words are runs of digits, letters and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.arrays import build_list_array, lengths_to_offsets, concat_ranges
from outlay.llm.columns import PassthroughColumns, document_key, document_text
from outlay.llm.phrases import Postings
from outlay.llm.tasks import (
    select_id_and_text,
    materialize_and_release,
    ship_library,
    slice_batches,
)
from outlay.llm.words import NOT_ALPHANUMERIC, split_words
from outlay.sources.scratch import materialize, scratch_path

SEGMENT_BYTES = 8 << 20
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Each segment has one row per term, plus one row with a null term that lists its documents.
_INDEX_SCHEMA = "segment bigint, term string, gaps array<int>, doc_ids array<bigint>, lengths array<bigint>"
_MATCHES_SCHEMA = (
    "segment bigint, row bigint, doc_id bigint, item_id string, start bigint, end bigint,"
    " exact boolean"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Each sliding window of ``window`` words in an item is a phrase; a shorter item is a single
    phrase. An exact match is contiguous, and a proximity match allows up to ``slop`` extra words.
    """

    window: int = 10
    slop: int = 2
    block_bytes: int = 2 << 20


class PositionalIndex:
    """A positional inverted index of a corpus, stored as a single Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        self._spark, self._path = spark, path

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index all words into a new directory, by default a scratch directory scoped to the run.

        Null text has no words. Each row is a separate document, even if its id is null or
        duplicated. Other columns are ignored, and empty input produces an empty index.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                slice_batches(batches, size=segment_bytes), first_segment
            ):
                yield from _build_segment_index(segment, batch).to_batches()

        path = path or scratch_path(docs.sparkSession, "postings")
        select_id_and_text(docs).mapInArrow(
            index_partition, _INDEX_SCHEMA
        ).write.parquet(path, compression="zstd")
        return cls(docs.sparkSession, path)

    def matches(
        self, benchmark: DataFrame, config: MatchConfig = MatchConfig()
    ) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``start``, ``end`` and ``exact`` for each matched span.

        Positions are word offsets. Overlapping matches with the same item and match type are
        merged. ``benchmark`` must have ``item_id`` and ``text``; items with no words never match.
        """
        return self._matches(benchmark, config).drop("segment", "row")

    def report(
        self, benchmark: DataFrame, config: MatchConfig = MatchConfig()
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` per document.

        ``n_hit`` counts the words covered by exact matches. ``items`` lists exactly matched items,
        and ``near_items`` those matched only by proximity, both as distinct ids sorted as strings.
        An item with a null id counts toward ``n_hit`` but is not listed.
        """
        is_exact = F.col("exact")
        doc_matches = self._matches(benchmark, config).groupBy("segment", "row")
        doc_matches = doc_matches.agg(
            F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("spans"),
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("items"),
            F.collect_set("item_id").alias("any_items"),
        )
        documents = self._segments().select(
            "segment",
            F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("row", "document"),
        )
        spans, exact_items, all_items = (
            F.sort_array(F.coalesce(name, F.array()))
            for name in ("spans", "items", "any_items")
        )
        return documents.join(doc_matches, ["segment", "row"], "left").select(
            F.col("document.doc_ids").alias("doc_id"),
            F.col("document.lengths").alias("n_words"),
            _covered_length(spans).alias("n_hit"),
            exact_items.alias("items"),
            F.array_except(all_items, exact_items).alias("near_items"),
        )

    def _scan(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._path)

    def _segments(self) -> DataFrame:
        return self._scan().filter(F.col("doc_ids").isNotNull()).drop("term", "gaps")

    def _matches(self, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
        items = benchmark.select(
            F.col("item_id").cast("string"), document_text().alias("text")
        )
        total_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
        num_blocks = math.ceil(total_bytes / config.block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        items = items.distinct().withColumn("block", block_id)
        lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
        term = F.explode(F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0)).alias(
            "term"
        )
        # Materialize the terms so Spark knows the table's size and broadcasts it only if small.
        terms = materialize(
            items.select("block", term).distinct().coalesce(num_blocks), "terms"
        )

        postings = self._scan().select("segment", "term", "gaps").join(terms, "term")
        item = F.struct("item_id", "text")
        items_by_block = items.groupBy("block").agg(F.collect_list(item).alias("items"))
        all_block_ids = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1))
        )
        queries = (
            self._segments()
            .withColumn("block", all_block_ids)
            .join(items_by_block, "block")
        )

        def run_query(query: pa.Table, postings: pa.Table) -> pa.Table:
            return _search_segment(query, postings, config)

        cogrouped = queries.groupBy("segment", "block").cogroup(
            postings.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(run_query, _MATCHES_SCHEMA)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain an exact benchmark match, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are keyed by their text.
    """
    index = PositionalIndex.build(docs.select(document_key().alias("doc_id"), "text"))
    exact_matches = index.matches(benchmark, replace(config, slop=0))
    contaminated_keys = materialize_and_release(
        exact_matches.select(F.col("doc_id").alias("key")).distinct(), "leaks"
    )
    passthrough = PassthroughColumns(docs)
    return passthrough.restore(
        passthrough.set_aside(key=document_key()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _build_segment_index(segment: int, docs: pa.RecordBatch) -> pa.Table:
    words = split_words(docs["text"], NOT_ALPHANUMERIC, lower=True)
    postings = Postings.invert(words.codes)
    list_offsets = np.array([0, len(docs)])
    terms = {
        "segment": np.full(len(words.vocabulary), segment),
        "term": words.vocabulary.cast(pa.string()),
        "gaps": build_list_array(postings.gaps(), postings.offsets),
    }
    documents = {
        "segment": [segment],
        "doc_ids": build_list_array(docs["doc_id"], list_offsets),
        "lengths": build_list_array(words.counts, list_offsets),
    }
    return pa.concat_tables(
        [pa.table(terms), pa.table(documents)], promote_options="default"
    )


def _search_segment(
    query: pa.Table, postings_table: pa.Table, config: MatchConfig
) -> pa.Table:
    items, doc_ids, lengths = (
        query[name][0].values for name in ("items", "doc_ids", "lengths")
    )
    doc_offsets = lengths_to_offsets(lengths.to_numpy())
    span_batches = [
        np.empty((3, 0), np.int64),
        *_find_match_spans(items.field("text"), postings_table, doc_offsets, config),
    ]
    labels, starts, ends = _merge_overlaps(*np.concatenate(span_batches, axis=1))
    doc_indices = doc_offsets.searchsorted(starts, "right") - 1
    return pa.table(
        {
            "segment": pa.repeat(query["segment"][0], len(doc_indices)),
            "row": doc_indices,
            "doc_id": doc_ids.take(doc_indices),
            "item_id": items.field("item_id").take(labels // 2),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
            "exact": labels % 2 == 1,
        }
    )


def _find_match_spans(
    item_texts: pa.Array,
    postings_table: pa.Table,
    doc_offsets: np.ndarray,
    config: MatchConfig,
) -> Iterator[np.ndarray]:
    """Yield match labels, starts and ends, where a label is ``2 * item_index + is_exact``."""
    gaps = postings_table["gaps"].combine_chunks()
    postings = Postings.from_gaps(
        gaps.flatten().to_numpy(), gaps.value_lengths().to_numpy()
    )
    words = split_words(item_texts, NOT_ALPHANUMERIC, lower=True)
    vocab_term_ids = pc.index_in(
        words.vocabulary.cast(pa.string()), postings_table["term"].combine_chunks()
    )
    term_ids = vocab_term_ids.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
    missing_prefix_sums = lengths_to_offsets(term_ids < 0)
    widths = np.minimum(words.counts, config.window)
    for width in np.unique(widths[widths > 0]):
        width_mask = widths == width
        starts = concat_ranges(
            words.bounds[:-1][width_mask], words.counts[width_mask] - width + 1
        )
        starts = starts[
            missing_prefix_sums[starts + width] == missing_prefix_sums[starts]
        ]
        phrases = term_ids[starts[:, None] + np.arange(width)]
        item_indices = words.text_at(starts)
        for phrase_ids, first_pos, last_pos in postings.find(phrases, config.slop):
            in_same_doc = doc_offsets.searchsorted(
                first_pos, "right"
            ) == doc_offsets.searchsorted(last_pos, "right")
            labels = 2 * item_indices[phrase_ids] + (last_pos - first_pos == width - 1)
            yield _merge_overlaps(
                labels[in_same_doc], first_pos[in_same_doc], last_pos[in_same_doc] + 1
            )


def _merge_overlaps(
    labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans that have the same label.

    Starts and ends are sorted independently. A start at or after the previous end opens a new span.
    """
    starts = np.sort(labels << 32 | starts)
    ends = np.sort(labels << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _covered_length(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(span.end, acc.end)
        total = acc.total + end - F.greatest(span.start, acc.end)
        return F.struct(total.alias("total"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("total"), zero.alias("end")), add_span
    ).total
