"""Exact substring deduplication across a corpus, using fixed-size blocks as anchors.

1. **Index.** Split each text into non-overlapping blocks of half the minimum repeat length, so the
   earlier occurrence of any repeat contains a complete block.
2. **Probe.** Look up each rolling window of that width in the block index. Extract the words around
   the hits as *excerpts*; repeats can only occur within them.
3. **Extend.** Extend hits word by word in both directions to maximal exact repeats.

A boilerplate block can have millions of duplicates, making all-pairs extension infeasible. Each hit
is therefore extended only against the earliest occurrence with the same context fingerprint.

Documents are hash-partitioned into *segments* of a few megabytes. Each segment deduplicates and
packs its fingerprints before the shuffle, so even a passage that makes up a third of the corpus
costs one entry per segment. Fingerprints only select candidates; words are removed only after an
exact comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from outlay.llm.arrays import (
    bytes_to_array,
    build_list_array,
    flatten_strings,
    hash_columns,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
)
from outlay.llm.tasks import select_id_and_text, materialize_and_release
from outlay.llm.words import TokenizedTexts, split_words

SEGMENT_BYTES = 4 << 20
EXCERPT_WORDS = 2048
_SEGMENTS_PER_BUCKET = 4
# A probe packs 30 fingerprint bits (in addition to those used for bucketing) and these two flags.
_IS_BLOCK, _IS_REPEATED, _MARK_BITS = 1, 2, 2
_SERIAL_BITS = 28
_PACKED_SCHEMA = "bucket bigint, segment bigint, entries binary"
_EXCERPTS_SCHEMA = "segment bigint, excerpt bigint, row bigint, doc_id bigint, first bigint, text string"
_REPEATS_SCHEMA = (
    "segment bigint, row bigint, doc_id bigint, start bigint, end bigint, source_doc_id bigint,"
    " source_start bigint"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length in words, plus two tuning sizes that do not affect what is removed."""

    min_words: int = 20
    segment_bytes: int = SEGMENT_BYTES
    excerpt_words: int = EXCERPT_WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.excerpt_words:
            raise ValueError("min_words must lie between 1 and excerpt_words")


def find_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return repeats as ``doc_id``, ``start``, ``end``, ``source_doc_id`` and ``source_start``.

    Offsets are in words. Each row is a maximal exact repeat of an earlier passage; a repeat that
    extends beyond an excerpt is split into overlapping rows. Together, the rows cover everything
    that ``remove_repeats`` removes.
    """
    _, repeats_df = _segment_and_find_repeats(docs_df, config)
    return repeats_df.drop("segment", "row")


def remove_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and ``text`` per row.
    Words are split on ASCII whitespace. A word is removed if it is in a run of ``min_words`` words
    that also starts earlier, either in a document with a smaller ID or in the same text. ``text``
    holds the remaining words, joined by single spaces.

    Null text has no words. Null IDs sort last, and rows with the same ID are ordered
    deterministically based on their text, so one of two identical rows keeps its words. Other
    columns are ignored, and empty input produces an empty result.
    """
    segments, repeats_df = _segment_and_find_repeats(docs_df, config)
    schema = (
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " removed array<struct<start: bigint, end: bigint>>, text string"
    )
    spans_by_segment = repeats_df.select("segment", "row", "start", "end").groupBy(
        "segment"
    )
    return segments.cogroup(spans_by_segment).applyInArrow(
        _remove_segment_repeats, schema
    )


def _segment_and_find_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig
) -> tuple[GroupedData, DataFrame]:
    texts_df = select_id_and_text(docs_df)
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_segments = math.ceil(total_bytes / config.segment_bytes)
    segment_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_segments))
    segments = texts_df.withColumn("segment", segment_id).groupBy("segment")
    processor = _SegmentProcessor(
        config, buckets=math.ceil(n_segments / _SEGMENTS_PER_BUCKET)
    )

    # Wrap bound methods in lambdas because Spark would count ``self`` as an argument.
    probes_df = segments.applyInArrow(
        lambda table: processor.probes(table), _PACKED_SCHEMA
    )
    hits_by_segment = (
        probes_df.groupBy("bucket")
        .applyInArrow(_find_probe_hits, _PACKED_SCHEMA)
        .groupBy("segment")
    )
    cogrouped = segments.cogroup(hits_by_segment)
    excerpts_df = cogrouped.applyInArrow(
        lambda table, hits: processor.excerpts(table, hits), _EXCERPTS_SCHEMA
    )
    excerpts_df = materialize_and_release(excerpts_df, "excerpts")

    contexts_df = excerpts_df.groupBy("segment").applyInArrow(
        lambda table: processor.contexts(table), _PACKED_SCHEMA
    )
    source_lists_df = contexts_df.groupBy("bucket").applyInArrow(
        _find_source_excerpts, "segment bigint, ids array<bigint>"
    )
    distinct_ids = F.array_distinct(F.flatten(F.collect_list("ids")))
    source_ids_df = source_lists_df.groupBy("segment").agg(
        F.explode(distinct_ids).alias("excerpt")
    )
    sources_df = source_ids_df.join(excerpts_df.drop("segment"), "excerpt")
    excerpts_by_segment = excerpts_df.unionByName(sources_df).groupBy("segment")
    repeats_df = excerpts_by_segment.applyInArrow(
        lambda table: processor.extended(table), _REPEATS_SCHEMA
    )
    return segments, materialize_and_release(repeats_df, "repeats")


@dataclass(frozen=True)
class _SegmentProcessor:
    """Per-segment steps of the repeat search, run inside Spark tasks."""

    search: RepeatSearchConfig
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.search.min_words + 1) // 2

    def probes(self, segment: pa.Table) -> pa.Table:
        """Return distinct window fingerprints with block and repeat flags, packed by bucket."""
        words = split_words(segment["text"])
        starts, anchors = self._anchors(words)
        is_block = (
            starts - words.bounds[lengths_to_run_ids(words.counts)[starts]]
        ) % self.block_words == 0
        flagged = np.sort(anchors << _MARK_BITS | is_block)
        run_bounds = np.append(find_run_starts(flagged >> _MARK_BITS), len(flagged))
        distinct_probes = (
            flagged[run_bounds[1:] - 1] | (np.diff(run_bounds) > 1) * _IS_REPEATED
        )
        bucket_ids, entries = _pack(
            distinct_probes >> 32, distinct_probes.astype(np.uint32)
        )
        segment_ids = pa.repeat(segment["segment"][0], len(bucket_ids))
        return pa.table(
            {"bucket": bucket_ids, "segment": segment_ids, "entries": entries}
        )

    def excerpts(self, segment: pa.Table, hits: pa.Table) -> pa.Table:
        """Extract candidate repeat regions around hits as overlapping excerpts of bounded size."""
        docs = _sort_deterministically(segment)
        words = split_words(docs["text"])
        width = self.search.min_words
        starts, anchors = self._anchors(words)
        entries, bucket_ids = _unpack(hits, np.uint32, "bucket")
        hit_anchors = pa.array((bucket_ids << 32 | entries) >> _MARK_BITS)
        is_hit = np.zeros(len(words.codes), bool)
        is_hit[starts] = pc.is_in(pa.array(anchors), hit_anchors).to_numpy(
            zero_copy_only=False
        )

        cumulative_hits = lengths_to_offsets(is_hit)
        windows = words.window_starts(width)
        windows = windows[
            cumulative_hits[windows + self.block_words] > cumulative_hits[windows]
        ]
        run_starts = find_run_starts(
            windows - np.arange(len(windows)) + words.text_at(windows)
        )
        offsets_in_run = concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(windows))
        )
        split_indices = np.flatnonzero(
            offsets_in_run % (self.search.excerpt_words - width + 1) == 0
        )
        excerpt_starts = windows[split_indices]
        lengths = np.diff(split_indices, append=len(windows)) + width - 1
        row_indices = words.text_at(excerpt_starts)
        segment_id = segment["segment"][0].as_py()
        return pa.table(
            {
                "segment": np.full(len(row_indices), segment_id),
                "excerpt": (segment_id << _SERIAL_BITS) + np.arange(len(row_indices)),
                "row": row_indices,
                "doc_id": docs["doc_id"].take(row_indices),
                "first": excerpt_starts - words.bounds[row_indices],
                "text": _join_words(
                    words,
                    concat_ranges(excerpt_starts, lengths),
                    lengths_to_offsets(lengths),
                ),
            }
        )

    def contexts(self, excerpts: pa.Table) -> pa.Table:
        """Fingerprint each hit with its surrounding words and pair it with its earliest excerpt."""
        excerpts = _sort_in_corpus_order(excerpts)
        words = split_words(excerpts["text"])
        width = self.search.min_words
        starts = words.window_starts(width)
        keys, bucket_hashes = (
            _hash_windows(word_hashes, starts, width) for word_hashes in words.hashes()
        )
        first_indices = np.flatnonzero(
            _find_first_occurrences(keys) == np.arange(len(keys))
        )
        by_bucket = np.sort(
            self._bucket_of(bucket_hashes[first_indices]) << 32 | first_indices
        )
        first_indices = by_bucket & 0xFFFFFFFF
        row_indices = lengths_to_run_ids(words.counts)[starts[first_indices]]
        sort_keys = excerpts["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        columns = (
            keys[first_indices].view(np.int64),
            sort_keys[row_indices],
            excerpts["excerpt"].take(row_indices),
        )
        bucket_ids, entries = _pack(by_bucket >> 32, np.column_stack(columns))
        segment_ids = pa.repeat(excerpts["segment"][0], len(bucket_ids))
        return pa.table(
            {"bucket": bucket_ids, "segment": segment_ids, "entries": entries}
        )

    def extended(self, excerpts: pa.Table) -> pa.Table:
        """Return a segment's maximal repeats, given its excerpts and their source excerpts."""
        excerpts, segment_id = (
            _sort_in_corpus_order(excerpts),
            excerpts["segment"][0].as_py(),
        )
        words = split_words(excerpts["text"])
        width = self.search.min_words
        starts = words.window_starts(width)
        sources = starts[
            _find_first_occurrences(_hash_windows(words.hashes()[0], starts, width))
        ]
        is_local = excerpts["excerpt"].to_numpy() >> _SERIAL_BITS == segment_id
        is_hit = (sources < starts) & np.repeat(is_local, words.counts)[starts]
        repeats = list(
            _find_maximal_repeats(words, starts[is_hit], sources[is_hit], width)
        )
        repeat_starts, source_starts, lengths = (
            np.array(repeats, np.int64).reshape(-1, 3).T
        )
        repeat_rows = words.text_at(repeat_starts)
        source_rows = words.text_at(source_starts)
        doc_offsets = excerpts["first"].to_numpy() - words.bounds[:-1]
        return pa.table(
            {
                "segment": np.full(len(repeats), segment_id),
                "row": excerpts["row"].take(repeat_rows),
                "doc_id": excerpts["doc_id"].take(repeat_rows),
                "start": repeat_starts + doc_offsets[repeat_rows],
                "end": repeat_starts + doc_offsets[repeat_rows] + lengths,
                "source_doc_id": excerpts["doc_id"].take(source_rows),
                "source_start": source_starts + doc_offsets[source_rows],
            }
        )

    def _anchors(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-sized window's start and its packed bucket ID and truncated hash."""
        starts = words.window_starts(self.block_words)
        hashes = _hash_windows(words.hashes()[0], starts, self.block_words)
        low_bits = (hashes & 0xFFFFFFFF).view(np.int64)
        return starts, (self._bucket_of(hashes) << 32 | low_bits) >> _MARK_BITS

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32).view(np.int64)


def _find_probe_hits(bucket: pa.Table) -> pa.Table:
    """Return each segment's probes that match an indexed block and occur more than once."""
    entries, segment_ids = _unpack(bucket, np.uint32, "segment")
    sorted_entries = np.sort(entries)
    run_starts = find_run_starts(sorted_entries >> _MARK_BITS)
    merged_probes = np.bitwise_or.reduceat(sorted_entries, run_starts)
    is_repeated = (merged_probes & _IS_REPEATED > 0) | (
        np.diff(run_starts, append=len(sorted_entries)) > 1
    )
    anchors = merged_probes[is_repeated & (merged_probes & _IS_BLOCK > 0)] >> _MARK_BITS
    is_hit = pc.is_in(pa.array(entries >> _MARK_BITS), pa.array(anchors))
    is_hit = is_hit.to_numpy(zero_copy_only=False)
    hit_segment_ids, packed = _pack(segment_ids[is_hit], entries[is_hit])
    bucket_ids = pa.repeat(bucket["bucket"][0], len(hit_segment_ids))
    return pa.table(
        {"bucket": bucket_ids, "segment": hit_segment_ids, "entries": packed}
    )


def _find_source_excerpts(bucket: pa.Table) -> pa.Table:
    """For each segment, list the excerpts in other segments where its contexts first occur."""
    entries, segment_ids = _unpack(bucket, np.dtype((np.int64, 3)), "segment")
    sort_order = np.lexsort((entries[:, 2], entries[:, 1]))
    excerpt_ids = entries[sort_order, 2]
    segment_ids = segment_ids[sort_order]
    earliest_ids = excerpt_ids[_find_first_occurrences(entries[sort_order, 0])]
    sources = pa.table({"segment": segment_ids, "id": earliest_ids}).filter(
        earliest_ids != excerpt_ids
    )
    by_segment = sources.group_by("segment", use_threads=False).aggregate(
        [("id", "distinct")]
    )
    return pa.table(
        {"segment": by_segment["segment"], "ids": by_segment["id_distinct"]}
    )


def _find_maximal_repeats(
    words: TokenizedTexts, hits: np.ndarray, sources: np.ndarray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Extend hits both ways and yield (start, source, length), skipping hits inside a repeat."""
    codes = words.codes
    bounds = words.bounds
    next_hit = 0
    while next_hit < len(hits):
        hit_pos = hits[next_hit]
        source_pos = sources[next_hit]
        hit_row, source_row = words.text_at([hit_pos, source_pos])
        left = _common_prefix_length(
            codes[bounds[hit_row] : hit_pos][::-1],
            codes[bounds[source_row] : source_pos][::-1],
        )
        right = _common_prefix_length(
            codes[hit_pos : bounds[hit_row + 1]],
            codes[source_pos : bounds[source_row + 1]],
        )
        if left + right >= width:
            yield hit_pos - left, source_pos - left, left + right
        next_hit = max(
            next_hit + 1, hits.searchsorted(hit_pos + right - width, "right")
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two word sequences."""
    mismatches = left[: len(right)] != right[: len(left)]
    return mismatches.argmax() if mismatches.any() else len(mismatches)


def _remove_segment_repeats(segment: pa.Table, repeats: pa.Table) -> pa.Table:
    docs = _sort_deterministically(segment)
    words = split_words(docs["text"])
    doc_offsets = words.bounds[repeats["row"].to_numpy()]
    n_positions = len(words.codes) + 1
    start_counts, end_counts = (
        np.bincount(doc_offsets + repeats[column].to_numpy(), minlength=n_positions)
        for column in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    kept_positions = np.flatnonzero(~is_removed)
    removed_positions = np.flatnonzero(is_removed)
    kept_bounds = np.searchsorted(kept_positions, words.bounds)

    row_indices = words.text_at(removed_positions)
    run_starts = find_run_starts(
        removed_positions - np.arange(len(removed_positions)) + row_indices
    )
    starts = removed_positions[run_starts] - words.bounds[row_indices[run_starts]]
    ends = starts + np.diff(run_starts, append=len(removed_positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(kept_bounds),
            "removed": build_list_array(
                spans, np.searchsorted(removed_positions[run_starts], words.bounds)
            ),
            "text": _join_words(words, kept_positions, kept_bounds),
        }
    )


def _sort_deterministically(segment: pa.Table) -> pa.Table:
    """Sort rows so their indices are stable across passes, since input order is not guaranteed."""
    return segment.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _sort_in_corpus_order(excerpts: pa.Table) -> pa.Table:
    return excerpts.sort_by([("doc_id", "ascending"), ("excerpt", "ascending")])


def _hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    return hash_columns(hashes[offset : offset + n_windows] for offset in range(width))[
        starts
    ]


def _find_first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return find_run_starts(np.maximum.accumulate(codes))[codes]


def _join_words(
    words: TokenizedTexts, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    selected_words = words.vocabulary.cast(pa.string()).take(words.codes[positions])
    return pc.binary_join(build_list_array(selected_words, offsets), " ")


def _pack(keys: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Serialize entries into one binary value per run of equal keys."""
    run_starts = find_run_starts(keys)
    offsets = np.append(run_starts, len(entries)) * entries[:1].nbytes
    return keys[run_starts], bytes_to_array(entries.tobytes(), offsets).cast(
        pa.binary()
    )


def _unpack(
    packed: pa.Table, entry_dtype: np.dtype, key_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all entries and pair each with the ``key_col`` value of its row."""
    data, offsets = flatten_strings(packed["entries"])
    counts = np.diff(offsets) // np.dtype(entry_dtype).itemsize
    return np.frombuffer(data, entry_dtype), np.repeat(
        packed[key_col].to_numpy(), counts
    )
