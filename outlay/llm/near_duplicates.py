"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. The minimum id in a shared bucket is
its *hub*, and the documents that share a bucket with a hub form its *candidate group*. Each group
is verified in *tiles* of bounded size, which return a spanning forest instead of all similar pairs.

An oversized group needs two passes. In the first, its tiles share only the hub, which connects any
number of close copies at linear cost. The second compares the *outliers*, members still outside the
group's largest component, with all other members so that no link is missed. Before comparing, it
prunes members that have too many unique shingles to reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from outlay.llm.arrays import (
    build_list_array,
    hash_columns,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
    sorted_distinct,
)
from outlay.llm.columns import PassthroughColumns, document_id, document_text
from outlay.llm.superminhash import Banding
from outlay.llm.tasks import select_id_and_text, materialize_and_release, slice_batches
from outlay.llm.union_find import (
    LINKS_SCHEMA,
    find_disjoint_sets,
    find_connected_components,
)
from outlay.llm.words import TokenizedTexts, split_words
from outlay.operators.skew import build_lookup_table
from outlay.sources.scratch import materialize, materialize_with_count

TILE_BYTES = 2 << 20
# Added to each text's size so that the byte limit also bounds a tile's row count.
_ROW_OVERHEAD_BYTES = 4096
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents by the Jaccard similarity of their word shingle sets.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is a
    single shingle. ``miss_chance`` bounds the probability that a similar pair shares no LSH bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    def is_reached[T: (Column, np.ndarray)](
        self, intersection_size: T, size_sum: T
    ) -> T:
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= (size_sum - intersection_size) * threshold.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component, and only that document is
    ``kept``. Every link between different shingle sets is verified against the actual words.

    Null or blank text is never linked. Rows with a null id are not linked either; they are kept and
    have a null component. Rows that share an id are treated as one document with several texts.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    distinct_sketches = build_lookup_table(
        sketches.filter(F.col("fingerprint").isNotNull()),
        ["fingerprint"],
        F.min("doc_id").alias("doc_id"),
        F.first("buckets").alias("buckets"),
    )
    candidates = texts.join(_find_hubs_by_document(distinct_sketches), "doc_id")
    row_bytes = F.octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES
    candidates = candidates.withColumns(
        {"weight": row_bytes, "row": F.monotonically_increasing_id()}
    )
    candidates = materialize_and_release(candidates, "candidates")
    components = _verify_candidates(candidates, config, tile_bytes)

    fingerprint_roots = _with_root(
        distinct_sketches, "doc_id", components, "first"
    ).select("fingerprint", "first")
    component_id = F.coalesce("first", "doc_id")
    return sketches.join(fingerprint_roots, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with no words or a null id belong to no
    group and are kept. Only rows that share an id are checked for exact duplicates, so the rest
    avoid a shuffle as long as the set of ids to drop is small enough for Spark to broadcast.
    """
    id_stats = find_near_duplicate_groups(docs, config).groupBy("doc_id")
    id_stats = id_stats.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = materialize(id_stats.filter("NOT kept OR rows > 1"), "exceptions")
    passthrough = PassthroughColumns(docs)
    keyed_docs = passthrough.set_aside(
        key=document_id(), content=F.sha2(document_text(), 256)
    )
    same_id = F.col("key").eqNullSafe(F.col("doc_id"))
    unique_docs = passthrough.restore(
        keyed_docs.join(flagged_ids, same_id, "left_anti")
    )
    shared_ids = flagged_ids.filter("kept")
    if shared_ids.isEmpty():
        return unique_docs
    deduplicated_docs = keyed_docs.join(
        shared_ids, same_id, "left_semi"
    ).dropDuplicates(["key", "content"])
    return unique_docs.union(passthrough.restore(deduplicated_docs))


def _shingle_columns(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[Iterator, np.ndarray]:
    """Return one column of values per shingle position, and the shingle count of each text.

    Positions past the end of a text are zero-padded.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], width - 1), 0)
    starts = concat_ranges(
        words.bounds[:-1] + np.arange(len(counts)) * (width - 1), counts
    )
    return (padded[starts + offset] for offset in range(width)), counts


def _hash_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the size of each set."""
    words = split_words(texts, lower=True)
    columns, counts = _shingle_columns(words, words.hashes()[0], width)
    shingle_sets = list(
        map(sorted_distinct, np.split(hash_columns(columns), counts.cumsum()[:-1]))
    )
    return shingle_sets, np.array([len(shingles) for shingles in shingle_sets])


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = Banding.for_threshold(config.threshold, config.miss_chance)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets, sizes = _hash_shingle_sets(
                batch["text"], config.shingle_words
            )
            buckets = banding.buckets(np.concatenate(shingle_sets), sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(
                        map(xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": build_list_array(
                        buckets.ravel(),
                        np.arange(len(shingle_sets) + 1) * banding.bands,
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = texts.mapInArrow(sketch_partition, schema)
    return sketches.withColumn("fingerprint", F.when(is_linkable, F.col("fingerprint")))


def _find_hubs_by_document(distinct_sketches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``hubs`` (at most one per band) for documents that share a bucket."""
    doc_buckets = distinct_sketches.select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    bucket_stats = build_lookup_table(
        doc_buckets,
        ["bucket"],
        F.min("doc_id").alias("hub"),
        F.count("*").alias("members"),
    )
    collisions = doc_buckets.join(bucket_stats.filter("members > 1"), "bucket")
    return collisions.groupBy("doc_id").agg(F.collect_set("hub").alias("hubs"))


def _verify_candidates(
    candidates: DataFrame, config: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    members = candidates.withColumn("hub", F.explode("hubs"))
    partition_counts = members.groupBy("hub").agg(
        _partition_count(F.lit(True), tile_bytes).alias("parts")
    )
    oversized_groups, num_oversized = materialize_with_count(
        partition_counts.filter("parts > 1"), "crowded"
    )

    num_partitions = F.coalesce("parts", F.lit(1))
    tile_ids = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), num_partitions - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("doc_id", "hub"), num_partitions)))
    tiles = members.join(oversized_groups, "hub", "left").select(
        "hub", F.explode(tile_ids).alias("tile"), F.col("doc_id").alias("node"), "text"
    )
    components = find_connected_components(_verify_links(tiles, config))
    if not num_oversized:
        return components
    oversized_members = members.join(oversized_groups, "hub", "left_semi").select(
        "hub", "row", "doc_id", "weight"
    )
    oversized_members = _reassign_hubs(
        _with_root(oversized_members, "doc_id", components, "node")
    )
    overlaps = _count_shared_shingles(
        candidates.join(oversized_members, "row", "left_semi"), config
    )
    remaining_members = _prune_by_similarity_bound(
        materialize(oversized_members.join(overlaps, "row"), "overlaps"), config
    )
    tiles = candidates.join(
        _assign_comparison_tiles(remaining_members, tile_bytes), "row"
    ).select("hub", F.explode("tiles").alias("tile"), "node", "text")
    return find_connected_components(
        components.unionByName(_verify_links(tiles, config))
    )


def _partition_count(condition: Column, tile_bytes: int) -> Column:
    """Return an aggregate counting the partitions needed for the members matching ``condition``."""
    total_bytes = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.least(F.ceil(total_bytes / tile_bytes), F.count_if(condition))


def _reassign_hubs(members: DataFrame) -> DataFrame:
    """Set each candidate group's hub to the root of its largest component.

    This merges candidate groups that have the same largest component.
    """
    members = materialize(members, "members")
    component_sizes = members.groupBy("hub", "node").count()
    largest_components = build_lookup_table(
        component_sizes, ["hub"], F.max(F.struct("count", "node")).alias("largest")
    )
    reassigned = members.join(largest_components, "hub").withColumn(
        "hub", F.col("largest.node")
    )
    return materialize(reassigned.drop("largest").distinct(), "crowds")


def _is_outside_hub_group() -> Column:
    return F.col("node") != F.col("hub")


def _count_shared_shingles(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each ``row`` with its set ``size`` and its count of shingles ``shared`` with others."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets, sizes = _hash_shingle_sets(
                batch["text"], config.shingle_words
            )
            row_ids = batch["row"].to_numpy()
            # Add a unique sentinel shingle to each row so that every row appears in the result.
            shingles = np.concatenate([*shingle_sets, mix64(row_ids.view(np.uint64))])
            distinct_shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            text_indices = np.append(
                lengths_to_run_ids(sizes), np.arange(len(shingle_sets))
            )[first_indices]
            columns = [
                distinct_shingles.view(np.int64),
                counts,
                row_ids[text_indices],
                sizes[text_indices],
            ]
            yield pa.record_batch(columns, ["shingle", "holders", "row", "size"])

    schema = "shingle bigint, holders bigint, row bigint, size bigint"
    shingle_counts = (
        candidates.select("row", "text")
        .mapInArrow(count_shingles, schema)
        .groupBy("shingle")
    )
    shingle_counts = shingle_counts.agg(
        F.sum("holders").alias("holders"),
        F.max("row").alias("row"),
        F.max("size").alias("size"),
    )
    unshared_by_row = shingle_counts.filter("holders = 1").groupBy("row", "size")
    return unshared_by_row.agg((F.col("size") + 1 - F.count("*")).alias("shared"))


def _prune_by_similarity_bound(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members whose similarity upper bound still allows a new link.

    The bound assumes that all of a member's shared shingles occur in a single other document. Each
    candidate group is summarized by at most two entries per shingle set size.
    """
    size, shared = F.col("size"), F.col("shared")
    by_size = members.groupBy("hub", _is_outside_hub_group().alias("apart"), size)
    size_stats = F.collect_list(F.struct("apart", size, "most")).alias("kinds")
    summaries = build_lookup_table(
        by_size.agg(F.max(shared).alias("most")), ["hub"], size_stats
    )

    def could_link(other: Column) -> Column:
        meets_threshold = config.is_reached(
            F.least(shared, other.most), size + other["size"]
        )
        return meets_threshold & (_is_outside_hub_group() | other.apart)

    remaining_members = members.join(summaries, "hub").filter(
        F.exists("kinds", could_link)
    )
    return materialize(remaining_members.drop("kinds"), "undecided")


def _assign_comparison_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign members to ``tiles`` that compare outliers with each other and the hub's component.

    Outlier partitions are numbered first. A tile is a pair of partitions, at least one of which
    contains outliers.
    """
    is_outlier = _is_outside_hub_group()
    partition_counts = build_lookup_table(
        members,
        ["hub"],
        _partition_count(is_outlier, tile_bytes).alias("apart"),
        _partition_count(~is_outlier, tile_bytes).alias("joined"),
    )
    outlier_partitions = F.col("apart")
    hub_partitions = F.col("joined")
    row_hash = F.xxhash64("row")
    partition_id = F.when(is_outlier, F.pmod(row_hash, outlier_partitions)).otherwise(
        outlier_partitions + F.pmod(row_hash, hub_partitions)
    )
    other_ids = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_partitions + hub_partitions).otherwise(
            outlier_partitions
        )
        - 1,
    )
    tile_ids = F.transform(
        other_ids,
        lambda other_id: F.least(partition_id, other_id)
        * (outlier_partitions + hub_partitions)
        + F.greatest(partition_id, other_id),
    )
    return members.join(partition_counts.filter(outlier_partitions > 0), "hub").select(
        "row", "hub", "node", tile_ids.alias("tiles")
    )


def _with_root(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    joined_df = df.join(components.toDF(node_col, "root"), node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("root", node_col)).drop("root")


def _verify_links(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        intersections, sizes = _count_pairwise_intersections(
            tile["text"], config.shingle_words
        )
        is_similar = config.is_reached(intersections, sizes[:, None] + sizes)
        left, right = np.nonzero(np.triu(is_similar & (intersections > 0), 1))
        nodes = tile["node"].to_numpy()
        return find_disjoint_sets(nodes[left], nodes[right])

    return tiles.groupBy("hub", "tile").applyInArrow(verify_tile, LINKS_SCHEMA)


def _encode_shingles(texts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Pack each shingle's dictionary code (upper 32 bits) with its text index (lower 32 bits)."""
    words = split_words(texts, lower=True)
    columns, counts = _shingle_columns(words, words.codes + 1, width)
    shingle_ids = next(columns)
    for column in columns:
        extended_prefixes = pa.array(shingle_ids.astype(np.int64) << 32 | column)
        shingle_ids = extended_prefixes.dictionary_encode().indices.to_numpy()
    return shingle_ids.astype(np.int64) << 32 | lengths_to_run_ids(counts)


def _count_pairwise_intersections(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared shingle count for each pair of different texts, and each text's set size.

    Counts are exact because shingles are dictionary-encoded rather than hashed.
    """
    shingle_ids, text_indices = np.divmod(
        sorted_distinct(_encode_shingles(texts, width)), 1 << 32
    )
    sizes = np.bincount(text_indices, minlength=len(texts))

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    text_indices = text_indices[shared_mask]
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_BATCH):
        block = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        incidence_matrix = np.zeros(
            (len(texts), columns[block][-1] - start + 1), np.float32
        )
        incidence_matrix[text_indices[block], columns[block] - start] = 1
        intersections += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    return intersections, sizes
