"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and compressing them together prevents random access.
A shared dictionary gives both good compression and random access. A store is a directory with:

- ``dictionary.zdict``, trained on serialized id arrays;
- ``shards/*.bin``: a magic number, the dictionary's SHA-256, then one frame per document;
- ``index``, a Parquet table with each document's file, byte offset, length and token count;
- ``shard_starts``, a Parquet table with the number of tokens before each shard;
- ``manifest.json``, written last so that an incomplete store cannot be opened.

Each task attempt writes its own file, and Spark commits the index rows of only one attempt.
Orphaned files from lost executors are therefore never read.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outlay.errors import OutputFolderError
from outlay.llm.arrays import (
    slice_by_weight,
    bytes_to_array,
    build_list_array,
    lengths_to_offsets,
)
from outlay.llm.sampling import sampling_threshold, lot
from outlay.llm.tasks import SLICE_SIZE, select_id_and_text, ship_library, slice_batches
from outlay.llm.vocabulary import MemoizedEncoder, read_tokenizer
from outlay.operators.ranking import sum_before
from outlay.sources.files import SharedPath

MAGIC = b"TOKZSTD1"
_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, length bigint, n_tokens bigint,"
    " start_in_shard bigint"
)
_SHARD_STARTS_SCHEMA = "shard int, shard_start bigint"


@dataclass(frozen=True)
class CompressionConfig:
    """Dictionary size, zstandard compression level and training sample limits.

    The dictionary is meant for short documents, so it is trained on at most ``sample_documents``
    complete texts of at most ``sample_text_bytes`` each.
    """

    dictionary_bytes: int = 112_640
    level: int = 3
    sample_documents: int = 3000
    sample_text_bytes: int = 4096


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read a store and identify the tokenizer that produced it."""

    dictionary_sha256: str
    tokenizer_sha256: str
    id_type: str
    end_id: int

    @property
    def header(self) -> bytes:
        return MAGIC + bytes.fromhex(self.dictionary_sha256)


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> "TokenStore":
    """Tokenize each full text, append ``end_id`` and store the ids in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all stored, ordered by text hash. Other columns are ignored. An empty input
    produces an empty store. ``path`` must not already exist.
    """
    spark = docs.sparkSession
    store_dir = SharedPath(spark, path)
    if store_dir.exists():
        raise OutputFolderError(f"{path} already exists")
    texts = select_id_and_text(docs)
    tokenizer = read_tokenizer(tokenizer_file)
    serializer = _get_serializer(tokenizer, end_id)
    dictionary = _train_dictionary(texts, serializer, compression)
    digests = (
        sha256(content).hexdigest() for content in (dictionary, tokenizer.encode())
    )
    manifest = Manifest(*digests, serializer.id_type, end_id)
    (store_dir / "dictionary.zdict").create(dictionary)

    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    uri = to_arrow_uri(store_dir.uri())
    writer = _ShardWriter(
        uri, manifest, dictionary, compression.level, broadcast_tokenizer
    )
    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text"))
    sorted_texts.mapInArrow(writer.write, _INDEX_SCHEMA).write.parquet(f"{path}/index")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    starts = shard_totals.select(
        "shard", sum_before("tokens", [], "shard").alias("shard_start")
    )
    starts.write.parquet(f"{path}/shard_starts")
    (store_dir / "manifest.json").create(json.dumps(asdict(manifest), indent=2))
    return TokenStore(spark, path)


class TokenStore:
    """Reads a completed store, validating its dictionary, shard headers and frame checksums."""

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        store_dir = SharedPath(spark, path)
        if not (store_dir / "manifest.json").exists():
            raise OutputFolderError(f"{path} holds no finished token store")
        self.manifest = Manifest(
            **json.loads((store_dir / "manifest.json").read_text())
        )
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
        self._starts = spark.read.schema(_SHARD_STARTS_SCHEMA).parquet(
            f"{path}/shard_starts"
        )
        self._uri = to_arrow_uri(store_dir.uri())
        self._dictionary = (store_dir / "dictionary.zdict").read_bytes()
        if sha256(self._dictionary).hexdigest() != self.manifest.dictionary_sha256:
            raise OutputFolderError(
                f"The dictionary of {path} is not the one it was written with"
            )

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``where`` filters the index, e.g. ``"doc_id IN (3, 8)"``, and only matching frames are read.
        If ``packed`` is set, ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        filtered_index = self.index.filter(where).join(self._starts, "shard")
        # Index rows are far smaller than their frames, so their size must not set the task count.
        by_shard = filtered_index.repartitionById(max(self._starts.count(), 1), "shard")
        reader = _ShardReader(self._uri, self.manifest, self._dictionary, packed)
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            reader.read, schema
        )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for use in tasks: PyArrow expects ``s3`` instead of ``s3a``/``s3n``."""
    return re.sub(r"^s3[an]:", "s3:", hadoop_uri)


class _Serializer:
    """Tokenizes texts into id arrays, using two bytes per id if the vocabulary allows."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encoder = MemoizedEncoder(json.loads(definition), self._encode)
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"

    def _encode(self, segments: list[str]) -> Iterator[list[int]]:
        for segment in segments:
            yield self._tokenizer.encode(segment, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        ids, offsets = self._encoder(texts)
        with_eos = np.insert(ids, offsets[1:], self._end_id).astype(self.id_type)
        return [
            with_eos[start:end]
            for start, end in pairwise(offsets + np.arange(len(offsets)))
        ]


@lru_cache(maxsize=1)
def _get_serializer(definition: str, end_id: int) -> _Serializer:
    return _Serializer(definition, end_id)


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, config: CompressionConfig
) -> bytes:
    short_texts = texts.filter(
        F.octet_length("text").between(1, config.sample_text_bytes)
    )
    sampled = short_texts.filter(
        lot() < sampling_threshold(config.sample_documents, texts.count())
    )
    rows = sampled.orderBy(lot()).limit(config.sample_documents).collect()
    samples = [
        ids.tobytes()
        for ids in serializer(pa.array([r.text for r in rows], pa.string()))
    ]
    try:
        dictionary = zstandard.train_dictionary(
            config.dictionary_bytes, samples, k=256, d=6, level=config.level
        )
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw content dictionary, which zstandard accepts.
        return b"".join(samples)[: config.dictionary_bytes]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    manifest: Manifest
    dictionary: bytes
    level: int
    tokenizer: Broadcast

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one partition's documents to a new shard file and yield their index rows."""
        if (first_batch := next(batches, None)) is None:
            return
        serializer = _get_serializer(self.tokenizer.value, self.manifest.end_id)
        compressor = zstandard.ZstdCompressor(
            level=self.level,
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        shard = TaskContext.get().partitionId()
        shard_path = f"shards/{shard:06d}-{uuid4().hex[:12]}.bin"
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/{shard_path}") as file:
            byte_offset, token_offset = file.write(self.manifest.header), 0
            for batch in slice_batches(chain([first_batch], batches)):
                documents = serializer(batch["text"])
                frames = [compressor.compress(ids) for ids in documents]
                lengths, counts = (
                    np.array(list(map(len, items))) for items in (frames, documents)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "file": pa.repeat(shard_path, len(batch)),
                        "offset": byte_offset + lengths_to_offsets(lengths)[:-1],
                        "length": lengths,
                        "n_tokens": counts,
                        "start_in_shard": token_offset
                        + lengths_to_offsets(counts)[:-1],
                    }
                )
                byte_offset += file.write(b"".join(frames))
                token_offset += counts.sum()


@dataclass(frozen=True)
class _ShardReader:
    uri: str
    manifest: Manifest
    dictionary: bytes
    packed: bool

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the documents for the given index rows, fetching adjacent frames in one request."""
        fs, root = FileSystem.from_uri(self.uri)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for batch in chain.from_iterable(map(_group_adjacent_frames, batches)):
            offsets = lengths_to_offsets(batch["length"].to_numpy())
            with fs.open_input_file(f"{root}/{batch['file'][0]}") as file:
                if file.read(len(self.manifest.header)) != self.manifest.header:
                    raise OutputFolderError(
                        f"{batch['file'][0]} belongs to another dictionary"
                    )
                data = file.read_at(offsets[-1], batch["offset"][0].as_py())
            frames = (
                decompressor.decompress(data[start:end])
                for start, end in pairwise(offsets)
            )
            yield self._documents(
                batch, [np.frombuffer(f, self.manifest.id_type) for f in frames]
            )

    def _documents(
        self, batch: pa.RecordBatch, documents: list[np.ndarray]
    ) -> pa.RecordBatch:
        counts = np.array([len(ids) for ids in documents])
        ids = np.concatenate(documents).astype("<i4")
        offsets = lengths_to_offsets(counts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["shard_start"].to_numpy()
                + batch["start_in_shard"].to_numpy(),
                "n_tokens": counts,
                "ids": (
                    bytes_to_array(ids, 4 * offsets).cast(pa.binary())
                    if self.packed
                    else build_list_array(ids, offsets)
                ),
            }
        )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    shard, offset, length, n_tokens = (
        index[name].to_numpy() for name in ("shard", "offset", "length", "n_tokens")
    )
    is_boundary = (shard[1:] != shard[:-1]) | (offset[1:] != offset[:-1] + length[:-1])
    for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(index)]):
        for row_slice in slice_by_weight(4 * n_tokens[start:end], SLICE_SIZE):
            yield index[start:end][row_slice]
