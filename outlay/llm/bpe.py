"""Byte-pair encoding and decoding of document DataFrames using the streaming transducer.

No shuffle is needed. Only the tokenizer file is broadcast, and each worker compiles it once.
All three operators preserve every row and column, except that output columns replace any of the
same name.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.llm.arrays import build_list_array
from outlay.llm.tasks import document_text, with_computed_columns
from outlay.llm.transducer import MergeTable, StreamDecoder, StreamEncoder
from outlay.llm.vocabulary import MemoizedEncoder, read_tokenizer

_IDS_PER_CHUNK = 8192


def encode_documents(
    docs_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, which is empty for null or empty text.

    No special tokens are added, but any that appear literally in the text map to their ids.
    """
    tokenizer = _broadcast_tokenizer(docs_df, tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(tokenizer.value).encode(texts)]

    return with_computed_columns(
        docs_df, document_text(), encode_batch, "ids array<int>"
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    tokenizer = _broadcast_tokenizer(encoded_df, tokenizer_file)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [_get_codec(tokenizer.value).decode(ids)]

    ids = F.coalesce(F.col("ids").cast("array<bigint>"), F.array())
    return with_computed_columns(encoded_df, ids, decode_batch, "decoded string")


def encode_and_decode(
    docs_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add both ``ids`` and the round-tripped ``decoded`` text in one pass."""
    tokenizer = _broadcast_tokenizer(docs_df, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(tokenizer.value)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_computed_columns(
        docs_df, document_text(), round_trip_batch, "ids array<int>, decoded string"
    )


def _broadcast_tokenizer(docs_df: DataFrame, tokenizer_file: str | None) -> Broadcast:
    tokenizer = read_tokenizer(tokenizer_file)
    _get_codec(
        tokenizer
    )  # Fail fast on the driver, not in every task, if the file is unsupported.
    return docs_df.sparkSession.sparkContext.broadcast(tokenizer)


class _Codec:
    """Applies a tokenizer's encoder and decoder to Arrow columns."""

    def __init__(self, tokenizer: str):
        definition = json.loads(tokenizer)
        merge_table = MergeTable(definition)
        stream_encoder = StreamEncoder(merge_table)
        self._encoder = MemoizedEncoder(
            definition, lambda texts: map(stream_encoder.encode, texts)
        )
        self._decoder = StreamDecoder(merge_table)

    def encode(self, texts: pa.Array) -> pa.Array:
        return build_list_array(*self._encoder(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        documents = np.split(ids, id_lists.value_lengths().to_numpy().cumsum()[:-1])
        return pa.array(map(self._text_of, documents), pa.string())

    def _text_of(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), _IDS_PER_CHUNK)
        return self._decoder.decode(
            ids[start : start + _IDS_PER_CHUNK] for start in starts
        )


@lru_cache(maxsize=1)
def _get_codec(tokenizer: str) -> _Codec:
    return _Codec(tokenizer)
