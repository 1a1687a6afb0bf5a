"""Test that token stores round-trip losslessly through Spark and direct file reads."""

import random
from pathlib import Path

import numpy as np
import pytest
import zstandard

from outlay.errors import OutputFolderError
from outlay.llm.token_store import MAGIC, TokenStore, to_arrow_uri, write_token_store
from outlay.session import session_settings
from tests.compare import sort_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, random_text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = [random_text(rng, rng.randrange(5, 40)) for _ in range(2000)] + [
        random_text(rng, 300_000)
    ]
    return assign_doc_ids(texts + EDGE_CASE_TEXTS) + [
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(documents(spark, rows), str(path), end_id=2)
    return path


def test_documents_are_stored_contiguously_in_id_order(
    spark, rows, folder, library_ids
):
    expected, start = [], 0
    for doc_id, text in sort_rows(rows):
        token_ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)
    assert sort_rows(TokenStore(spark, str(folder)).read()) == expected
    assert len(list(folder.glob("shards/*.bin"))) > 1


def test_read_filters_documents_by_predicate(spark, rows, folder, library_ids):
    selected_docs = dict(rows[:2000:300])
    result_df = TokenStore(spark, str(folder)).read(
        f"doc_id IN {tuple(selected_docs)}", packed=True
    )
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in result_df.collect()
    } == {doc_id: [*library_ids(text), 2] for doc_id, text in selected_docs.items()}


def test_frames_decompress_independently_and_dictionary_reduces_size(
    spark, rows, folder, library_ids
):
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    text_by_id = dict(rows)
    size_with_dict = 0
    size_without_dict = 0
    for entry in (
        TokenStore(spark, str(folder)).index.filter("n_tokens < 500").collect()
    ):
        with open(folder / entry.file, "rb") as file:
            file.seek(entry.offset)
            token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(
                file.read(entry.length)
            )
        assert np.frombuffer(token_bytes, "<u2").tolist() == [
            *library_ids(text_by_id[entry.doc_id]),
            2,
        ]
        size_with_dict += entry.length
        size_without_dict += len(
            zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
        )
    assert size_with_dict < 0.8 * size_without_dict


def test_token_ids_exceeding_uint16_are_stored_as_uint32(spark, output):
    store = write_token_store(documents(spark, [(1, "a")]), output, end_id=70_000)
    assert store.read().first().ids == [64, 70_000]


def test_rejects_overwrite_and_incomplete_or_corrupt_store(spark, output):
    docs_df = documents(spark, [(1, "some words")])
    store = write_token_store(docs_df, output, end_id=2)
    with pytest.raises(OutputFolderError, match="already exists"):
        write_token_store(docs_df, output, end_id=2)
    with pytest.raises(OutputFolderError, match="no finished"):
        TokenStore(spark, f"{output}/shards")

    (shard,) = Path(output).glob("shards/*.bin")
    shard.with_name("000000-lost.bin").write_bytes(MAGIC)
    assert store.read().count() == 1
    shard.write_bytes(
        shard.read_bytes().replace(store.manifest.header, MAGIC + bytes(32))
    )
    with pytest.raises(Exception, match="another dictionary"):
        store.read().collect()


def test_to_arrow_uri_rewrites_only_hadoop_s3_schemes():
    assert to_arrow_uri("s3a://example/tokens/s3a:") == "s3://example/tokens/s3a:"
    assert to_arrow_uri("hdfs://example:8020/tokens") == "hdfs://example:8020/tokens"
