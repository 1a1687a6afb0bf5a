"""Test the streaming BPE encoder and decoder against the ``tokenizers`` library."""

import json
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outlay.llm import vocabulary
from outlay.llm.bpe import decode_documents, encode_and_decode, encode_documents
from outlay.llm.transducer import MergeTable, StreamDecoder, StreamEncoder
from outlay.llm.vocabulary import MemoizedEncoder, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c'.,!?1<|é😀",
    *(
        "  ",
        "'s",
        "'ll",
        "re",
        "the",
        " a",
        "<|endoftext|>",
        "endoftext|>",
        "a" * 30,
        " " * 30,
    ),
    *("'" * 30, "7" * 30),
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
deterministic_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def definition():
    return json.loads(read_tokenizer())


@pytest.fixture(scope="module")
def table(definition):
    return MergeTable(definition)


@pytest.fixture(scope="module")
def encoder(table):
    return StreamEncoder(table)


@pytest.fixture(scope="module")
def decoder(table):
    return StreamDecoder(table)


def chunks(items, size):
    return [items[start : start + size] for start in range(0, len(items), size)]


def with_merges(definition, merges):
    """Return a copy of the byte-level tokenizer definition with the given merge list."""
    symbols = [token for token in definition["model"]["vocab"] if len(token) == 1]
    tokens = symbols + [left + right for left, right in merges]
    model = {
        "type": "BPE",
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": merges,
    }
    return definition | {"model": model, "added_tokens": []}


@deterministic_settings
@given(text=texts, size=st.integers(1, 9))
def test_encoding_is_independent_of_chunk_boundaries(encoder, library_ids, text, size):
    ids = [token for chunk in chunks(text, size) for token in encoder.feed(chunk)]
    assert ids + encoder.feed("", final=True) == library_ids(text)


@deterministic_settings
@given(batch=st.lists(texts, max_size=5))
def test_memoized_segment_encoding_matches_library(definition, library_ids, batch):
    memoized = MemoizedEncoder(definition, lambda segments: map(library_ids, segments))
    ids, offsets = memoized(pa.array(batch, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(library_ids, batch)
    )


def test_full_cache_does_not_change_token_ids(
    definition, encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MEMORY_BYTES", 2000)
    memoized = MemoizedEncoder(
        definition, lambda segments: map(encoder.encode, segments)
    )
    for seed in range(5):
        text = random_text(random.Random(seed), 500)
        assert memoized(pa.array([text]))[0].tolist() == library_ids(text)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoins", "0123456789", "-=", " \n", "日本語é"]
)
def test_encodes_long_word_in_bounded_memory(table, library_ids, alphabet):
    text = "".join(random.Random(7).choices(alphabet, k=20_000))
    stream_encoder = StreamEncoder(table)
    ids = []
    for chunk in chunks(text, 37):
        ids += stream_encoder.feed(chunk)
        assert stream_encoder.held < 4 * table.lookahead
    assert ids + stream_encoder.feed("", final=True) == library_ids(text)


def test_appended_text_only_changes_tokens_within_lookahead(definition):
    rng = random.Random(8)
    for _ in range(30):
        tokens, merges = list("abc"), []
        while len(merges) < 8:
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append([left, right])
        table = MergeTable(with_merges(definition, merges))
        for _, suffix in product(range(40), tokens):
            text = "".join(rng.choices(tokens, k=25)).encode()
            stable_prefix = table.merged(text)
            buffered_bytes = 0
            while stable_prefix and buffered_bytes < table.lookahead:
                buffered_bytes += len(table.spellings[stable_prefix.pop()])
            assert (
                table.merged(text + suffix.encode())[: len(stable_prefix)]
                == stable_prefix
            )


def test_merge_chain_lookahead_depends_on_merge_order(definition):
    chain = [list(pair) for pair in pairwise("abcdefg")]
    assert MergeTable(with_merges(definition, chain[::-1])).lookahead == 6
    assert MergeTable(with_merges(definition, chain)).lookahead == 1
    with pytest.raises(ValueError, match="earlier ones"):
        MergeTable(with_merges(definition, [["ab", "c"], ["a", "b"]]))


@deterministic_settings
@given(
    ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)), size=st.integers(1, 4)
)
def test_decoding_arbitrary_ids_matches_library(decoder, tokenizer, ids, size):
    assert decoder.decode(chunks(ids, size)) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_dataframe_encode_decode_round_trip(spark, library_ids):
    rows = (
        assign_doc_ids([*EDGE_CASE_TEXTS, random_text(random.Random(9), 50_000, "de")])
        + [(None, "x")] * 2
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    for decoded_df in (
        encode_and_decode(docs_df),
        decode_documents(encode_documents(docs_df)),
    ):
        assert decoded_df.columns == docs_df.columns
        result = decoded_df.select("doc_id", "text", "ids", "decoded").collect()
        assert result == [
            (doc_id, text, library_ids(text), text or "") for doc_id, text in rows
        ]


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 10**12],)], "ids array<bigint>"
    )
    assert [row.decoded for row in decode_documents(encoded_df).collect()] == ["", "a"]
