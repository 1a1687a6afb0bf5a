"""Tokenizer loading and memoized encoding of repeated text segments."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outlay.errors import ConfigurationError
from outlay.llm.arrays import bytes_to_array, flatten_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MEMORY_BYTES = 40 << 20
# UTF-8 leading bytes of control characters and of all whitespace characters.
_MAY_START_WHITE_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_STOPS = b".,;:!?"


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer's JSON, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(tokenizer_file).read_text(encoding="utf-8")


def is_plain_byte_level(tokenizer_config: dict) -> bool:
    """Check that text goes unmodified to a byte-level pre-tokenizer that splits at each word."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config["model"].get("dropout")
        and not any(map(_involves_whitespace, tokenizer_config["added_tokens"]))
    )


def _involves_whitespace(added_token: dict) -> bool:
    options = map(added_token.get, ("lstrip", "rstrip", "single_word"))
    return any(options) or any(map(str.isspace, added_token["content"]))


class MemoizedEncoder:
    """Encodes batches of texts, calling ``encode`` only on segments missing from its cache.

    A byte-level tokenizer splits at the last whitespace before a word and at the punctuation after
    it, so texts can be segmented there. For any other tokenizer a segment is a whole text. The
    cache is bounded in bytes and never affects the result.
    """

    def __init__(
        self, config: dict, encode: Callable[[list[str]], Iterable[Sequence[int]]]
    ):
        self._encode = encode
        self._stretches = self._ids = pa.array([], pa.large_binary())
        self._can_cut = is_plain_byte_level(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._starts_word = ~_build_byte_mask(
            _MAY_START_WHITE_SPACE + bytes(token[0] for token in added_tokens)
        )
        self._is_stop = _build_byte_mask(_STOPS) & ~_build_byte_mask(
            b"".join(added_tokens)
        )
        self._is_letter = _build_byte_mask(ascii_letters.encode())

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            codes = np.frombuffer(data, np.uint8)
            whitespace_idx = np.flatnonzero(
                (codes[:-1] == ord(" ")) | (codes[:-1] == ord("\n"))
            )
            whitespace_idx = whitespace_idx[
                self._starts_word[codes[whitespace_idx + 1]]
            ]
            is_boundary[whitespace_idx] = True
            is_boundary[whitespace_idx[codes[whitespace_idx] == ord("\n")] + 1] = True
            punctuation_idx = np.flatnonzero(
                np.frombuffer(data.translate(self._is_stop), bool)
            )
            is_boundary[
                punctuation_idx[self._is_letter[codes[punctuation_idx - 1]]]
            ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_strings(texts)
        boundaries = self._cuts(data, offsets)
        segments = bytes_to_array(data, boundaries).dictionary_encode()
        ids, ends = flatten_strings(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return (
            np.frombuffer(ids, np.int32),
            ends[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids packed as bytes, encoding and storing cache misses."""
        while self._stretches.nbytes + self._ids.nbytes > MEMORY_BYTES:
            # Evict the newer half, since the segments seen first are likely the most frequent.
            older_half = slice(len(self._ids) // 2)
            self._stretches, self._ids = (
                self._stretches[older_half],
                self._ids[older_half],
            )
        positions = (
            pc.index_in(self._stretches, unique_segments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(unique_segments), -1)
        cache_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = unique_segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._ids) + np.arange(len(misses))
        packed = [
            array("i", ids).tobytes()
            for ids in self._encode(misses.cast("string").to_pylist())
        ]
        self._stretches = pa.concat_arrays([self._stretches, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(packed, pa.large_binary())])
        return self._ids.take(cache_idx)


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.array([code in members for code in range(256)])
