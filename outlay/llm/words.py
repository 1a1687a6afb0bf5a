"""Vectorized word tokenization for batches of texts, with dictionary encoding and hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from outlay.llm.arrays import (
    bytes_to_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, concatenated in order.

    Word ``i`` is ``vocabulary[codes[i]]``. Text ``t`` spans the words from ``bounds[t]`` to
    ``bounds[t + 1]``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit word hashes, deterministic across tasks."""
        digests = b"".join(
            map(xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(self.codes, axis=1)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    lower: bool = False,
) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``; ``lower`` lowercases only A to Z."""
    data, offsets = flatten_strings(texts)
    if lower:
        data = data.lower()
    word_offsets, bounds = _find_word_boundaries(data, offsets, separators)
    encoded = bytes_to_array(
        data.translate(None, separators), word_offsets
    ).dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, bounds)


def _find_word_boundaries(
    data: bytes, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, ...]:
    """Return word offsets after separator removal, and the index of each text's first word."""
    in_word = data.translate(bytes(code not in separators for code in range(256)))
    in_word = np.frombuffer(in_word, bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) - word_starts + 1
    return lengths_to_offsets(lengths), np.searchsorted(word_starts, offsets)
