"""Streaming byte-pair encoding (BPE) and decoding with memory use independent of text length.

Future input can change only a bounded suffix of the preceding tokens, and the bound follows from
the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore buffers that many bytes and emits every token before them.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from outlay.llm.arrays import flatten_strings
from outlay.llm.vocabulary import is_plain_byte_level

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}
# The pre-tokenizer looks ahead at most this many characters to decide where a piece ends.
_PRETOKENIZER_LOOKAHEAD = 2


class MergeTable:
    """The vocabulary, ranked merges and required lookahead of a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_config: dict):
        model = tokenizer_config["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain byte-pair models can be streamed")
        if not is_plain_byte_level(tokenizer_config):
            raise ValueError("Only plain byte-level tokenizers can be streamed")
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.byte_ids = [
            vocab[symbol] for symbol in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self.added = {
            token["content"]: token["id"] for token in tokenizer_config["added_tokens"]
        }
        self.spellings = [b""] * (max((vocab | self.added).values()) + 1)
        for token, token_id in (vocab | self.added).items():
            self.spellings[token_id] = (
                token.encode()
                if token in self.added
                else bytes(map(_CHAR_TO_BYTE.get, token))
            )
        # Indexed by left id, then right id. The last entry is the sentinel -1, which never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(self.spellings) + 1)]
        for rank, (left, right, _) in enumerate(self.merges):
            self._ranks[left][right] = rank
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on the trailing bytes whose tokens further input can change.

        Merges apply in rank order. Each can extend the affected suffix by one token, its left
        operand, and only if its right operand is at the suffix boundary. ``max_reach`` holds the
        farthest the boundary can have moved with a given token at it.
        """
        max_reach = dict.fromkeys(self.byte_ids, 0)
        for left, right, merged in self.merges:
            if left not in max_reach or right not in max_reach or merged in max_reach:
                raise ValueError(
                    "Every merge must make a new token out of earlier ones"
                )
            new_reach = max_reach[right] + len(self.spellings[left])
            max_reach[left] = max_reach[merged] = max(max_reach[left], new_reach)
        return max(max_reach.values())

    def merged(self, data: bytes) -> list[int]:
        """Tokenize a bounded byte sequence, merging the lowest rank first and leftmost on ties."""
        ranks, no_merge = self._ranks, len(self.merges)
        tokens = [-1, *map(self.byte_ids.__getitem__, data), -1]
        pair_ranks = [
            ranks[left].get(right, no_merge) for left, right in pairwise(tokens)
        ]
        while (rank := min(pair_ranks)) != no_merge:
            index = pair_ranks.index(rank)
            tokens[index] = token = self.merges[rank][2]
            del tokens[index + 1], pair_ranks[index]
            pair_ranks[index - 1] = ranks[tokens[index - 1]].get(token, no_merge)
            pair_ranks[index] = ranks[token].get(tokens[index + 1], no_merge)
        return tokens[1:-1]


class StreamEncoder:
    """Incrementally encodes text, producing the same token ids regardless of chunk boundaries.

    Between chunks it buffers a few characters whose pre-tokenization may still change, and the
    bytes of one incomplete piece, at most twice the lookahead plus the longest token.
    """

    def __init__(self, table: MergeTable):
        self._table = table
        self._splitter = ByteLevel(add_prefix_space=False)
        added_tokens = sorted(table.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._unsettled_length = (
            max(map(len, added_tokens), default=0) + _PRETOKENIZER_LOOKAHEAD
        )
        self._window = 2 * table.lookahead + max(map(len, table.spellings))
        self._text = ""
        self._bytes = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes that have not been emitted yet."""
        return len(self._text) + len(self._bytes)

    def encode(self, text: str) -> list[int]:
        """Encode a complete text into token ids."""
        return self.feed(text, final=True)

    def feed(self, chunk: str, final: bool = False) -> list[int]:
        """Consume a chunk one window at a time and return the ids later input cannot change."""
        ids = []
        for start in range(0, len(chunk) + 1, self._window):
            end = start + self._window
            ids += self._step(chunk[start:end], final and end > len(chunk))
        return ids

    def _step(self, chunk: str, final: bool) -> list[int]:
        text, ids, consumed = self._text + chunk, [], 0
        stable_end = len(text) if final else len(text) - self._unsettled_length
        for piece, added_id in self._pieces(text):
            if consumed + len(piece) > stable_end:
                # Pass a long piece's prefix to BPE early, keeping enough to preserve the split.
                safe_length = stable_end - consumed - _PRETOKENIZER_LOOKAHEAD
                if added_id is None and safe_length > 0:
                    ids += self._stable_tokens(piece[:safe_length], piece_ends=False)
                    consumed += safe_length
                break
            ids += (
                self._stable_tokens(piece, piece_ends=True)
                if added_id is None
                else [added_id]
            )
            consumed += len(piece)
        self._text = text[consumed:]
        return ids

    def _pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Yield pre-tokenized pieces, which no merge crosses, with their added-token id or None."""
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                yield part, self._table.added[part]
            else:
                for _, (start, end) in self._splitter.pre_tokenize_str(part):
                    yield part[start:end], None

    def _stable_tokens(self, text: str, piece_ends: bool) -> list[int]:
        data = self._bytes = self._bytes + text.encode()
        if not piece_ends and len(data) < self._window:
            return []
        tokens, num_buffered = self._table.merged(data), 0
        while not piece_ends and num_buffered < self._table.lookahead:
            num_buffered += len(self._table.spellings[tokens.pop()])
        self._bytes = data[len(data) - num_buffered :]
        return tokens


class StreamDecoder:
    """Incrementally decodes token ids, buffering at most one incomplete UTF-8 character.

    Invalid UTF-8 is replaced with U+FFFD. Out-of-vocabulary ids are skipped.
    """

    def __init__(self, table: MergeTable):
        self._spellings = pa.array([*table.spellings, b""], pa.large_binary())
        self._unknown = len(table.spellings)
        self._unfinished = b""

    def decode(self, chunks: Iterable[Sequence[int]]) -> str:
        """Decode a complete stream of token id chunks into text."""
        return "".join(map(self.feed, chunks)) + self.finish()

    def feed(self, ids: Sequence[int]) -> str:
        """Consume token ids and return the characters that they complete."""
        clipped_ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), self._unknown
        )
        data = self._unfinished + flatten_strings(self._spellings.take(clipped_ids))[0]
        complete_length = len(data) - _incomplete_utf8_length(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for a truncated character."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


def _incomplete_utf8_length(data: bytes) -> int:
    """Return the number of trailing bytes that belong to an incomplete UTF-8 character."""
    for length, byte in enumerate(reversed(data[-3:]), start=1):
        if not 0x80 <= byte < 0xC0:
            expected_length = 1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
            return length if length < expected_length else 0
    return 0
