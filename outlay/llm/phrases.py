"""Phrase and proximity search in the positional postings of one index segment."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from outlay.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

_CANDIDATES_PER_BATCH = 1 << 19
_INFINITE_DISTANCE = 1 << 30


@dataclass(frozen=True)
class Postings:
    """Posting lists: sorted ``positions`` concatenated in term id order, with per-term counts."""

    positions: np.ndarray
    counts: np.ndarray

    @classmethod
    def invert(cls, term_ids: np.ndarray) -> "Postings":
        """Build posting lists from a sequence of term ids, which must be densely numbered."""
        sorted_entries = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        )
        return cls(sorted_entries & 0xFFFFFFFF, np.bincount(term_ids))

    @classmethod
    def from_gaps(cls, gaps: np.ndarray, counts: np.ndarray) -> "Postings":
        prefix_sums = lengths_to_offsets(gaps)
        return cls(
            prefix_sums[1:]
            - np.repeat(prefix_sums[lengths_to_offsets(counts)[:-1]], counts),
            counts,
        )

    def gaps(self) -> np.ndarray:
        """Delta-encode each term's positions for better compression, keeping the first absolute."""
        gaps = np.diff(self.positions, prepend=0)
        term_starts = self.offsets[:-1]
        gaps[term_starts] = self.positions[term_starts]
        return gaps.astype(np.int32)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @cached_property
    def _entries(self) -> np.ndarray:
        """Sorted (term id, position) pairs packed into integers, with a sentinel at each end."""
        return np.concatenate(
            [
                [-1 << 62],
                lengths_to_run_ids(self.counts) << 32 | self.positions,
                [1 << 62],
            ]
        )

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase indices, first positions and last positions of matches, in batches.

        Each row of ``phrases`` holds one phrase's term ids. The terms must occur in order, with at
        most ``slop`` extra words in total. Candidates are generated from each phrase's rarest term,
        in batches of bounded size.
        """
        rarity_order = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = np.take_along_axis(phrases, rarity_order[:, :1], axis=1).ravel()
        for batch in slice_by_weight(self.counts[rarest_terms], _CANDIDATES_PER_BATCH):
            phrase_ids = batch.start + lengths_to_run_ids(
                self.counts[rarest_terms[batch]]
            )
            anchors = self.positions[
                concat_ranges(
                    self.offsets[rarest_terms[batch]], self.counts[rarest_terms[batch]]
                )
            ]
            for term_offsets in rarity_order.T[1:]:
                expected_pos = (
                    anchors + term_offsets[phrase_ids] - rarity_order[phrase_ids, 0]
                )
                has_term = (
                    self._from(
                        phrases[phrase_ids, term_offsets[phrase_ids]],
                        expected_pos - slop,
                    )
                    <= expected_pos + slop
                )
                phrase_ids = phrase_ids[has_term]
                anchors = anchors[has_term]
            first_pos, last_pos = self._tightest_spans(
                phrases[phrase_ids], rarity_order[phrase_ids, 0], anchors
            )
            within_slop = last_pos - first_pos < phrases.shape[1] + slop
            yield phrase_ids[within_slop], first_pos[within_slop], last_pos[within_slop]

    def _tightest_spans(
        self, phrases: np.ndarray, anchor_offsets: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each anchor's minimal span by expanding to the nearest occurrence of each term."""
        first_pos, last_pos = anchors, anchors
        for offset in range(phrases.shape[1]):
            last_pos = np.where(
                offset > anchor_offsets,
                self._from(phrases[:, offset], last_pos + 1),
                last_pos,
            )
        for offset in reversed(range(phrases.shape[1])):
            previous_pos = self._from(phrases[:, offset], first_pos, back=1)
            first_pos = np.where(offset < anchor_offsets, previous_pos, first_pos)
        return first_pos, last_pos

    def _from(
        self, term_ids: np.ndarray, positions: np.ndarray, back: int = 0
    ) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        With ``back=1``, return the last occurrence before that position instead. If there is none,
        return ``_INFINITE_DISTANCE``, negated when searching backwards.
        """
        entries = self._entries[
            self._entries.searchsorted((term_ids << 32) + positions) - back
        ]
        return np.clip(
            entries - (term_ids << 32), -_INFINITE_DISTANCE, _INFINITE_DISTANCE
        )
