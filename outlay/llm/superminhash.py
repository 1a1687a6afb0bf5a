"""SuperMinHash signatures (Ertl, "SuperMinHash", 2017) and LSH banding.

Each set element generates a random permutation of the signature's slots and, for the slot of rank
``j``, a candidate value between ``j`` and ``j + 1``. Each slot keeps its minimum. An element uses
each rank only once, so slots are distributed more evenly than with independent hashes, and the
fraction of matching slots estimates Jaccard similarity with as little as half MinHash's variance.
"""

import math
from dataclasses import dataclass

import numpy as np

from outlay.llm.arrays import (
    GOLDEN_GAMMA,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENTS_PER_BATCH = 4096
_BAND_AGREEMENT = 0.3
_MAX_ROWS_PER_BAND = 16


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one row of ``num_slots`` values for each of the concatenated sets of 64-bit hashes.

    Each value holds its rank in the upper 32 bits and a random fraction in the lower 32 bits.
    """
    signatures = np.full((len(sizes), num_slots), EMPTY_SLOT)
    # Batch sets of similar size together, since they terminate at similar ranks.
    by_size = np.argsort(sizes)
    elements = elements[
        concat_ranges(lengths_to_offsets(sizes)[by_size], sizes[by_size])
    ]
    set_ids = np.repeat(by_size, sizes[by_size])
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        _update_signatures(signatures, elements[batch], set_ids[batch])
    return signatures


def _update_signatures(
    signatures: np.ndarray, seeds: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``signatures`` in place with a vectorized Fisher-Yates shuffle per element.

    Each set stops early once none of its slots can decrease.
    """
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(seeds)
    )
    offsets = np.arange(len(seeds)) * num_slots
    active_sets = np.unique(set_ids)
    for rank in range(num_slots):
        can_improve = signatures[active_sets].max(axis=1) >> 32 >= rank
        if not can_improve.all():
            active_sets = active_sets[can_improve]
            if not len(active_sets):
                return
            is_active = np.isin(set_ids, active_sets)
            seeds = seeds[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
        seeds = seeds + GOLDEN_GAMMA
        draws = mix64(seeds)
        swap_indices = (
            offsets + rank + ((draws >> 32) * (num_slots - rank) >> 32).view(np.int64)
        )
        slot_ids = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slot_ids,
            draws & 0xFFFFFFFF | rank << 32,
        )


@dataclass(frozen=True)
class Banding:
    """An LSH layout of ``bands`` bands of ``rows`` slots. Sets matching on a band are compared."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Choose enough bands to stay within ``false_negative_rate`` for pairs at ``threshold``."""
        if threshold == 1:
            return cls(1, _MAX_ROWS_PER_BAND)
        rows = min(
            max(int(math.log(_BAND_AGREEMENT, threshold)), 1), _MAX_ROWS_PER_BAND
        )
        return cls(math.ceil(math.log(false_negative_rate, 1 - threshold**rows)), rows)

    def buckets(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one column per band."""
        slots = compute_signatures(elements, sizes, self.bands * self.rows).reshape(
            -1, self.rows
        )
        keys = hash_columns(slots.T).view(np.int64).reshape(-1, self.bands)
        return keys ^ np.arange(self.bands)
