"""SuperMinHash signatures (Ertl, 2017) and their LSH band keys.

Each element of a set generates its own permutation of the signature slots and assigns the j-th slot a candidate value
between j and j + 1; each slot keeps its minimum. As with MinHash, two sets match in a slot with probability equal to
their Jaccard similarity. Because no element has the same rank in two slots, the minima are spread more evenly across
elements, which reduces the variance by up to half.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm.kernels.arrays import Ragged, random_uint64, mix64

_UNFILLED = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set. Each value packs a rank and a 48-bit fraction.

    All elements advance their Fisher-Yates shuffles in lockstep. A set is finished as soon as all of its slots are
    filled, because any later candidate has a higher rank.
    """
    if not 0 < num_slots < 1 << 64 - _FRACTION_BITS:
        raise ValueError(f"A signature cannot have {num_slots} slots.")
    minima = np.full((len(sets.sizes), num_slots), _UNFILLED)
    elements, set_ids = sets.values, sets.owners

    def update_slots(rank: int, slots: np.ndarray, draws: np.ndarray) -> np.ndarray:
        np.minimum.at(
            minima.ravel(),
            set_ids * num_slots + slots,
            draws >> 64 - _FRACTION_BITS | rank << _FRACTION_BITS,
        )
        active_sets = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        unfinished = np.zeros(len(minima), bool)
        unfinished[active_sets] = minima[active_sets].max(axis=1) == _UNFILLED
        return unfinished[set_ids]

    draws = random_uint64(elements, 0)
    slots = _place(draws, 0, num_slots)
    active = update_slots(0, slots, draws)
    elements, set_ids = elements[active], set_ids[active]

    # Large sets are finished by now, so permutations are only materialized for the elements of small sets.
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    permutations[offsets + slots[active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        draws = random_uint64(elements, rank)
        swap_indices = offsets + _place(draws, rank, num_slots)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        active = update_slots(rank, slots, draws)
        elements, set_ids, offsets = elements[active], set_ids[active], offsets[active]
    return minima


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal bands and hash each band to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(mix64(keys) + values)
    return keys.view(np.int64)


def _place(draws: np.ndarray, rank: int, num_slots: int) -> np.ndarray:
    return rank + ((draws & 0xFFFFFFFF) * (num_slots - rank) >> 32).view(np.int64)
