"""A minimal perfect hash of byte strings, as a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.kernels.arrays import (
    Ragged,
    random_uint64,
    hash_spans,
    sizes_to_offsets,
)

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct keys to unique slots 0 to ``n - 1``, using about three bits per key on top of the keys.

    Each level sets a bit for every key that hashes without a collision and passes the colliding keys to the next
    level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = pending = _hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one.")
        levels: list[np.ndarray] = []
        while len(pending):
            width = -(-_BITS_PER_KEY * len(pending) // 64) * 64
            positions = _bit_positions(pending, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            pending = pending[~levels[-1][positions]]
        self._levels = sizes_to_offsets(
            np.array([len(level) for level in levels])
        ).tolist()
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._set_before = sizes_to_offsets(np.bitwise_count(self._words))
        self._keys = keys.take(np.argsort(self._probe(hashes)))

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string, or -1 if the string is not a key."""
        slots = self._probe(_hash_strings(strings))
        return np.where(
            pc.equal(self._keys.take(slots), strings).to_numpy(False), slots, -1
        )

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        for level, (start, end) in enumerate(zip(self._levels, self._levels[1:])):
            positions = start + _bit_positions(hashes[pending], level, end - start)
            word = self._words[positions >> 6]
            bit = np.uint64(1) << (positions & 63).view(np.uint64)
            found = word & bit != 0
            slots[pending[found]] = (
                self._set_before[positions >> 6] + np.bitwise_count(word & bit - 1)
            )[found]
            pending = pending[~found]
        return slots


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data = Ragged.of_binary(strings)
    return hash_spans(data.values, data.offsets[:-1], data.sizes)


def _bit_positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    return (random_uint64(hashes, level) % width).view(np.int64)
