"""Hashing and indexing utilities for ragged arrays: variable-length lists stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """Create a zero-copy view of an Arrow column's bytes as ``dtype``. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per list. ``terms`` must have one entry for each value."""
        return np.diff(np.cumulative_sum(terms, include_initial=True)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Concatenate each group of consecutive lists. ``group_offsets`` gives the group boundaries as list indices."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An item over the limit gets its own slice."""
    prefix_sums, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def random_uint64(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return the pseudo-random 64-bit value at zero-based ``index`` in each seed's SplitMix64 sequence."""
    return mix64(seeds + (index + 1) * GOLDEN % 2**64)


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each position, including one past the end, padding with zeros."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values) + 1, "<u8", padded, strides=(values.itemsize,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each span of ``data``."""
    sliding_words = sliding_uint64(data)
    hashes = (
        mix64(sliding_words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_words = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, num_extra_words)
    byte_offsets = 8 * concat_ranges(1, num_extra_words)
    words = (
        sliding_words[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(words) + byte_offsets.astype(np.uint64) * GOLDEN),
    )
    return mix64(hashes)
