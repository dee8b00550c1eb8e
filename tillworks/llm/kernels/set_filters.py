"""Set similarity join filters that prune pairs below a Jaccard threshold, with no false negatives.

The prefix, length and positional filters are from PPJoin (Xiao, Wang, Lin and Yu, 2008); the bitmap filter is from
Sandes, Teodoro and Melo (2020). All sets must be sorted in the same global order, ideally with rare values first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillworks.llm.kernels.arrays import (
    Ragged,
    bounded_slices,
    changes,
    sizes_to_offsets,
    concat_ranges,
)

_BITMAP_WIDTHS = np.array([1, 2, 4, 8, 16])
_VALUES_PER_BITMAP_WORD = 72
_PAIRS_PER_BATCH = 1 << 17


def extract_prefixes(sets: Ragged, threshold: Fraction) -> Ragged:
    """Return each set's prefix, sized so that similar sets must share a prefix value. Sets must be non-empty."""
    min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = sets.sizes - min_overlap + 1
    return Ragged(
        sets.values[concat_ranges(sets.offsets[:-1], prefix_sizes)],
        sizes_to_offsets(prefix_sizes),
    )


def build_bitmaps(sets: Ragged) -> Ragged:
    """Build a bitmap of 1 to 16 words per set, in which each value toggles one bit. Larger sets get more words."""
    widths = _BITMAP_WIDTHS.take(
        np.searchsorted(_BITMAP_WIDTHS * _VALUES_PER_BITMAP_WORD, sets.sizes),
        mode="clip",
    )
    offsets = sizes_to_offsets(widths)
    set_ids = sets.owners
    words = np.zeros(offsets[-1], np.uint64)
    word_indices = offsets[set_ids] + (
        (sets.values >> 60).view(np.int64) & widths[set_ids] - 1
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (sets.values >> 54 & 63))
    return Ragged(words, offsets)


def candidate_pairs(
    tokens: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    bitmaps: Ragged,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of prefix entry pairs that share a token and pass the length, positional and 64-bit bitmap filters.

    Entries must be sorted by token, then by set size. A pair's overlap is at most the number of values from its first
    shared value onward, which gives an upper bound on the sum of the two set sizes.
    """
    size_sum_limit = (
        (sizes - positions)
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
    )
    group_keys = np.cumsum(changes(tokens)) << 42
    ends = np.searchsorted(
        group_keys + sizes, group_keys + np.maximum(size_sum_limit - sizes, 0), "right"
    )
    pair_counts = np.maximum(ends - np.arange(len(tokens)) - 1, 0)
    folded = np.bitwise_xor.reduceat(bitmaps.values, bitmaps.offsets[:-1])

    for batch in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        entries = np.arange(batch.start, batch.stop)
        smaller = np.repeat(entries, pair_counts[batch])
        larger = concat_ranges(entries + 1, pair_counts[batch])
        size_sums = sizes[smaller] + sizes[larger]
        within_bound = _within_hamming_bound(
            np.bitwise_count(folded[smaller] ^ folded[larger]), size_sums, threshold
        )
        passed = within_bound & (size_sums <= size_sum_limit[larger])
        yield smaller[passed], larger[passed]


def passes_bitmap_filter(
    smaller: np.ndarray,
    larger: np.ndarray,
    sizes: np.ndarray,
    bitmaps: Ragged,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether each pair passes the bitmap filter at the full width of the smaller set's bitmap."""
    narrow = bitmaps.sizes[smaller]
    wide = bitmaps.sizes[larger]
    differences = Ragged(
        bitmaps.values[concat_ranges(bitmaps.offsets[smaller], narrow)],
        sizes_to_offsets(narrow),
    )
    fold_indices = np.repeat(differences.offsets[:-1], wide) + (
        concat_ranges(0, wide) & np.repeat(narrow - 1, wide)
    )
    np.bitwise_xor.at(
        differences.values,
        fold_indices,
        bitmaps.values[concat_ranges(bitmaps.offsets[larger], wide)],
    )
    distances = differences.sums(np.bitwise_count(differences.values).astype(np.int64))
    return _within_hamming_bound(distances, sizes[smaller] + sizes[larger], threshold)


def _within_hamming_bound(
    distances: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    numerator = threshold.numerator
    denominator = threshold.denominator
    return distances * np.int64(denominator + numerator) <= size_sums * (
        denominator - numerator
    )
