"""Convert texts to sets of words or word shingles, and compute exact Jaccard similarity between the sets.

A word is a run of bytes other than ASCII whitespace, with A to Z lowercased. Words and shingles are represented by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.kernels.arrays import (
    Ragged,
    changes,
    random_uint64,
    hash_spans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

_MATRIX_CELLS = 1 << 21


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that pairs exactly at the threshold are not lost to rounding."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(
            f"The similarity threshold must lie between 0.001 and 1, not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def word_spans(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    data = texts.values
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def words(texts: Ragged) -> Ragged:
    """Return the word hashes of each text, in order."""
    data, (starts, ends) = texts.values, word_spans(texts)
    lowercased = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    return Ragged(
        hash_spans(lowercased, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
    )


def build_shingles(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles. A shorter text yields one, or none if it has no words."""
    word_hashes = words(texts)
    counts = np.where(
        word_hashes.sizes > 0, np.maximum(word_hashes.sizes - width + 1, 1), 0
    )
    starts = concat_ranges(word_hashes.offsets[:-1], counts)
    n_words = np.repeat(word_hashes.sizes, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = mix64(
            hashes
            + word_hashes.values.take(starts + position, mode="clip")
            * (position < n_words)
        )
    return distinct(Ragged(hashes, sizes_to_offsets(counts)))


def distinct(
    lists: Ragged, sort_key: Callable[[np.ndarray], np.ndarray] | None = None
) -> Ragged:
    """Deduplicate each list. If ``sort_key`` is given, sort each list by that key and then by value."""
    encoded = pa.array(lists.values).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    if sort_key is not None:
        order = np.argsort(dictionary)
        order = order[np.argsort(sort_key(dictionary[order]), kind="stable")]
        dictionary = dictionary[order]
        codes = np.argsort(order)[codes]
    keys = np.sort(lists.owners << 32 | codes)
    keys = keys[changes(keys)]
    return Ragged(
        dictionary[keys & 0xFFFFFFFF],
        np.searchsorted(keys, np.arange(len(lists.offsets)) << 32),
    )


def set_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return two order-independent 64-bit hashes per set, which together form its fingerprint."""
    return sets.sums(sets.values).view(np.int64), sets.sums(
        random_uint64(sets.values, 0)
    ).view(np.int64)


def similarity_matrices(
    sets: Ragged, tile_offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and a boolean matrix of the pairs that meet the Jaccard ``threshold``.

    A tile is a run of consecutive sets. Intersection sizes come from a matrix product over the values they share.
    """
    set_ids, sizes = sets.owners, sets.sizes
    tile_ids = np.repeat(np.arange(len(tile_offsets) - 1), np.diff(tile_offsets))
    keys = (
        tile_ids[set_ids] << 32
        | pa.array(sets.values).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(keys)
    is_first = changes(keys[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = set_ids[order[is_shared]]
    columns = np.cumsum(is_first[is_shared])
    entry_offsets = np.searchsorted(tile_ids[rows], np.arange(len(tile_offsets)))

    for (row_start, row_end), (start, end) in zip(
        pairwise(tile_offsets.tolist()), pairwise(entry_offsets.tolist())
    ):
        overlap = _count_overlaps(
            rows[start:end] - row_start, columns[start:end], row_end - row_start
        )
        set_sizes = sizes[row_start:row_end]
        union = set_sizes[:, None] + set_sizes - overlap
        yield slice(
            row_start, row_end
        ), threshold.denominator * overlap >= threshold.numerator * union


def _count_overlaps(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    overlap, start = np.zeros((n_rows, n_rows)), 0
    while start < len(columns):
        end = columns.searchsorted(columns[start] + _MATRIX_CELLS // n_rows)
        incidence = np.zeros(
            (n_rows, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlap += incidence @ incidence.T
        start = end
    return overlap
