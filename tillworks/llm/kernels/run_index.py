"""A run-length encoded Burrows-Wheeler transform (BWT) with sampled run boundaries, and matching statistics over it.

This is the r-index of Gagie, Navarro and Prezza (2018). The suffixes of all texts are sorted into rows, and each row
holds the symbol preceding its suffix. Only runs of equal symbols are stored, with suffix array samples for the first
and last row of each. Duplicate texts lengthen existing runs without adding new ones, so they take no extra space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillworks.llm.kernels.arrays import (
    Ragged,
    changes,
    sizes_to_offsets,
    run_offsets,
    sliding_uint64,
)

_POSITION_BITS = 21

MAX_SYMBOLS = (1 << _POSITION_BITS) - 1


class RunIndex(NamedTuple):
    """An r-index over a collection of texts made of bytes or wider codes. Wider codes are mapped to dense ranks.

    ``symbols`` stores each text once, as its codes plus one, followed by a zero terminator. ``text_ends`` holds the
    terminator positions and ``end_rows`` their rows for each text's first copy. Run ``i`` repeats ``heads[i]`` from row
    ``bounds[i]`` up to ``bounds[i + 1]``, and its first and last suffixes start at ``top_samples[i]`` and
    ``bottom_samples[i]``.
    """

    symbols: np.ndarray
    text_ends: np.ndarray
    end_rows: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray
    top_samples: np.ndarray
    bottom_samples: np.ndarray

    @classmethod
    def build(cls, texts: Ragged, copy_counts: np.ndarray) -> RunIndex:
        """Index ``texts``, each repeated by its copy count. The full suffix array is discarded after sampling."""
        if texts.values.itemsize == 1:
            codes = texts.values.astype(np.uint16)
        else:
            codes = np.unique(texts.values, return_inverse=True)[1].astype(np.uint32)
        symbols = np.insert(codes + 1, texts.offsets[1:], 0)
        text_ends = texts.offsets[1:] + np.arange(len(copy_counts))
        suffixes = build_suffix_array(symbols)
        rows = sizes_to_offsets(np.repeat(copy_counts, texts.sizes + 1)[suffixes])
        bwt = symbols[suffixes - 1]
        runs = run_offsets(bwt)
        end_rows = rows[np.argsort(suffixes[: len(copy_counts)])]
        run_starts, run_ends = runs[:-1], runs[1:] - 1
        return cls(
            symbols,
            text_ends,
            end_rows,
            bwt[run_starts],
            rows[runs],
            suffixes[run_starts],
            suffixes[run_ends],
        )

    def matching_statistics(self) -> Ragged:
        """Return, for each text position, the length of the longest substring starting there that occurs elsewhere.

        All texts are traversed backwards together using the LF mapping. A suffix has its longest common prefix (LCP)
        with the row directly above or below it. Each step back extends the LCP with a neighbor in the same run by one.
        At a run boundary, the neighbor becomes the sampled boundary of the next run of the same symbol.
        """
        lf_starts, top_lcp, bottom_lcp = self._run_links()
        last_rows = self.bounds[1:] - 1
        sizes = np.diff(self.text_ends, prepend=-1) - 1
        longest_first = np.argsort(-sizes, kind="stable")
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )

        statistics = Ragged(np.zeros(sizes.sum(), np.int32), sizes_to_offsets(sizes))
        rows = self.end_rows[longest_first]
        ends = statistics.offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        for step, num_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:num_active]
            run = last_rows.searchsorted(rows)
            offset_in_run = rows - self.bounds[run]
            lcp_above = np.where(
                offset_in_run == 0, top_lcp[run], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                rows == last_rows[run], bottom_lcp[run], lcp_below[:num_active] + 1
            )
            statistics.values[ends[:num_active] - step] = np.maximum(
                lcp_above, lcp_below
            )
            rows = lf_starts[run] + offset_in_run
        return statistics

    def _run_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the LF mapping of each run's first row, and the LCPs just above and below the run's mapped rows."""
        order = np.argsort(self.heads, kind="stable")
        lcp = self._common_lengths(
            self.top_samples[order[1:]] - 1, self.bottom_samples[order[:-1]] - 1
        )
        lf_starts = np.empty(len(order), np.int64)
        top_lcp, bottom_lcp = np.zeros((2, len(order)), np.int32)
        lf_starts[order] = sizes_to_offsets(np.diff(self.bounds)[order])[:-1]
        top_lcp[order[1:]] = bottom_lcp[order[:-1]] = lcp
        return lf_starts, top_lcp, bottom_lcp

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions, capped at the end of their texts."""
        words = sliding_uint64(self.symbols)[:-1].copy()
        left = left % len(words)
        right = right % len(words)
        max_lengths = (
            np.repeat(self.text_ends, np.diff(self.text_ends, prepend=-1))
            - np.arange(len(words))
        )[left]
        lengths = np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(max_lengths)
        offset = 0
        while len(pairs):
            diff_bits = words[left[pairs] + offset] ^ words[right[pairs] + offset]
            trailing_zeros = np.bitwise_count(~diff_bits & diff_bits - 1)
            lengths[pairs] = np.int64(offset) + trailing_zeros // (
                8 * self.symbols.itemsize
            )
            offset += words.itemsize // self.symbols.itemsize
            pairs = pairs[diff_bits == 0]
            pairs = pairs[max_lengths[pairs] > offset]
        return np.minimum(lengths, max_lengths)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, packing two ranks and a start position into each sort key.

    A suffix's rank is the 1-based first row of its tie group. Once a suffix has no ties, its rank is final and it is
    excluded from later sorts.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols, not {size}.")
    rows = np.arange(1, size + 1)
    keys = np.zeros(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 2 * _POSITION_BITS // symbol_bits
    for shift in range(min(prefix_length, size)):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:] + 1
    keys = np.sort(keys << _POSITION_BITS | np.arange(size))
    while len(keys):
        starts = keys & MAX_SYMBOLS
        is_group_start = changes(keys >> _POSITION_BITS)
        ranks[starts] = first_rows = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, starts = rows[tied], starts[tied]
        keys = (
            first_rows[tied] << _POSITION_BITS | ranks[starts + prefix_length]
        ) << _POSITION_BITS | starts
        # Keys are out of order only within tie groups, and the stable sort is fast on nearly sorted input.
        keys.sort(kind="stable")
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks[:-1] - 1] = np.arange(size)
    return suffix_array
