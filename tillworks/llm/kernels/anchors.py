"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window is any substring of ``window_size`` bytes within one text. Its anchor is its minimizer: the smallest hash of
its substrings of ``seed_length`` bytes. Adjacent windows usually share an anchor, and each such run forms a segment.
For texts with multi-byte symbols, all positions and lengths are measured in symbols instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillworks.llm.kernels.arrays import (
    GOLDEN,
    Ragged,
    changes,
    random_uint64,
    concat_ranges,
)

_BYTE_HASHES = random_uint64(np.arange(256, dtype=np.uint64), 0)
_WINDOWS_PER_BATCH = 1 << 16


class Segments(NamedTuple):
    """Per-segment arrays: text index, start offset, length, anchor, and whether the anchor repeats in the segment."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(texts: Ragged, window_size: int, seed_length: int) -> Segments:
    """Split ``texts`` into segments that cover every window exactly once, each shorter than two windows."""
    seeds_per_window = window_size - seed_length + 1
    num_windows = max(len(texts.values) - window_size + 1, 0)
    is_run_start, ends_with_anchor = np.zeros((2, num_windows), bool)
    boundaries = np.concatenate([texts.offsets, texts.offsets - window_size + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True

    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        overlap = min(batch_start, 1)
        hashes = _sliding_reduce(
            _hash_symbols(
                texts.values[batch_start - overlap : batch.stop + window_size - 1]
            ),
            seed_length,
            _combine_hashes,
        )
        minimizers = _sliding_reduce(
            hashes, seeds_per_window, lambda left, right, _: np.minimum(left, right)
        )
        is_run_start[batch] |= changes(minimizers)[overlap:]
        ends_with_anchor[batch] = (hashes[seeds_per_window - 1 :] == minimizers)[
            overlap:
        ]
        anchors.append(minimizers[overlap:][is_run_start[batch]])

    starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(starts, append=num_windows)
    anchor_repeats = np.zeros(len(starts), bool)
    anchor_repeats[
        starts.searchsorted(np.flatnonzero(ends_with_anchor & ~is_run_start)) - 1
    ] = True
    text_indices = texts.offsets.searchsorted(starts, "right") - 1

    # Drop runs that cross a text boundary. In periodic text one anchor can persist indefinitely, so split long runs.
    segments_per_run = np.where(
        starts + window_size <= texts.offsets[text_indices + 1],
        -(-run_lengths // seeds_per_window),
        0,
    )
    run_indices = np.repeat(np.arange(len(starts)), segments_per_run)
    offsets_in_run = concat_ranges(0, segments_per_run) * seeds_per_window
    return Segments(
        text_indices[run_indices],
        starts[run_indices] + offsets_in_run - texts.offsets[text_indices[run_indices]],
        np.minimum(run_lengths[run_indices] - offsets_in_run, seeds_per_window)
        + window_size
        - 1,
        np.concatenate(anchors).view(np.int64)[run_indices],
        anchor_repeats[run_indices],
    )


def _hash_symbols(symbols: np.ndarray) -> np.ndarray:
    return (
        _BYTE_HASHES.take(symbols)
        if symbols.itemsize == 1
        else random_uint64(symbols.astype(np.uint64), 0)
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    combined = left * pow(GOLDEN, step, 2**64)
    combined += right
    return combined
