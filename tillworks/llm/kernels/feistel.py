"""A keyed pseudo-random permutation of 0 to n - 1 that needs no lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib

import numpy as np

from tillworks.llm.kernels.arrays import mix64


def permute(
    indices: np.ndarray, domain_size: int, key: str, *, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation of ``range(domain_size)`` determined by ``key``, or its inverse, to each index.

    An eight-round Feistel network permutes integers of an even bit width. Out-of-range results are permuted again
    until they are in range (cycle walking), which takes fewer than four iterations on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < domain_size:
        raise ValueError(f"Only numbers from 0 to {domain_size - 1} can be permuted.")
    half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
    half_mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    results = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & half_mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right + round_key) & half_mask)
        results[pending] = right << half_bits | left
        pending = pending[results[pending] >= domain_size]
    return results.view(np.int64)
