"""Chunk-level cache that avoids re-tokenizing repeated words.

Texts are split into chunks, each a word with its leading whitespace, at boundaries that no pre-token spans. Most
chunks occur many times in a corpus, so only cache misses are computed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillworks.llm.kernels.arrays import Ragged

MEMO_CHUNKS = 1_000_000
# The cache's hash table is rebuilt for every batch, so a batch should hold about as many chunks as the cache.
MEMO_BATCH_BYTES = 8 << 20

_BLANKS, _STOPS = b" \n", b".,!?;:"
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_MARKER_BYTES = b"\x80\x81\x9a\xc2"
_PROBE_TEXT = "It's 12, isn't it?  Yes:\n\n well... e.g. NO!\tÉté  là; a.b 3.5 \n"


class WordMemo:
    """Bounded cache that maps each chunk to a value of ``value_type``."""

    def __init__(self, value_type: pa.DataType, capacity: int = MEMO_CHUNKS) -> None:
        self._chunks = pa.array([], pa.binary())
        self._values = pa.array([], value_type)
        self._capacity = capacity

    def look_up(
        self, texts: Ragged, compute: Callable[[pa.Array], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every chunk in ``texts``, in order, and each text's offset into those values."""
        chunks, offsets = split_into_chunks(texts)
        n_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        # Arrow would otherwise retain the memory from every resize of its hash table.
        pa.default_memory_pool().release_unused()
        misses = encoded.dictionary[n_cached:]
        values = pa.concat_arrays(
            [
                self._values,
                *(compute(misses[i : i + 4096]) for i in range(0, len(misses), 4096)),
            ]
        )
        # Frequent words tend to appear early, so a full cache evicts its newer half.
        n_retained = (
            len(values) if len(values) <= self._capacity else self._capacity // 2
        )
        self._chunks, self._values = (
            encoded.dictionary[:n_retained],
            values[:n_retained],
        )
        return values.take(encoded.indices[n_cached:]), offsets


def split_into_chunks(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split where a space or newline follows a visible character, and where punctuation follows an ASCII letter."""
    data = texts.values
    is_visible = data > ord(" ")
    is_visible[1:] &= (data[1:] < 0x80) | ~_isin(data[:-1], _UNICODE_SPACE_MARKER_BYTES)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & _isin(data[1:], _BLANKS) | is_letter[
        :-1
    ] & _isin(data[1:], _STOPS)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


def require_chunkable(
    encode: Callable[[str], list[int]], special_tokens: list[str]
) -> None:
    """Raise ``ValueError`` if the tokenizer encodes a probe text differently after it is split into chunks."""
    text = _PROBE_TEXT + "".join(
        f"a{special}b  {special} \n" for special in special_tokens
    )
    chunks, _ = split_into_chunks(Ragged.of_binary(pa.array([text])))
    if [
        token for chunk in chunks.to_pylist() for token in encode(chunk.decode())
    ] != encode(text):
        raise ValueError(
            "This tokenizer merges across words or punctuation, which is not supported."
        )


def _isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    mask = data == byte_values[0]
    for byte in byte_values[1:]:
        mask |= data == byte
    return mask
