"""Byte-level BPE encoding and decoding from a ranks file, with a two-tier lookup.

Pre-tokens that are already in the vocabulary are resolved in batches through a minimal perfect hash. The rest are
merged using a linked list of their bytes and a min-heap of candidate pairs, in O(n log n) for n bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillworks.llm.common.documents import unused_column_name, valid_utf8
from tillworks.llm.common.tasks import map_column
from tillworks.llm.kernels.arrays import Ragged, sizes_to_offsets
from tillworks.llm.kernels.perfect_hash import PerfectHash
from tillworks.llm.kernels.word_memo import MEMO_BATCH_BYTES, WordMemo

# Pre-tokens: contractions; letters, digits or symbols with an optional leading space; whitespace. Letter and digit
# classes depend on the regex engine; the one in ``tokenizers`` uses the same Unicode tables as tiktoken's.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null text has no tokens; special tokens are treated as text.

    Each row is encoded independently, regardless of its other columns. An existing ``ids`` column is overwritten.
    """
    return docs.withColumn(
        "ids",
        _apply_codec(Codec.encode, docs, valid_utf8(docs), "array<int>", ranks_path),
    )


def decode(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``ids``; null if the array is null or contains a null or unknown id."""
    return df.withColumn(
        "decoded", _apply_codec(Codec.decode, df, df["ids"], "binary", ranks_path)
    )


def round_trip(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python workers."""
    temp_col = unused_column_name(docs)
    result = _apply_codec(
        Codec.round_trip,
        docs,
        valid_utf8(docs),
        "struct<ids: array<int>, decoded: binary>",
        ranks_path,
    )
    return (
        docs.withColumn(temp_col, result)
        .withColumns({name: F.col(temp_col)[name] for name in ("ids", "decoded")})
        .drop(temp_col)
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load the vocabulary from a local file with one line per token: its Base64-encoded bytes, a space, and its rank."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def merge_bytes(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the adjacent pair with the lowest rank, leftmost first on ties."""
    size, get_rank = len(pre_token), ranks.get
    # Parts are indexed by start offset and end where the next begins. An end of 0 marks a part removed by a merge.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(pre_token[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start
            and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
        ):
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[pre_token[start:end]] for start, end in enumerate(ends[:size]) if end]


class Codec:
    """Batch encoder and decoder for one vocabulary, which must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks = ranks
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self._memo = WordMemo(pa.binary())
        tokens = pa.array(ranks.keys(), pa.binary())
        self._whole = PerfectHash(tokens)
        self._rank_in_slot = np.zeros(len(ranks), np.int32)
        self._rank_in_slot[self._whole.slots(tokens)] = list(ranks.values())
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        ids, offsets = self._memo.look_up(Ragged.of_binary(texts), self._encode_chunks)
        return Ragged.of_binary(ids, np.int32).joined(offsets).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = Ragged(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(
                (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
            )
        )
        is_decodable = id_lists.is_valid().to_numpy(False)
        if tokens.null_count:
            is_decodable &= ids.sums(tokens.is_null().to_numpy(False)) == 0
        return pc.if_else(
            is_decodable,
            Ragged.of_binary(tokens.fill_null(b"")).joined(offsets).to_binary(),
            None,
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        splits = list(
            map(
                self._splitter.pre_tokenize_str,
                chunks.cast(pa.string()).to_numpy(False),
            )
        )
        pre_tokens = pa.array(
            [part for parts in splits for part, _ in parts], pa.string()
        ).cast(pa.binary())
        slots = self._whole.slots(pre_tokens)
        needs_merge = slots < 0
        merged_ids = [
            merge_bytes(pre_token, self._ranks)
            for pre_token in pre_tokens.filter(needs_merge).to_numpy(False)
        ]

        sizes = np.ones(len(slots), np.int64)
        sizes[needs_merge] = list(map(len, merged_ids))
        ids = np.repeat(self._rank_in_slot[slots], sizes)
        ids[np.repeat(needs_merge, sizes)] = np.fromiter(
            chain.from_iterable(merged_ids), np.int32
        )
        return (
            Ragged(ids, sizes_to_offsets(sizes))
            .joined(sizes_to_offsets(np.array(list(map(len, splits)))))
            .to_binary()
        )


def _apply_codec(
    method: Callable[[Codec, pa.Array], pa.Array],
    df: DataFrame,
    column: Column,
    result_type: str,
    ranks_path: str | Path,
) -> Column:
    codec = df.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))
    return map_column(
        df,
        column,
        lambda batch: method(codec.value, batch),
        result_type,
        MEMO_BATCH_BYTES // 2,
    )
