"""Tokenize documents into pieces of token ids for sequence packing and shard writing.

Each piece's ids are serialized as one binary value of unsigned little-endian integers, which Spark transfers much
faster than an array.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillworks.llm.common.documents import valid_utf8
from tillworks.llm.common.tasks import Columns, limit_batch_bytes, map_partitions
from tillworks.llm.kernels.arrays import Ragged, sizes_to_offsets, concat_ranges
from tillworks.llm.kernels.word_memo import (
    MEMO_BATCH_BYTES,
    WordMemo,
    require_chunkable,
)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a local ``tokenizers`` JSON file, with truncation and padding disabled.

    Executors do not need access to the file.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    require_chunkable(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        get_special_tokens(tokenizer),
    )
    return tokenizer


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the strings that are encoded as a single token wherever they appear in a text."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def tokenize_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    piece_tokens: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document and append ``end_id``, preserving row order and using ``id_bytes`` bytes per id.

    Only documents longer than ``piece_tokens`` are split, and every piece except the first is full. Returns ``doc_id``,
    the zero-based ``piece`` index, its ``start`` and ``length`` in tokens, its ``position`` (token offset within the
    partition) and its ``ids``. A null or empty text produces one piece containing only ``end_id``.
    """
    if (
        piece_tokens < 1
        or end_id < 0
        or max(tokenizer.get_vocab_size() - 1, end_id) >= 256**id_bytes
    ):
        raise ValueError(
            f"A piece needs at least one token, and every id must fit {id_bytes} bytes."
        )
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer, np.dtype(f"<u{id_bytes}"))
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Each task has one core, so tokenizer parallelism would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        position = 0
        for batch in limit_batch_bytes(batches, MEMO_BATCH_BYTES):
            encoded = encoder.value.encode(batch["text"])
            n_tokens = encoded.sizes + 1
            n_pieces = -(-n_tokens // piece_tokens)
            doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = (
                n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * piece_tokens
            )
            starts = np.maximum(ends - piece_tokens, 0)
            ids = Ragged(
                np.insert(encoded.values, encoded.offsets[1:], end_id),
                sizes_to_offsets(ends - starts),
            )
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, starts, ends - starts, position + ids.offsets[
                :-1
            ], ids.to_binary()
            position += len(ids.values)

    texts = docs.select(docs["doc_id"].cast("long"), valid_utf8(docs)).toDF(
        "doc_id", "text"
    )
    return map_partitions(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, position long, ids binary",
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._memo = WordMemo(pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        ids, offsets = self._memo.look_up(Ragged.of_binary(texts), self._encode_chunks)
        return Ragged.of_binary(ids, self._id_type).joined(offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        strings = chunks.cast(pa.string()).to_numpy(False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return Ragged(
            np.fromiter(chain.from_iterable(ids), self._id_type),
            sizes_to_offsets(sizes),
        ).to_binary()
