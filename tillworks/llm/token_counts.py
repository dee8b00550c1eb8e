"""Count tokens without materializing them.

Before the job starts, each vocabulary entry is encoded individually to find those that produce a single token.
Vocabulary membership alone is not enough, since an entry may be unreachable through the BPE merges. Pre-tokens in this
set take a fast path and count as one token; merges run only on the rest.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillworks.llm.common.documents import valid_utf8
from tillworks.llm.common.tasks import map_column
from tillworks.llm.kernels.arrays import Ragged
from tillworks.llm.kernels.word_memo import MEMO_BATCH_BYTES, WordMemo
from tillworks.llm.token_ids import load_tokenizer, get_special_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` using the BPE tokenizer in a ``tokenizers`` JSON file.

    No special tokens are added, and any already in the text count as one token each. Null texts have zero tokens. Rows
    are counted independently, regardless of their other columns. An existing ``n_tokens`` column is overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(load_tokenizer(tokenizer_path))
    )
    counts = map_column(
        docs,
        valid_utf8(docs),
        lambda texts: counter.value.count(texts),
        "long",
        MEMO_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the tokenizer's BPE merges encode as exactly one token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    entries = (
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(False)
        if entry.endswith(suffix)
    )
    return frozenset(entry for entry in entries if len(model.tokenize(entry)) == 1)


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._whole = find_single_token_pretokens(tokenizer)
        special_tokens = sorted(get_special_tokens(tokenizer), key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._memo = WordMemo(pa.int32())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each UTF-8 text."""
        counts, offsets = self._memo.look_up(
            Ragged.of_binary(texts), self._count_chunks
        )
        chunk_counts = Ragged(counts.to_numpy().astype(np.int64), offsets)
        return pa.array(chunk_counts.sums(chunk_counts.values))

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count_chunk, chunks.cast(pa.string()).to_numpy(False)), pa.int32()
        )

    def _count_chunk(self, chunk: str) -> int:
        text_parts = self._specials.split(chunk)
        count = len(text_parts) - 1
        for part in text_parts:
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                count += (
                    1
                    if pre_token in self._whole
                    else len(self._model.tokenize(pre_token))
                )
        return count
