"""Approximate corpus-wide word frequencies in a fixed-size table of hashed counters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.common.tasks import Columns, limit_batch_bytes, map_partitions
from tillworks.llm.kernels import word_sets
from tillworks.llm.kernels.arrays import Ragged

_PAGE_CELLS = 2048
_PAGE_SCHEMA = "page int, cells binary"
_LEVELS_PER_DOUBLING = 5


class WordFrequencies(NamedTuple):
    """Log-scaled word counts, quantised to one byte per counter. The counts of colliding words are summed."""

    grades: np.ndarray

    def grade(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the quantised log count for each word hash. Rare words have low values."""
        return self.grades[_counter_index(word_hashes, len(self.grades))]


def count_word_frequencies(texts: DataFrame, counter_bits: int) -> WordFrequencies:
    """Count every word in the binary ``text`` column using ``2 ** counter_bits`` counters.

    Each task builds a local table of counts, and the tables are summed page by page on the executors.
    """
    cells = max(1 << counter_bits, _PAGE_CELLS)
    pages = map_partitions(
        texts.select("text"), partial(_count_partition_words, cells), _PAGE_SCHEMA
    )
    log_counts = np.zeros((cells // _PAGE_CELLS, _PAGE_CELLS), np.uint8)
    for page, page_bytes in map_partitions(
        pages.repartition("page"), _sum_and_quantise_counts, _PAGE_SCHEMA
    ).collect():
        log_counts[page] = np.frombuffer(page_bytes, np.uint8)
    return WordFrequencies(log_counts.ravel())


def _counter_index(word_hashes: np.ndarray, cells: int) -> np.ndarray:
    return (word_hashes & cells - 1).view(np.int64)


def _count_partition_words(
    cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(cells, np.uint32)
    for batch in limit_batch_bytes(batches):
        word_hashes = word_sets.words(Ragged.of_binary(batch["text"])).values
        np.add.at(counts, _counter_index(word_hashes, cells), np.uint32(1))
    pages = counts.reshape(-1, _PAGE_CELLS)
    non_empty_pages = np.flatnonzero(pages.any(axis=1))
    yield non_empty_pages, [pages[page].tobytes() for page in non_empty_pages]


def _sum_and_quantise_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        counts = Ragged.of_binary(batch["cells"], np.uint32).values.reshape(
            -1, _PAGE_CELLS
        )
        for page, page_counts in zip(batch["page"].to_pylist(), counts):
            totals[page] = totals.get(page, np.int64(0)) + page_counts
    log_counts = (
        np.minimum(_LEVELS_PER_DOUBLING * np.log2(total + 1), 255).astype(np.uint8)
        for total in totals.values()
    )
    yield list(totals), [page.tobytes() for page in log_counts]
