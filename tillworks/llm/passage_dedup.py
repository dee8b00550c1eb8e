"""Deduplicate long passages across a corpus using a run-length compressed suffix index.

An index of the whole corpus would not fit on one machine, so the corpus is partitioned by content:

1. Split texts into overlapping segments, such that identical passages always fall in segments with the same anchor.
2. Drop segments whose anchor occurs only once, as they cannot match. Deduplicate the rest, keeping a count of copies,
   and group them into shards by anchor.
3. Build a run-length index per shard and stream matching statistics through it to find the long matches.
4. Split hot anchors, which have too many distinct segments for one shard, by recursing on their segments with a longer
   seed. A seed as long as a passage leaves one segment per anchor, so the recursion ends after a few levels.

Word-level deduplication uses the same algorithm, with word codes as symbols instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import temporary_stages
from tillworks.llm.common.documents import (
    DOC_KEY,
    join_by_doc_key,
    hint_shuffle_hash,
    to_keyed_texts,
    let,
    text_of,
)
from tillworks.llm.common.tasks import (
    Columns,
    map_batches,
    map_groups,
    store,
    store_counting,
)
from tillworks.llm.kernels import anchors
from tillworks.llm.kernels.arrays import Ragged, changes, run_offsets
from tillworks.llm.kernels.run_index import MAX_SYMBOLS, RunIndex
from tillworks.llm.kernels.word_sets import word_spans, words

MIN_PASSAGE_BYTES = 400
MIN_PASSAGE_WORDS = 51
SHARD_BYTES = 256 << 10

_SEGMENT = ["anchor", "digest"]
_SPANS = "array<struct<start: int, end: int>>"
_BYTE = np.dtype("u1")
_WORD_CODE = np.dtype("<u4")
_SEED_GROWTH = 8
# Each shard fits at least this many anchors; an anchor that exceeds its share of the shard is split.
_ANCHORS_PER_SHARD = 4
# Incomplete UTF-8: continuation bytes at the start, or a lead byte with too few continuation bytes at the end.
_PARTIAL_CHARACTER = (
    r"\A[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def mark_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_PASSAGE_BYTES,
    min_words: int | None = None,
    words_apart: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``repeats``, the sorted ``start`` and ``end`` offsets of each maximal span of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another position, in the
    same or another document. Occurrences may overlap, and all are marked, including the first. Matches never cross
    document boundaries. Null and short texts have no repeats. Each row is a separate document regardless of its id, so
    duplicate rows match each other. ``shard_bytes`` controls the index size and does not affect the result. An existing
    ``repeats`` column is overwritten.

    If ``min_words`` is set, repeated sequences of that many words are also marked, from first byte to last, regardless
    of their byte length. Word comparison ignores ASCII case and differences in whitespace. If ``words_apart`` is set,
    these spans go in a separate ``word_repeats`` column of the same type instead of in ``repeats``.
    """
    if words_apart and min_words is None:
        raise ValueError("Runs of words can be set apart only if min_words is given.")
    windows = (
        [min_bytes]
        if min_words is None
        else [min_bytes, min_words * _WORD_CODE.itemsize]
    )
    if not all(0 < 2 * window <= shard_bytes <= MAX_SYMBOLS // 2 for window in windows):
        raise ValueError(
            f"A shard must hold two passages and at most {MAX_SYMBOLS // 2} bytes."
        )
    with temporary_stages(docs.sparkSession):
        texts = to_keyed_texts(docs).withColumn("copies", F.lit(1).cast("long"))
        matches = {
            "repeats": [
                _find_repeated_spans(
                    texts, _BYTE, min_bytes, max(1, min_bytes // 4), shard_bytes
                )
            ]
        }
        if min_words is not None:
            column = "word_repeats" if words_apart else "repeats"
            matches.setdefault(column, []).append(
                _find_repeated_word_spans(texts, min_words, shard_bytes)
            )
        spans = {
            column: store(
                _merge_into_maximal_runs(union_by_name(dfs), column), outlast=True
            )
            for column, dfs in matches.items()
        }
    for column, spans_df in spans.items():
        docs = join_by_doc_key(docs, spans_df, column).withColumn(
            column, F.coalesce(column, F.array().cast(_SPANS))
        )
    return docs


def remaining_bytes(marked_docs: DataFrame) -> Column:
    """Return the bytes outside the spans found by ``mark_repeated_passages``, which may split a UTF-8 character."""
    return _concat_unrepeated_spans(marked_docs, lambda span: span).cast("binary")


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_PASSAGE_BYTES,
    min_words: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Run ``mark_repeated_passages`` and remove the repeated spans from ``text``. Null texts stay null.

    Characters that partially overlap a repeated span are also removed, so the text remains valid UTF-8.
    """
    marked_docs = mark_repeated_passages(
        docs, min_bytes=min_bytes, min_words=min_words, shard_bytes=shard_bytes
    )
    deduped_text = _concat_unrepeated_spans(marked_docs, _strip_partial_characters)
    return marked_docs.withColumn(
        "text",
        F.when(F.array_size("repeats") > 0, deduped_text).otherwise(F.col("text")),
    )


def _merge_into_maximal_runs(marks: DataFrame, column: str) -> DataFrame:
    keyed_spans = marks.distinct().withColumn("document", F.xxhash64(*DOC_KEY))
    return map_groups(
        keyed_spans,
        "document",
        _merge_overlapping_spans,
        f"id long, variant long, {column} {_SPANS}",
        [*DOC_KEY, "start"],
    )


def _find_repeated_spans(
    texts: DataFrame, symbol: np.dtype, window: int, seed: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans covering the repeated windows in ``texts``, counting each row ``copies`` times.

    ``window`` and ``seed`` are measured in symbols of dtype ``symbol``. Offsets, lengths and spans are in bytes.
    """
    occurrences = _locate_shared_anchors(texts, symbol, window, seed)
    segments = _distinct_segments(
        texts, occurrences, shard_bytes // _ANCHORS_PER_SHARD if seed < window else None
    )
    segments, hot_count = store_counting(segments, F.col("is_hot"))

    cold_segments = segments.where(~F.col("is_hot")).drop("is_hot")
    find_matches = partial(_find_long_matches, symbol, window)
    schema = "anchor long, digest long, start int, end int"
    match_dfs = [
        store(
            map_groups(
                cold_segments, "anchor", find_matches, schema, batch_bytes=shard_bytes
            )
        )
    ]
    if hot_count:
        hot_segments = (
            segments.where("is_hot")
            .select(*_SEGMENT, "text", "copies")
            .toDF(*DOC_KEY, "text", "copies")
        )
        longer_seed = window - (window - seed) // _SEED_GROWTH
        hot_spans = _find_repeated_spans(
            hot_segments, symbol, window, longer_seed, shard_bytes
        ).toDF(*_SEGMENT, "start", "end")
        # A segment is shorter than two windows, so its spans all overlap and each occurrence only needs their union.
        match_dfs.append(
            store(
                hot_spans.groupBy(*_SEGMENT).agg(
                    F.min("start").alias("start"), F.max("end").alias("end")
                )
            )
        )

    absolute_bounds = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    return skew_join(occurrences, union_by_name(match_dfs), _SEGMENT).select(
        *DOC_KEY, *absolute_bounds
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte spans covering the repeated sequences of ``min_words`` words."""
    with temporary_stages(texts.sparkSession):
        encoded = store(
            map_batches(
                texts, _encode_words, "id long, variant long, text binary, copies long"
            )
        )
        word_bounds = (
            (F.col(name) / _WORD_CODE.itemsize).cast("int").alias(name)
            for name in ("start", "end")
        )
        spans_by_doc = (
            _find_repeated_spans(
                encoded, _WORD_CODE, min_words, max(1, min_words // 4), shard_bytes
            )
            .groupBy(*DOC_KEY)
            .agg(F.collect_set(F.struct(*word_bounds)).alias("runs"))
        )
        sources = (
            texts.select(*DOC_KEY, "text")
            .join(hint_shuffle_hash(spans_by_doc), DOC_KEY)
            .dropDuplicates(DOC_KEY)
        )
        return store(
            map_batches(
                sources, _to_byte_spans, "id long, variant long, start int, end int"
            ),
            outlast=True,
        )


def _locate_shared_anchors(
    texts: DataFrame, symbol: np.dtype, window: int, seed: int
) -> DataFrame:
    with temporary_stages(texts.sparkSession):
        schema = "id long, variant long, copies long, offset int, length int, anchor long, digest long, recurs boolean"
        segments = store(
            map_batches(texts, partial(_segment_texts, symbol, window, seed), schema)
        )
        n_occurrences = F.sum(F.col("copies") + F.col("recurs").cast("long"))
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(n_occurrences.alias("sightings"))
            .where(F.col("sightings") > 1)
        )
        return store(
            skew_join(
                segments.drop("recurs"),
                hint_shuffle_hash(shared_anchors),
                "anchor",
                "left_semi",
            ),
            outlast=True,
        )


def _distinct_segments(
    texts: DataFrame, places: DataFrame, max_anchor_bytes: int | None
) -> DataFrame:
    """Return one row per distinct segment, with its bytes, total ``copies`` and an ``is_hot`` flag.

    An anchor is hot if the total size of its distinct segments exceeds ``max_anchor_bytes``.
    """
    first_occurrence = F.min(F.struct(*DOC_KEY, "offset", "length")).alias("first")
    segments = (
        places.groupBy(*_SEGMENT)
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select("*", "first.*")
    )
    is_hot = (
        F.lit(False) if max_anchor_bytes is None else F.sum("length") > max_anchor_bytes
    )
    segments_by_doc = (
        skew_join(
            segments, segments.groupBy("anchor").agg(is_hot.alias("is_hot")), "anchor"
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(
                F.struct(*_SEGMENT, "copies", "is_hot", "offset", "length")
            ).alias("wanted")
        )
    )

    def extract_segments(text: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField(
                "text", text.substr(seg["offset"] + 1, seg["length"])
            ),
        )

    sources = (
        texts.select(*DOC_KEY, "text")
        .join(hint_shuffle_hash(segments_by_doc), DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    return sources.select(F.inline(let(F.col("text"), extract_segments))).drop(
        "offset", "length"
    )


def _encode_words(texts: pa.RecordBatch) -> Columns:
    hashes = words(Ragged.of_binary(texts["text"]))
    codes = Ragged(hashes.values.astype(_WORD_CODE), hashes.offsets)
    return texts["id"], texts["variant"], codes.to_binary(), texts["copies"]


def _to_byte_spans(texts: pa.RecordBatch) -> Columns:
    data = Ragged.of_binary(texts["text"])
    spans = texts["runs"].flatten()
    starts, ends = word_spans(data)
    doc_idx = texts["runs"].value_parent_indices().to_numpy()
    base = data.offsets[doc_idx]
    start_word, end_word = (
        starts.searchsorted(base) + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    return (
        texts["id"].take(doc_idx),
        texts["variant"].take(doc_idx),
        starts[start_word] - base,
        ends[end_word - 1] - base,
    )


def _segment_texts(
    symbol: np.dtype, window: int, seed: int, texts: pa.RecordBatch
) -> Columns:
    data = Ragged.of_binary(texts["text"], symbol)
    segments = anchors.split_into_segments(data, window, seed)
    buffer = memoryview(data.values)
    starts = data.offsets[segments.text] + segments.start
    slices = (
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + segments.length).tolist())
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)
    doc_columns = (texts[name].take(segments.text) for name in (*DOC_KEY, "copies"))
    return (
        *doc_columns,
        segments.start * symbol.itemsize,
        segments.length * symbol.itemsize,
        segments.anchor,
        digests,
        segments.recurs,
    )


def _find_long_matches(symbol: np.dtype, window: int, shard: pa.RecordBatch) -> Columns:
    index = RunIndex.build(
        Ragged.of_binary(shard["text"], symbol), shard["copies"].to_numpy()
    )
    match_lengths = index.matching_statistics()
    is_long = match_lengths.values >= window
    continues_run = np.concatenate([[False], is_long[:-1] & is_long[1:], [False]])
    continues_run[match_lengths.offsets] = False
    first_idx = np.flatnonzero(is_long & ~continues_run[:-1])
    last_idx = np.flatnonzero(is_long & ~continues_run[1:])
    segment_idx = match_lengths.offsets.searchsorted(first_idx, "right") - 1
    base = match_lengths.offsets[segment_idx]
    starts = (first_idx - base) * symbol.itemsize
    ends = (last_idx + window - base) * symbol.itemsize
    return (
        shard["anchor"].take(segment_idx),
        shard["digest"].take(segment_idx),
        starts,
        ends,
    )


def _merge_overlapping_spans(marks: pa.RecordBatch) -> Columns:
    """Merge overlapping or adjacent spans within each document. Input must be sorted by document and start offset."""
    is_new_doc = changes(marks["id"].to_numpy()) | changes(marks["variant"].to_numpy())
    base = np.cumsum(is_new_doc) << 32
    running_max_end = np.maximum.accumulate(base + marks["end"].to_numpy())
    first_idx = np.flatnonzero(
        base + marks["start"].to_numpy() > np.concatenate([[0], running_max_end[:-1]])
    )
    ends = (running_max_end - base)[np.append(first_idx[1:], len(base)) - 1]
    spans = pa.StructArray.from_arrays(
        [marks["start"].take(first_idx), pa.array(ends, pa.int32())], ["start", "end"]
    )
    repeats = pa.ListArray.from_arrays(
        pa.array(run_offsets(base[first_idx]), pa.int32()), spans
    )
    return marks["id"].filter(is_new_doc), marks["variant"].filter(is_new_doc), repeats


def _concat_unrepeated_spans(
    marked_docs: DataFrame, clean_fn: Callable[[Column], Column]
) -> Column:
    def extract_unrepeated_spans(text: Column) -> Column:
        starts = F.array_prepend(marked_docs["repeats"]["end"], 0)
        ends = F.array_append(marked_docs["repeats"]["start"], F.length(text))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: clean_fn(text.substr(start + 1, end - start)).cast(
                "string"
            ),
        )

    return F.array_join(
        let(text_of(marked_docs).cast("binary"), extract_unrepeated_spans), ""
    )


def _strip_partial_characters(data: Column) -> Column:
    return F.encode(
        F.regexp_replace(F.decode(data, "ISO-8859-1"), _PARTIAL_CHARACTER, ""),
        "ISO-8859-1",
    )
