"""Remove exact and near-duplicate lines across a corpus using an exact set-similarity join.

1. Count word frequencies and convert each line to a set of words, ordered rarest first.
2. Keep only the earliest line for each distinct set, which removes boilerplate before the join.
3. Join lines on their prefix tokens, pruning most pairs with length, positional and bitmap filters.
4. Group lines connected by candidate pairs into neighbourhoods, and verify them on their full word sets.
5. Rebuild each document from the lines that matched no earlier line.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import temporary_stages
from tillworks.core.session import overridden
from tillworks.llm.common.documents import (
    DOC_KEY,
    join_by_doc_key,
    has_words,
    to_keyed_texts,
    let,
    unused_column_name,
)
from tillworks.llm.common.neighbourhoods import BlockConfig, TileComparison
from tillworks.llm.common.tasks import (
    Columns,
    map_batches,
    map_groups,
    store,
    store_counting,
)
from tillworks.llm.common.union_find import union_sets
from tillworks.llm.common.word_frequencies import count_word_frequencies
from tillworks.llm.kernels import set_filters, word_sets
from tillworks.llm.kernels.arrays import Ragged, run_offsets

_LINE_KEY = [*DOC_KEY, "line"]
_HOT_TOKEN_SAMPLE_COUNT = 100
# Spark checks the Arrow batch size after every row unless this limit is off. Prefix rows are many and of bounded size.
_ROW_COUNT_BATCHING_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines match if their word sets have a Jaccard similarity of at least ``threshold``.

    The other settings affect performance only, never the result. Word frequencies come from ``2 ** counter_bits``
    counters, broadcast as one byte each. A token in about ``hot_token_lines`` or more prefixes is a hot key. Its lines
    are salted across several tasks, or compared in blocks if that many of them could all match one another.
    """

    threshold: float = 0.8
    counter_bits: int = 22
    hot_token_lines: int = 20_000
    blocks: BlockConfig = BlockConfig()


def remove_repeated_lines(
    docs: DataFrame, join: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the ``n_lines`` and ``n_removed_lines`` columns.

    A line is removed if it matches any earlier line, even one that is itself removed. Lines are ordered by ``doc_id``,
    then by position in the document. Lines end at ``\\n``; words are separated by ASCII whitespace, and A to Z are
    lowercased. Lines without words are always kept, and a null text stays null and has no lines.

    Rows with a null id sort last, and different texts with the same id are ordered by their hash. Rows with the same id
    and text count once and get the same result. Existing ``n_lines`` and ``n_removed_lines`` columns are overwritten.
    """
    temp_col = unused_column_name(docs)
    with temporary_stages(docs.sparkSession):
        first_occurrences = _find_first_occurrences(to_keyed_texts(docs), join)
        retained_lines = store(
            first_occurrences.groupBy(*DOC_KEY).agg(
                F.collect_list("line").alias(temp_col)
            ),
            outlast=True,
        )
    rebuilt = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: _rebuild_text(lines, F.col(temp_col)),
    )
    output_cols = {
        name: F.col(temp_col)[name] for name in ("text", "n_lines", "n_removed_lines")
    }
    return (
        join_by_doc_key(docs, retained_lines, temp_col)
        .withColumn(temp_col, F.explode(rebuilt))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _find_first_occurrences(texts: DataFrame, join: LineDedupConfig) -> DataFrame:
    threshold = word_sets.threshold_to_fraction(join.threshold)
    with temporary_stages(texts.sparkSession):
        lines = store(_distinct_lines(texts, threshold, join.counter_bits))
        with overridden(texts.sparkSession, _ROW_COUNT_BATCHING_CONF):
            candidates = store(
                _build_neighbourhoods(lines, threshold, join.hot_token_lines)
            )
        line_keys = store(lines.select("member", *_LINE_KEY), outlast=True)
        candidate_keys = store(candidates.join(line_keys, "member"), outlast=True)

    candidates_by_doc = candidate_keys.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("neighbourhood", "member", "line")).alias("wanted")
    )
    with_text = let(
        F.split(F.col("text").cast("string"), "\n"),
        lambda lines: F.transform(
            "wanted",
            lambda entry: entry.withField("text", lines[entry["line"]].cast("binary")),
        ),
    )
    # Deduplicate so that lines from duplicate input rows do not match themselves.
    members = store(
        texts.join(candidates_by_doc, DOC_KEY)
        .select(*DOC_KEY, F.inline(with_text))
        .distinct()
    )

    comparison = TileComparison(
        partial(_find_later_duplicates, threshold),
        "member long",
        _LINE_KEY,
        join.blocks,
    )
    duplicates, oversized = comparison.within_blocks(members)
    if oversized is not None:
        resolved = duplicates.distinct().withColumn("is_open", F.lit(False))
        duplicates = union_by_name(
            [
                duplicates,
                comparison.across_blocks(
                    oversized.join(resolved, "member", "left").fillna(True)
                ),
            ]
        )
    return line_keys.join(duplicates, "member", "left_anti")


def _distinct_lines(
    texts: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Return the earliest line for each word set, with its filter features and a unique ``member`` id."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        count_word_frequencies(texts, counter_bits)
    )
    schema = "digest_a long, digest_b long, id long, variant long, line int, size int, prefix array<int>, bitmap binary"
    features = map_batches(
        texts, partial(_compute_line_features, frequencies, threshold), schema
    )
    earliest = F.min(F.struct(*_LINE_KEY, "size", "prefix", "bitmap")).alias("earliest")
    deduplicated = features.groupBy("digest_a", "digest_b").agg(earliest)
    return deduplicated.select(
        F.monotonically_increasing_id().alias("member"), "earliest.*"
    )


def _compute_line_features(
    frequencies: Broadcast, threshold: Fraction, docs: pa.RecordBatch
) -> Columns:
    texts = Ragged.of_binary(docs["text"])
    line_offsets = np.union1d(
        texts.offsets, np.flatnonzero(texts.values == ord("\n")) + 1
    )
    words = word_sets.words(Ragged(texts.values, line_offsets))
    non_blank = np.flatnonzero(words.sizes)
    sets = word_sets.distinct(
        Ragged(words.values, np.unique(words.offsets)), frequencies.value.grade
    )

    doc_indices = np.searchsorted(texts.offsets, line_offsets[non_blank], "right") - 1
    line_numbers = non_blank - np.searchsorted(line_offsets, texts.offsets)[doc_indices]
    prefixes = set_filters.extract_prefixes(sets, threshold)
    # Words that collide on these 32 bits share a join key, which can only add candidates.
    tokens = Ragged((prefixes.values >> 22).astype(np.int32), prefixes.offsets)
    line_keys = (
        docs["id"].take(doc_indices),
        docs["variant"].take(doc_indices),
        line_numbers,
    )
    return (
        *word_sets.set_digests(sets),
        *line_keys,
        sets.sizes,
        tokens.to_lists(),
        set_filters.build_bitmaps(sets).to_binary(),
    )


def _build_neighbourhoods(
    lines: DataFrame, threshold: Fraction, hot_token_lines: int
) -> DataFrame:
    entries = lines.select(
        "member", "size", "bitmap", F.posexplode("prefix").alias("position", "token")
    )

    # A pair passes the positional filter only if the token is in the smaller line's index prefix: early enough that the
    # line could still match one of its own size. Lines from the same template only share words beyond that prefix.
    size, (numerator, denominator) = (
        F.col("size").cast("long"),
        threshold.as_integer_ratio(),
    )
    in_index_prefix = (size - F.col("position")) * (
        numerator + denominator
    ) >= 2 * numerator * size

    # Every strategy compares all pairs that can match, so an approximate count is enough to choose between them.
    stride = max(1, hot_token_lines // _HOT_TOKEN_SAMPLE_COUNT)
    sampled = entries.where(F.pmod(F.xxhash64("member"), stride) == 0)
    token_loads = sampled.groupBy("token").agg(
        (F.count("*") * stride / hot_token_lines).alias("load"),
        (F.count_if(in_index_prefix) * stride >= hot_token_lines).alias("is_crowd"),
    )
    hot_tokens, n_hot_tokens = store_counting(token_loads.where(F.col("load") >= 1))
    dense_neighbourhoods = []
    if n_hot_tokens:
        dense_entries = skew_join(
            entries.select("token", "member"),
            hot_tokens.where("is_crowd"),
            "token",
            "left_semi",
        )
        dense_neighbourhoods.append(
            dense_entries.select(F.xxhash64("token").alias("neighbourhood"), "member")
        )
        entries = _salt_hot_tokens(
            skew_join(entries, hot_tokens, "token", "left").where(
                "is_crowd is not true"
            ),
            in_index_prefix,
        )

    group_lines = partial(_group_candidate_lines, threshold)
    filtered = map_groups(
        entries,
        "token",
        group_lines,
        "neighbourhood long, member long",
        batch_bytes=4 << 20,
    )
    return union_by_name([filtered, *dense_neighbourhoods]).distinct()


def _salt_hot_tokens(entries: DataFrame, in_index_prefix: Column) -> DataFrame:
    """Salt each hot token into ``ceil(load)`` keys, replicating ``in_index_prefix`` entries to all of them."""
    n_salts = F.ceil("load")
    member_salt = F.array(F.pmod(F.hash("member"), n_salts))
    salt = F.explode(
        F.when(
            in_index_prefix & n_salts.isNotNull(), F.sequence(F.lit(0), n_salts - 1)
        ).otherwise(member_salt)
    )
    salted_token = F.when(F.isnull("salt"), F.col("token")).otherwise(
        F.hash("token", "salt")
    )
    return entries.withColumn("salt", salt).select(
        "member", "size", "bitmap", "position", salted_token.alias("token")
    )


def _group_candidate_lines(threshold: Fraction, entries: pa.RecordBatch) -> Columns:
    """Group each token's candidate pairs into connected components, labelled by their smallest member id."""
    entries = entries.take(
        np.argsort(
            entries["token"].to_numpy().astype(np.int64) << 32
            | entries["size"].to_numpy()
        )
    )
    tokens, positions, members = (
        entries[name].to_numpy() for name in ("token", "position", "member")
    )
    sizes = entries["size"].to_numpy().astype(np.int64)
    bitmaps = Ragged.of_binary(entries["bitmap"], np.uint64)

    roots = np.arange(len(tokens))
    for smaller, larger in set_filters.candidate_pairs(
        tokens, sizes, positions, bitmaps, threshold
    ):
        roots_differ = roots[smaller] != roots[larger]
        smaller = smaller[roots_differ]
        larger = larger[roots_differ]
        passes_filter = set_filters.passes_bitmap_filter(
            smaller, larger, sizes, bitmaps, threshold
        )
        union_sets(roots, smaller[passes_filter], larger[passes_filter])

    connected = np.flatnonzero(np.bincount(roots)[roots] > 1)
    labels = members.copy()
    np.minimum.at(labels, roots[connected], members[connected])
    return labels[roots[connected]], members[connected]


def _find_later_duplicates(threshold: Fraction, tiles: pa.RecordBatch) -> Columns:
    sets = word_sets.distinct(word_sets.words(Ragged.of_binary(tiles["text"])))
    is_duplicate = np.zeros(tiles.num_rows, bool)
    for rows, is_similar in word_sets.similarity_matrices(
        sets, run_offsets(tiles["tile"].to_numpy()), threshold
    ):
        np.fill_diagonal(is_similar, True)
        is_duplicate[rows] = is_similar.argmax(axis=1) < np.arange(len(is_similar))
    return [tiles["member"].filter(is_duplicate)]


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~has_words(line), i))
    )
    output_indices = F.sort_array(
        F.concat(F.coalesce(retained_indices, F.array()), blank_indices)
    )
    return let(
        F.transform(output_indices, lambda i: lines[i]),
        lambda output_lines: F.struct(
            F.array_join(output_lines, "\n").alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(lines) - F.array_size(output_lines), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        ),
    )
