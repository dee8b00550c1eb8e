"""Test passage deduplication and its index against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, to_ragged, with_clashing_columns
from tillworks.llm import passage_dedup, queries
from tillworks.llm.kernels import anchors
from tillworks.llm.kernels.arrays import Ragged
from tillworks.llm.kernels.run_index import RunIndex, build_suffix_array
from tillworks.llm.passage_dedup import mark_repeated_passages, remove_repeated_passages

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=30).map(
    bytes
)


def brute_force_byte_repeats(texts, window_size):
    texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + window_size]
        for data in texts.values()
        for i in range(len(data) - window_size + 1)
    )
    spans = {}
    for doc_id, data in texts.items():
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def brute_force_word_repeats(texts, width):
    occurrences = {}
    for doc_id, text in texts.items():
        words = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        for ngram in zip(*(words[offset:] for offset in range(width))):
            occurrences.setdefault(b" ".join(word[0] for word in ngram), []).append(
                (doc_id, ngram[0].start(), ngram[-1].end())
            )
    masks = {
        doc_id: bytearray(len((text or "").encode())) for doc_id, text in texts.items()
    }
    for doc_id, start, end in (
        span for spans in occurrences.values() if len(spans) > 1 for span in spans
    ):
        masks[doc_id][start:end] = b"x" * (end - start)
    return {
        doc_id: [match.span() for match in re.finditer(b"x+", mask)]
        for doc_id, mask in masks.items()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255, 256, 70_000]), max_size=30),
    st.integers(1, 6),
)
def test_suffix_array_is_sorted_for_any_alphabet_size(pattern, repetitions):
    symbols = pattern * repetitions
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols, np.uint32)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(SMALL_ALPHABET_BYTES, st.sampled_from([1, 1, 1, 2, 3])),
        min_size=1,
        max_size=5,
    )
)
def test_uint32_and_byte_symbols_give_same_matching_statistics(corpus):
    texts, copies = zip(*corpus)
    byte_texts = to_ragged(texts)
    uint32_texts = Ragged(
        ~(byte_texts.values.astype(np.uint32) << 24), byte_texts.offsets
    )
    expected, actual = (
        RunIndex.build(ragged, np.array(copies)).matching_statistics()
        for ragged in (byte_texts, uint32_texts)
    )
    assert actual.values.tolist() == expected.values.tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(SMALL_ALPHABET_BYTES, st.sampled_from([1, 1, 1, 2, 3])),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_match_at_other_positions(corpus):
    texts, copies = zip(*corpus)
    suffixes = Counter(
        text[i:]
        for text, count in corpus
        for i in range(len(text))
        for _ in range(count)
    )
    expected = [
        max(
            [0]
            + [
                len(commonprefix([suffix, other]))
                for other, count in suffixes.items()
                if other != suffix or count > 1
            ]
        )
        for text in texts
        for suffix in (text[i:] for i in range(len(text)))
    ]
    assert (
        RunIndex.build(to_ragged(texts), np.array(copies))
        .matching_statistics()
        .values.tolist()
        == expected
    )


def test_duplicate_texts_add_index_rows_but_no_runs():
    texts = to_ragged([b"abracadabra", b"cadabra"])
    unique_index, duplicated_index = (
        RunIndex.build(texts, np.array([copies, 1])) for copies in (1, 10**10)
    )
    assert len(duplicated_index.heads) == len(unique_index.heads)
    assert duplicated_index.bounds[-1] == 12 * 10**10 + 8


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_each_window_lies_in_one_segment_and_equal_windows_share_an_anchor(
    texts, seed_size, window_size
):
    seed_size, window_size = sorted((seed_size, window_size))
    seen, anchor_by_window = [], {}
    for text_idx, start, length, anchor, may_repeat in zip(
        *anchors.split_into_segments(to_ragged(texts), window_size, seed_size)
    ):
        starts = range(start, start + length - window_size + 1)
        windows = [texts[text_idx][i : i + window_size] for i in starts]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        seen += [(text_idx, i) for i in starts]
    assert seen == [
        (text_idx, i)
        for text_idx, data in enumerate(texts)
        for i in range(len(data) - window_size + 1)
    ]


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = []
    word_repeats = brute_force_word_repeats(sample_texts, 51)
    for doc_id, spans in brute_force_byte_repeats(sample_texts, 400).items():
        data = sample_texts[doc_id].encode()
        deduplicated = bytearray(data)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        byte_stats = (
            len(data) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        word_stats = sum(end - start for start, end in word_repeats[doc_id]), len(
            word_repeats[doc_id]
        )
        expected.append((doc_id, len(data), *byte_stats, *word_stats))
    assert sorted(
        queries.repeated_passages(spark, sample("sf0.001")).collect()
    ) == sorted(expected)


def test_passages_of_over_fifty_words_are_reported_below_400_bytes(
    spark, documents, tmp_path
):
    fifty_one, fifty = (
        " ".join(f"{prefix}{i:02}" for i in range(count))
        for prefix, count in [("a", 51), ("b", 50)]
    )
    texts = [
        f"é {fifty_one} one",
        "\t" + fifty_one.upper().replace(" ", "\r\n"),
        f"two {fifty}",
        f"{fifty} three",
    ]
    texts += ["x" * 401, None]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    counts = result_df.select(
        "n_removed", "n_spans", "n_word_repeat_bytes", "n_word_repeat_spans"
    ).collect()
    assert counts == [
        (0, 0, 203, 1),
        (0, 0, 253, 1),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (401, 1, 0, 0),
        (0, 0, 0, 0),
    ]


@pytest.mark.parametrize("width", [1, 12])
def test_reporting_hot_word_ngrams_separately_leaves_byte_repeats_unchanged(
    documents, width
):
    rng = random.Random(7)
    hot_passage = prose(rng, 30)
    synthetic_texts = [
        f"{prose(rng, 15)} {hot_passage} {prose(rng, 15)}" for _ in range(40)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "again " * 200, *synthetic_texts]))
    docs = documents(texts.items())
    marked_rows = mark_repeated_passages(
        docs, min_words=width, words_apart=True, shard_bytes=2000
    ).collect()
    assert {row.doc_id: row.repeats for row in marked_rows} == brute_force_byte_repeats(
        texts, 400
    )
    assert {
        row.doc_id: row.word_repeats for row in marked_rows
    } == brute_force_word_repeats(texts, width)


@pytest.mark.parametrize("min_bytes, shard_bytes", [(400, 1 << 18), (60, 600)])
def test_hot_passages_periodic_texts_and_edge_cases_match_brute_force(
    documents, min_bytes, shard_bytes
):
    rng = random.Random(5)
    hot_passage = prose(rng, 150)
    min_passage = prose(rng, 200)[:min_bytes]
    long_text = prose(rng, 50_000)
    texts = [f"{prose(rng, 30)} {hot_passage} {prose(rng, 30)}" for _ in range(60)]
    texts += [
        f"<{min_passage}>",
        f"[{min_passage}]",
        f"({min_passage[1:]})",
        min_passage[:20],
        min_passage[20:],
        long_text,
        f"{long_text[65_000:66_000]}!",
    ]
    texts += [
        "q" * min_bytes,
        "r" * (min_bytes + 1),
        ("abcdefg" * 100)[: min_bytes + 7],
        "é" * 900,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(enumerate(texts))
    marked_df = mark_repeated_passages(
        documents(texts.items()), min_bytes=min_bytes, shard_bytes=shard_bytes
    )
    assert {
        row.doc_id: row.repeats for row in marked_df.collect()
    } == brute_force_byte_repeats(texts, min_bytes)


def test_hot_passage_join_yields_at_most_one_span_per_occurrence(
    documents, monkeypatch
):
    rng = random.Random(5)
    hot_passage = prose(rng, 40)
    texts = dict(
        enumerate(
            [f"{prose(rng, 20)} {hot_passage} {prose(rng, 20)}" for _ in range(20)] * 10
        )
    )
    row_counts = []
    original_join = passage_dedup.skew_join

    def spy_join(occurrences_df, other_df, keys, *args):
        joined_df = original_join(occurrences_df, other_df, keys, *args)
        if keys == ["anchor", "digest"]:
            row_counts.append((joined_df.count(), occurrences_df.count()))
        return joined_df

    monkeypatch.setattr(passage_dedup, "skew_join", spy_join)
    marked_df = mark_repeated_passages(
        documents(texts.items()), min_bytes=60, shard_bytes=2000
    )
    assert {
        row.doc_id: row.repeats for row in marked_df.collect()
    } == brute_force_byte_repeats(texts, 60)
    assert len(row_counts) > 1 and all(
        n_spans <= n_occurrences for n_spans, n_occurrences in row_counts
    )


def test_removal_preserves_valid_utf8_with_edge_case_ids_and_clashing_columns(
    documents,
):
    # The characters on either side of the shared words have one of their two UTF-8 bytes in common.
    rows = [(1, "1é shared words é2"), (1, "3ũ shared words è4"), (2, None)] + [
        (None, "a repeated row")
    ] * 2
    docs = with_clashing_columns(documents(rows))
    cleaned_df = remove_repeated_passages(docs, min_bytes=10)
    assert sorted(cleaned_df.columns) == sorted(docs.columns)
    actual = Counter(cleaned_df.select("doc_id", "text").collect())
    assert actual == {(1, "12"): 1, (1, "34"): 1, (2, None): 1, (None, ""): 2}


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_repeated_word_ngrams_match_brute_force(documents):
    rng, width = random.Random(24), 6
    fragments = ["a ", "A\n", "bb  ", "é\t", "日本 ", "c "]
    synthetic_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(60)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "again " * 200, *synthetic_texts]))
    ngrams = []
    for doc_id, text in texts.items():
        words = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        for ngram in zip(*(words[offset:] for offset in range(width))):
            ngrams.append(
                (
                    tuple(word[0] for word in ngram),
                    doc_id,
                    ngram[0].start(),
                    ngram[-1].end(),
                )
            )
    counts = Counter(ngram for ngram, *_ in ngrams)
    spans = brute_force_byte_repeats(texts, 400)
    for ngram, doc_id, start, end in ngrams:
        spans[doc_id] += [(start, end)] * (counts[ngram] > 1)

    def get_covered_offsets(rows):
        return {
            doc_id: {i for start, end in doc_spans for i in range(start, end)}
            for doc_id, doc_spans in rows
        }

    marked_df = mark_repeated_passages(
        documents(texts.items()), min_words=width, shard_bytes=2000
    )
    assert get_covered_offsets(
        marked_df.select("doc_id", "repeats").collect()
    ) == get_covered_offsets(spans.items())
