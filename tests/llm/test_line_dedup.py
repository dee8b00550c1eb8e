"""Test line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_clashing_columns,
    split_words,
)
from tillworks.llm import queries
from tillworks.llm.common.neighbourhoods import BlockConfig, TileComparison
from tillworks.llm.line_dedup import LineDedupConfig, remove_repeated_lines

RESULT_COLUMNS = ["doc_id", "n_lines", "n_removed_lines", "text"]


def brute_force_line_dedup(texts, threshold=0.8):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets, results = [], []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = set(split_words(line))
            below_threshold = (
                (numerator + denominator) * len(words & seen)
                < numerator * (len(words) + len(seen))
                for seen in seen_word_sets
            )
            if not words or all(below_threshold):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                None if text is None else "\n".join(retained_lines),
            )
        )
    return results


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert sorted(
        queries.repeated_lines(spark, sample("sf0.001")).collect()
    ) == brute_force_line_dedup(sample_texts)


@pytest.mark.parametrize(
    "join",
    [
        LineDedupConfig(),
        LineDedupConfig(threshold=0.5, counter_bits=4),
        LineDedupConfig(
            threshold=0.75,
            hot_token_lines=12,
            blocks=BlockConfig(members_alone=4, members_in_pairs=6),
        ),
    ],
)
def test_dense_clusters_and_edge_case_lines_match_brute_force(documents, join):
    rng = random.Random(4)
    base_lines = [prose(rng, size, 10**6) for size in (4, 9, 20, 100, 220, 500, 4000)]
    lines = [
        apply_random_edits(rng, base, rng.randrange(2 + base.count(" ") // 4))
        for base in base_lines
        for _ in range(25)
    ]
    lines += [prose(rng, rng.randrange(9), 14) for _ in range(400)] + [
        "the same footer"
    ] * 200
    rng.shuffle(lines)
    texts = (
        ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    rng.shuffle(texts)
    texts = {3 * i - 50: text for i, text in enumerate(texts)}
    result_df = remove_repeated_lines(documents(reversed(texts.items())), join).select(
        *RESULT_COLUMNS
    )
    assert sorted(result_df.collect()) == brute_force_line_dedup(texts, join.threshold)


def test_lines_sharing_a_template_are_not_compared(documents, monkeypatch):
    row_counts = []
    original = TileComparison._compared
    monkeypatch.setattr(
        TileComparison,
        "_compared",
        lambda *args: row_counts.append(args[1].count()) or original(*args),
    )
    docs = documents((i, f"row {i} of the table") for i in range(3000))
    assert (
        remove_repeated_lines(docs, LineDedupConfig(hot_token_lines=100))
        .where("n_removed_lines > 0")
        .count()
        == 0
    )
    assert sum(row_counts) == 0


def test_template_only_line_matches_across_all_hot_token_partitions(documents):
    texts = {i: f"row {i} of the table" for i in range(200)} | {60: "row of the table"}
    result_df = remove_repeated_lines(
        documents(texts.items()), LineDedupConfig(hot_token_lines=20)
    ).select(*RESULT_COLUMNS)
    assert sorted(result_df.collect()) == brute_force_line_dedup(texts)


def test_handles_chained_matches_ties_edge_case_ids_and_clashing_columns(documents):
    rows = [(1, "a b c d\n\nD C B A"), (3, "a b c d e f"), (None, "new\nlast")] + [
        (2, "a b c d e\nnew")
    ] * 2
    docs = with_clashing_columns(documents(rows))
    result_df = remove_repeated_lines(docs)
    assert result_df.columns == [*docs.columns, "n_removed_lines"]
    assert sorted(result_df.select(*RESULT_COLUMNS, "line").collect(), key=str) == [
        (1, 3, 1, "a b c d\n", "mine"),
        (2, 2, 1, "new", "mine"),
        (2, 2, 1, "new", "mine"),
        (3, 1, 1, "", "mine"),
        (None, 2, 1, "last", "mine"),
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: "\n"}])
def test_handles_empty_input_and_blank_texts(documents, texts):
    result_df = remove_repeated_lines(documents(texts.items())).select(*RESULT_COLUMNS)
    assert sorted(result_df.collect()) == brute_force_line_dedup(texts)


def test_line_in_duplicate_row_does_not_match_itself(documents):
    line = "a b c d e f g h i j"
    result_df = remove_repeated_lines(
        documents([(1, line), (1, line), (2, f"{line} k")])
    )
    assert sorted(result_df.select("doc_id", "text").collect()) == [
        (1, line),
        (1, line),
        (2, ""),
    ]
