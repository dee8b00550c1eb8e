"""Test near-duplicate detection against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_components,
    prose,
    with_clashing_columns,
    split_words,
)
from tillworks.core.scratch import materialize
from tillworks.llm import queries
from tillworks.llm.common import union_find
from tillworks.llm.common.neighbourhoods import BlockConfig, TileComparison
from tillworks.llm.kernels import superminhash
from tillworks.llm.kernels.arrays import Ragged, random_uint64, sizes_to_offsets
from tillworks.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_duplicate_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]) > 0
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in reference_components(shingles, edges).items()
    )


def reference_superminhash(elements, n_slots):
    """Compute a SuperMinHash signature using each element's full permutation, without early stopping."""
    signature = [2**64 - 1] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            random_bits = int(random_uint64(np.array([element]), rank)[0])
            swap_index = rank + ((random_bits & 0xFFFFFFFF) * (n_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | random_bits >> 16
            )
    return signature


def test_early_stopping_leaves_signatures_unchanged():
    sizes = np.array([1, 0, 2, 7, 40, 300])
    sets = Ragged(
        random_uint64(np.arange(sizes.sum(), dtype=np.uint64), 9),
        sizes_to_offsets(sizes),
    )
    expected = [
        reference_superminhash(elements, 16)
        for elements in np.split(sets.values, sets.offsets[1:-1])
    ]
    assert superminhash.compute_signatures(sets, 16).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    n_trials, n_slots = 2000, 64
    elements = random_uint64(np.arange(n_trials * 40, dtype=np.uint64), 0).reshape(
        n_trials, 40
    )
    left, right = (
        Ragged(subset.ravel(), np.arange(n_trials + 1) * 30)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (
        superminhash.compute_signatures(left, n_slots)
        == superminhash.compute_signatures(right, n_slots)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / n_slots


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert sorted(
        queries.near_duplicates(spark, sample("sf0.001")).collect()
    ) == brute_force_duplicate_groups(sample_texts)


@pytest.mark.parametrize(
    "blocks",
    [BlockConfig(), BlockConfig(members_alone=4, members_in_pairs=6, text_bytes=3000)],
)
def test_dense_clusters_chains_and_edge_case_texts_match_brute_force(documents, blocks):
    rng = random.Random(1)
    base_text = prose(rng, 90)
    long_text = prose(rng, 60_000)
    chain = [prose(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [
        apply_random_edits(rng, base_text, rng.randrange(1, 8)) for _ in range(120)
    ]
    short_texts = ["ONE", "Éa", "éa", "a b", "a  B\n"]
    texts = [
        *cluster,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    rng.shuffle(texts)
    texts = {7 * i - 300: text for i, text in enumerate(texts)}
    groups_df = near_duplicate_groups(
        documents(texts.items()), NearDedupConfig(blocks=blocks)
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts)


def test_threshold_is_inclusive_with_edge_case_ids_and_clashing_columns(documents):
    ten_words = "a b c d e f g h i j"
    other_text = "k l m n o p q r s t u v w x y"
    rows = [
        (1, ten_words),
        (2, f"{ten_words} k l"),
        (2, f"{ten_words} k l"),
        (3, other_text),
        (4, f"{other_text} 1 2 3 4"),
        (None, ten_words),
        (5, None),
    ]
    docs = with_clashing_columns(documents(rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        1,
        3,
        4,
        5,
        None,
    ]


def test_deduplicates_reingested_documents_regardless_of_input_order(spark):
    rows = [
        (doc_id, text, {"feed": feed})
        for doc_id in (1, None)
        for text in ("a b", "c d", None)
        for feed in "xyz"
    ]
    schema = "doc_id long, text string, `row.notes` map<string, string>"
    input_dfs = (
        with_clashing_columns(spark.createDataFrame(ordered_rows, schema))
        for ordered_rows in (rows, rows[::-1])
    )
    actual, actual_reversed = (
        sorted((row[:3] for row in drop_near_duplicates(docs).collect()), key=str)
        for docs in input_dfs
    )
    assert [row[:2] for row in actual] == sorted({row[:2] for row in rows}, key=str)
    assert actual == actual_reversed and all(row in rows for row in actual)


def test_deduplication_shuffles_texts_once(spark, sample):
    docs = queries.read_table(spark, sample("sf0.001"), "documents")
    deduped_df = drop_near_duplicates(materialize(docs.union(docs)))
    assert len(deduped_df.collect()) == drop_near_duplicates(docs).count()
    assert (
        "ReusedExchange [doc_id"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_yields_no_groups(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_compared_row_count_is_linear_for_large_near_duplicate_group(
    documents, monkeypatch
):
    row_counts = []
    original = TileComparison._compared
    monkeypatch.setattr(
        TileComparison,
        "_compared",
        lambda *args: row_counts.append(args[1].count()) or original(*args),
    )
    base_text = prose(random.Random(2), 200)
    docs = documents((i, f"{base_text} tail{i}") for i in range(1500))
    groups_df = near_duplicate_groups(
        docs, NearDedupConfig(blocks=BlockConfig(members_alone=8, members_in_pairs=8))
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(row_counts) < 4 * 1500


def test_duplicate_rows_and_ids_do_not_cause_tile_skew(documents, monkeypatch):
    tile_sizes = []
    original = TileComparison._compared

    def record_tile_sizes(comparison, tiles):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original(comparison, tiles)

    monkeypatch.setattr(TileComparison, "_compared", record_tile_sizes)
    base_text = prose(random.Random(4), 200)
    docs = documents(
        [*[(1, base_text)] * 300, *((2, f"{base_text} tail{i}") for i in range(300))]
    )
    assert [row.component_id for row in near_duplicate_groups(docs).collect()] == [
        1
    ] * 600
    assert max(tile_sizes) < 2 * BlockConfig().members_alone


def test_connected_components_converge_in_few_passes_on_long_chain(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    passes, original = [], union_find.store_counting
    monkeypatch.setattr(
        union_find, "store_counting", lambda *args: passes.append(1) or original(*args)
    )
    ids = random.Random(3).sample(range(3000), 3000)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])]
    components_df = union_find.components(
        spark.createDataFrame(edges, "member long, root long")
    )
    assert sorted(components_df.collect()) == [(member, 0) for member in range(1, 3000)]
    assert len(passes) <= 14
