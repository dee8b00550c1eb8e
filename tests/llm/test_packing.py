"""Test that sequence packing places every token exactly once and keeps the sequence count low."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tillworks.llm import queries
from tillworks.llm.kernels.bin_evolution import Island
from tillworks.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from tillworks.llm.queries import BYTE_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_sizes(n_bins, capacity=1000):
    """Generate sizes that exactly fill ``n_bins`` bins with three items each, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(7)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 260, n_bins)
    return rng.permutation(np.concatenate([first, second, capacity - first - second]))


def test_sample_pieces_match_reference_and_minimise_sequence_count(
    spark, sample, sample_texts, ids_of
):
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = ids_of(text)
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            piece_tokens = token_ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    checksum,
                )
            )
    pieces = queries.packed_sequences(spark, sample("sf0.001")).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert count_gapless_sequences(pieces, 2048) == -(
        -sum(piece.length for piece in pieces) // 2048
    )


@pytest.mark.parametrize("capacity", [2, 3, 10, 100])
def test_offspring_are_valid_packings(capacity):
    rng = np.random.default_rng(capacity)
    for n_items in (1, 2, 5, 60):
        island = Island(rng.integers(1, capacity, n_items), capacity, rng)
        recipient, donor = island.founders(2)
        for _ in range(30):
            recipient, donor = island.mutate(donor), island.crossover(recipient, donor)
            for packing in (recipient, donor):
                assert (
                    packing.min() == 0
                    and 0
                    < island.loads(packing).min()
                    <= island.loads(packing).max()
                    <= capacity
                )


def test_evolution_improves_on_initial_population():
    rng = np.random.default_rng(8)
    island = Island(rng.integers(200, 500, 600), 1000, rng)
    initial_population = island.founders(4)
    assert island.evolve(initial_population, 4, 300)[0].max() < min(
        packing.max() for packing in initial_population
    )


def test_multi_pool_packing_outperforms_best_fit_and_is_deterministic(spark):
    sizes = make_triplet_sizes(300)
    pieces_df = spark.createDataFrame([(int(size),) for size in sizes], "length long")
    first_run, second_run = (
        sorted(pack_pieces(pieces_df, 1000, EvolutionConfig(pool_pieces=300)).collect())
        for _ in range(2)
    )
    n_best_fit_bins = (
        Island(sizes, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    assert sorted(piece.length for piece in first_run) == sorted(sizes)
    assert 300 <= count_gapless_sequences(first_run, 1000) < 0.95 * n_best_fit_bins
    assert first_run == second_run


def test_merges_trailing_sequences_across_pools(spark):
    pieces = pack_pieces(
        spark.range(200).selectExpr("1 as length"),
        1000,
        EvolutionConfig(pool_pieces=20),
    ).collect()
    assert count_gapless_sequences(pieces, 1000) == 1


def test_invalid_lengths_get_null_offsets(frame):
    pieces_df = with_clashing_columns(
        frame("length int", (None,), (0,), (-3,), (11,), (10,), (4,))
    )
    offset_by_length = {
        row.length: row.offset for row in pack_pieces(pieces_df, 10).collect()
    }
    assert offset_by_length == {None: None, 0: None, -3: None, 11: None, 10: 0, 4: 0}


def test_sequences_preserve_all_tokens_of_edge_case_rows(documents, ids_of):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(random.Random(9), 5000), " a" * 63, " a" * 64]
        ),
        (None, "no id"),
        (4, "one"),
    ]
    docs = with_clashing_columns(documents(rows))
    packed_df = pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=0, capacity=64
    )
    pieces = packed_df.collect()
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    token_ids_by_doc = {doc_id: ids_of(text) for doc_id, text in rows}
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    assert sum(map(len, sequences.values())) == sum(
        len(token_ids_by_doc[doc_id]) for doc_id, _ in rows
    )
    for piece in pieces:
        actual = sequences[piece.sequence_id][piece.offset :]
        expected = token_ids_by_doc[piece.doc_id][piece.start :]
        assert actual[: piece.length] == expected[: piece.length]


def test_empty_input_yields_no_pieces(documents):
    assert queries.packed(documents([])).collect() == []
