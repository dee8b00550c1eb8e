"""Test nearest-neighbour search against a brute-force k-NN reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_clashing_columns
from tillworks.llm import neighbours, queries
from tillworks.llm.common.tasks import store_counting
from tillworks.llm.neighbours import (
    BlockingConfig,
    QuantisedVectors,
    nearest_neighbours,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def euclidean_distance(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += (a - b) * (a - b)
    return math.sqrt(total)


def brute_force_knn(vectors, query_ids, k=10):
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (euclidean_distance(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("dimensions", [1, 64, 2500])
def test_quantised_vectors_tightly_bound_exact_distances(dimensions):
    rng = np.random.default_rng(dimensions)
    left, right = rng.normal(size=(2, 40, dimensions)) * 10.0 ** rng.integers(
        -3, 4, size=(2, 40, 1)
    )
    lower, upper = QuantisedVectors.of(left).distance_bounds(QuantisedVectors.of(right))
    exact = np.linalg.norm(left[:, None] - right, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert np.median((upper - lower) / exact) < 0.03

    radii = np.append(np.sort(exact)[:-1, 5], np.inf)
    candidate_mask = np.zeros(exact.shape, bool)
    candidate_mask[
        QuantisedVectors.of(left).pairs_within(QuantisedVectors.of(right), radii)
    ] = True
    assert (candidate_mask == (lower <= radii[:, None])).all()


def test_sample_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample('sf0.1')}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        sorted(queries.nearest_embeddings(spark, sample("sf0.1")).collect()) == expected
    )


@pytest.mark.parametrize(
    "blocking", [BlockingConfig(), BlockingConfig(block_values=200, tile_rows=13)]
)
def test_ties_dense_clusters_and_mixed_scales_match_brute_force(spark, blocking):
    rng = np.random.default_rng(10)
    mixed_scale_points = rng.normal(size=(200, 8)) * 10.0 ** rng.integers(
        -20, 20, size=(200, 1)
    )
    cluster = 1 + rng.normal(size=(100, 8)) * 1e-5
    shuffled = rng.permutation(
        np.vstack([mixed_scale_points, cluster, np.ones((150, 8))])
    )
    vectors = dict(enumerate(shuffled.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 10, blocking
    )
    assert sorted(result_df.collect()) == brute_force_knn(vectors, range(0, 450, 7))


def test_later_waves_emit_only_candidates_that_improve_top_k(spark, monkeypatch):
    row_counts, original = [], neighbours.map_groups

    def record_row_counts(*args, **kwargs):
        output_df, count = store_counting(original(*args, **kwargs))
        row_counts.append(count)
        return output_df

    monkeypatch.setattr(neighbours, "map_groups", record_row_counts)
    rng = np.random.default_rng(11)
    points = rng.permutation(
        np.vstack([rng.normal(size=(2000, 4)), np.ones((1000, 4))])
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    query_ids = range(0, 3000, 100)
    n_blocks = 100
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 100 = 0"),
        vectors_df,
        10,
        BlockingConfig(points.size // n_blocks),
    )
    assert sorted(result_df.collect()) == brute_force_knn(vectors, query_ids)
    assert sum(row_counts[1:]) < 0.15 * 10 * len(query_ids) * n_blocks


@pytest.mark.parametrize(
    "query_blocks, candidate_blocks", [(1, 9), (1, 10**6), (36, 3600), (500, 7)]
)
def test_waves_cover_every_block_once_and_stay_bounded(query_blocks, candidate_blocks):
    waves = neighbours._plan_waves(query_blocks, candidate_blocks, cores=6)
    assert [block for wave in waves for block in wave] == list(range(candidate_blocks))
    assert max(map(len, waves)) * query_blocks <= max(
        96, candidate_blocks, query_blocks
    )
    assert len(waves) <= query_blocks + 7


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert sorted(nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
