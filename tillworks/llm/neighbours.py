"""Exact k-nearest-neighbour search by Euclidean distance, using a block matrix join over 8-bit quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of a query and a candidate block (a cell) runs
in one task, where tiled integer dot products give the quantised distances. By the triangle inequality, these differ
from the true distances by at most the sum of the two quantisation errors, so nearly all pairs can be pruned without
losing a true neighbour. The rest are rescored in double precision and merged with heaps, across tiles and then blocks.

Candidate blocks are processed in waves of increasing size, and each query carries its current k-th best as a bound. A
task emits only results that beat it, so a query's partial results grow logarithmically with the number of blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.core.scratch import materialize_observed, temporary_stages
from tillworks.llm.common.documents import hint_shuffle_hash
from tillworks.llm.common.tasks import Columns, map_groups, map_partitions, store
from tillworks.llm.kernels.arrays import Ragged, concat_ranges

_LARGEST_CODE = 127
# Dot products of codes use float32 matrix multiplication, which is exact for up to this many terms.
_EXACT_TERMS = 2**24 // _LARGEST_CODE**2
_ROUNDING_SHARE = 1e-6
_VALUES_AT_ONCE = 1 << 18
_WAVE_GROWTH = 8
_CELLS_PER_CORE = 16
_RANKED = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class BlockingConfig:
    """Block and tile sizes: about ``block_values`` vector components per block, ``tile_rows`` vectors per tile side."""

    block_values: int = 1 << 21
    tile_rows: int = 1024


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``, with each approximation's squared norm and quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise each row, scaling by its largest absolute component. Rows must not be all zero."""
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        codes = np.rint(vectors / max_abs * _LARGEST_CODE).astype(np.int8)
        dequantised = codes * (max_abs / _LARGEST_CODE)
        squared_norms = (dequantised**2).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_SHARE * np.sqrt(squared_norms)
        return cls(codes, max_abs[:, 0] / _LARGEST_CODE, squared_norms, errors)

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances between ``self`` and ``other``."""
        cross_terms = self._products(other) * np.outer(-2 * self.scales, other.scales)
        distances = np.sqrt(
            np.maximum(cross_terms + np.add.outer(self.squares, other.squares), 0)
        )
        max_error = np.add.outer(self.errors, other.errors)
        return distances - max_error, distances + max_error

    def pairs_within(
        self, other: QuantisedVectors, max_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices (i, j) into ``self`` and ``other`` whose distance lower bound is at most ``max_distances[i]``.

        Solving for the dot product of codes gives a rank-three threshold matrix, so each pair costs one comparison.
        """
        radii = max_distances + self.errors
        left = np.stack(
            [self.squares - radii**2, np.ones(len(radii)), -2 * radii]
        ) / (2 * self.scales)
        right = (
            np.stack(
                [
                    np.ones(len(other.codes)),
                    other.squares - other.errors**2,
                    other.errors,
                ]
            )
            / other.scales
        )
        with np.errstate(invalid="ignore"):
            is_pruned = self._products(other) < left.T @ right
        return np.divmod(np.flatnonzero(~is_pruned), len(other.codes))

    def _products(self, other: QuantisedVectors) -> np.ndarray:
        def multiply_slice(start: int) -> np.ndarray:
            left, right = (
                side.codes[:, start : start + _EXACT_TERMS].astype(np.float32)
                for side in (self, other)
            )
            return left @ right.T

        products = multiply_slice(0)
        for start in range(_EXACT_TERMS, self.codes.shape[1], _EXACT_TERMS):
            products = np.add(products, multiply_slice(start), dtype=np.float64)
        return products


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the distance, and ties go to the smaller id. A query
    never matches a row with its own id or a vector of a different dimension. Rows with a null id are ignored, as are
    vectors that are null, empty or all zero, or have a null or non-finite component. Duplicate rows count once;
    different vectors with the same query id share one result list.
    """
    spark = queries.sparkSession
    with temporary_stages(spark):
        queries, n_query_values = _filter_valid_vectors(queries)
        candidates, n_candidate_values = _filter_valid_vectors(candidates)
        query_blocks = max(1, -(-n_query_values // blocking.block_values))
        cores = spark.sparkContext.defaultParallelism
        waves = _plan_waves(
            query_blocks, -(-n_candidate_values // blocking.block_values), cores
        )
        candidate_blocks = waves[-1].stop

        first_query_cell = F.pmod(F.xxhash64("vec_id"), query_blocks) * candidate_blocks
        candidate_block_id = F.pmod(F.xxhash64("vec_id"), candidate_blocks)
        candidate_cells = F.sequence(
            candidate_block_id,
            F.lit(query_blocks * candidate_blocks - 1),
            F.lit(candidate_blocks),
        )
        search, top_k = partial(
            _nearest_in_cell, k, blocking.tile_rows
        ), spark.createDataFrame([], _RANKED).limit(0)
        for wave in waves:
            kth_best = (
                top_k.where(F.col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "last_id", "reach")
            )
            query_cells = F.sequence(
                first_query_cell + wave[0], first_query_cell + wave[-1]
            )
            wave_queries = _replicate_to_cells(
                queries.join(hint_shuffle_hash(kth_best), "vec_id", "left"),
                query_cells,
                is_query=True,
            )
            wave_candidates = _replicate_to_cells(
                candidates.where(candidate_block_id.between(wave[0], wave[-1])),
                candidate_cells,
                is_query=False,
            )
            schema = "query_id long, score double, vec_id long"
            matches = map_groups(
                union_by_name([wave_queries, wave_candidates]),
                "cell",
                search,
                schema,
                ["vec_id"],
                batch_bytes=0,
                spread=True,
            )
            by_query = (
                union_by_name([matches, top_k.drop("rank")])
                .repartition("query_id")
                .sortWithinPartitions("query_id")
            )
            top_k = store(
                map_partitions(by_query, partial(_merge_top_k, k), _RANKED),
                outlast=wave == waves[-1],
            )
        return top_k


def _plan_waves(query_blocks: int, candidate_blocks: int, cores: int) -> list[range]:
    """Return the range of candidate blocks for each wave. Small tables get extra blocks to keep all cores busy.

    A wave is limited to a few cells per core, or as many as there are candidate blocks, to bound shuffle disk usage.
    """
    waves = [range(max(1, cores // query_blocks))]
    max_wave_size = max(
        1, max(_CELLS_PER_CORE * cores, candidate_blocks) // query_blocks
    )
    while (start := waves[-1].stop) < candidate_blocks:
        waves.append(
            range(
                start,
                min(start * _WAVE_GROWTH, start + max_wave_size, candidate_blocks),
            )
        )
    return waves


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .where(is_valid)
        .distinct()
    )
    valid_vectors, metrics = materialize_observed(
        valid_vectors, store, values=F.sum(F.array_size("embedding"))
    )
    return valid_vectors, metrics["values"] or 0


def _replicate_to_cells(
    vectors: DataFrame, cells: Column, *, is_query: bool
) -> DataFrame:
    replicated = vectors.withColumn("is_query", F.lit(is_query)).withColumn(
        "cell", F.explode(cells)
    )
    return replicated.withColumn(
        "cell", F.shiftleft(F.array_size("embedding").cast("long"), 40) + F.col("cell")
    )


def _nearest_in_cell(k: int, tile_rows: int, cell: pa.RecordBatch) -> Columns:
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy(False)
    vectors = (
        cell["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    )

    def build_tiles(rows: np.ndarray) -> list[tuple[np.ndarray, QuantisedVectors]]:
        tiles = (
            rows[start : start + tile_rows] for start in range(0, len(rows), tile_rows)
        )
        return [(tile, QuantisedVectors.of(vectors[tile])) for tile in tiles]

    initial_bounds = cell["reach"].fill_null(np.inf).to_numpy()
    initial_kth_ids = cell["last_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    # Identical vectors tie, so only the smallest ids can make the top k. Keep one extra in case it is the query's id.
    matches = []
    candidate_tiles = build_tiles(
        _limit_duplicate_vectors(vectors, np.flatnonzero(~is_query), k + 1)
    )
    for queries, query_codes in build_tiles(np.flatnonzero(is_query)):
        # Each heap holds a query's current top k, negated to form a max-heap with the worst match at the root.
        heaps: list[list[tuple[float, int]]] = [[] for _ in queries]
        bounds = initial_bounds[queries]
        kth_ids = initial_kth_ids[queries]
        for candidates, candidate_codes in candidate_tiles:
            if len(candidates) > k and (is_unbounded := np.isinf(bounds)).any():
                _, upper_bounds = query_codes.distance_bounds(candidate_codes)
                upper_bounds[ids[queries, None] == ids[candidates]] = np.inf
                np.fmin(
                    bounds,
                    np.partition(upper_bounds, k - 1)[:, k - 1],
                    out=bounds,
                    where=is_unbounded,
                )
            rows, columns = query_codes.pairs_within(candidate_codes, bounds)
            scores = _euclidean_distances(vectors, queries[rows], candidates[columns])
            candidate_ids = ids[candidates[columns]]
            is_better = (scores < bounds[rows]) | (scores == bounds[rows]) & (
                candidate_ids <= kth_ids[rows]
            )
            is_better &= candidate_ids != ids[queries[rows]]
            for row, score, vec_id in zip(
                rows[is_better].tolist(),
                scores[is_better].tolist(),
                candidate_ids[is_better].tolist(),
            ):
                heap = heaps[row]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (-score, -vec_id)
                )
                if len(heap) == k:
                    bounds[row], kth_ids[row] = -heap[0][0], -heap[0][1]
        matches += [
            (query_id, -score, -vec_id)
            for query_id, heap in zip(ids[queries], heaps)
            for score, vec_id in heap
        ]
    return list(zip(*matches)) or [[], [], []]


def _limit_duplicate_vectors(
    vectors: np.ndarray, rows: np.ndarray, count: int
) -> np.ndarray:
    """Keep the first ``count`` of ``rows`` for each distinct vector, in row order."""
    vector_bytes = Ragged(
        vectors[rows].ravel(), np.arange(len(rows) + 1) * vectors.shape[1]
    ).to_binary()
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    return np.sort(
        rows[np.argsort(group_ids, kind="stable")][
            concat_ranges(0, np.bincount(group_ids)) < count
        ]
    )


def _euclidean_distances(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the distance for each pair of rows, summing sequentially for bit-identical results across machines."""
    squared_distances = np.empty(len(left))
    batch_size = max(1, _VALUES_AT_ONCE // vectors.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        squared_distances[batch] = (
            (vectors[left[batch]] - vectors[right[batch]]) ** 2
        ).cumsum(axis=1)[:, -1]
    return np.sqrt(squared_distances)


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ranked = []
    for query_id, matches in groupby(rows, itemgetter(0)):
        nearest = heapq.nsmallest(k, matches)
        ranked += [
            (query_id, rank, vec_id, score)
            for rank, (_, score, vec_id) in enumerate(nearest, 1)
        ]
        if len(ranked) >= 10_000:
            yield list(zip(*ranked))
            ranked = []
    if ranked:
        yield list(zip(*ranked))
