"""Bin-pack document pieces into as few training sequences as possible, using a grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size, each a representative sample of lengths. Every pool evolves on
several islands, which run as separate tasks; between epochs, a shuffle migrates each island's best packing to the next
island in the ring. Evolution concentrates a pool's unused capacity in one last sequence, and the last sequences of all
pools are then packed together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.scratch import temporary_stages
from tillworks.llm.common.documents import hint_shuffle_hash, unused_column_name
from tillworks.llm.common.tasks import Columns, map_groups, store, store_counting
from tillworks.llm.kernels.bin_evolution import Island
from tillworks.llm.token_ids import load_tokenizer, tokenize_documents

SEQUENCE_TOKENS = 2048

_POPULATION_SCHEMA = (
    "island long, sizes array<int>, fitness array<long>, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings.

    Each pool of about ``pool_pieces`` pieces evolves on ``islands`` islands for ``epochs`` epochs. An island produces
    ``children`` new packings per epoch.
    """

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = True,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than that. Returns one
    row per piece: ``doc_id``, ``piece``, ``start``, ``length``, 32-bit ``ids`` (if ``keep_ids``), ``ids_crc32``,
    ``sequence_id`` and ``offset``. A null text is treated as empty, and every row is packed regardless of its id.
    """
    pieces = tokenize_documents(
        docs, load_tokenizer(tokenizer_path), end_id=end_id, piece_tokens=capacity
    )
    pieces = pieces.drop("position").withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity, evolution)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset``, keeping each sequence's total ``length`` within ``capacity``.

    Both are null for a row whose length is null or not between 1 and ``capacity``. Duplicate rows are packed as
    separate pieces. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_id_col = unused_column_name(pieces)
    is_partial = F.col("length").between(1, capacity - 1)
    with_row_id = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pieces, n_partial = store_counting(with_row_id, is_partial)
    with temporary_stages(pieces.sparkSession):
        assignments = _assign_sequences(
            pieces.where(is_partial).select(row_id_col, "length"),
            n_partial,
            capacity,
            evolution,
        )
        if n_partial > evolution.pool_pieces:
            assignments = _merge_last_sequences(store(assignments), capacity, evolution)
        assignments = store(assignments, outlast=True)
    is_full = pieces["length"] == capacity
    sequence_id = F.coalesce(
        assignments["sequence_id"], F.when(is_full, pieces[row_id_col])
    ).alias("sequence_id")
    offset = F.coalesce(assignments["offset"], F.when(is_full, 0)).alias("offset")
    joined = pieces.join(
        hint_shuffle_hash(assignments),
        pieces[row_id_col] == assignments["number"],
        "left",
    )
    return joined.select(pieces["*"], sequence_id, offset).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by sequence into its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", "doc_id", F.col("ids").cast("string").alias("ids"))
        )
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_join(pieces["ids"], "").cast("binary").alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _assign_sequences(
    items: DataFrame, n_items: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack ``n_items`` (id, length) rows into sequences, each identified by its smallest item id."""
    pool_id = F.pmod(
        F.xxhash64(F.lit(evolution.seed), "number"),
        max(1, -(-n_items // evolution.pool_pieces)),
    )
    members = F.sort_array(
        F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "number"))
    )
    pools = store(
        items.toDF("number", "length")
        .groupBy(pool_id.alias("pool"))
        .agg(members.alias("members"))
    )

    first_island_id = F.col("pool") * evolution.islands
    individuals = pools.select(
        F.explode(
            F.sequence(first_island_id, first_island_id + evolution.islands - 1)
        ).alias("island"),
        F.col("members.length").alias("sizes"),
    )
    for epoch in range(evolution.epochs):
        evolve = partial(_evolve_island, capacity, evolution, epoch)
        individuals = map_groups(
            individuals,
            "island",
            evolve,
            _POPULATION_SCHEMA,
            batch_bytes=0,
            spread=True,
        )

    best_packings = individuals.groupBy(
        F.expr(f"island div {evolution.islands}").alias("pool")
    ).agg(F.min(F.struct("fitness", "packing"))["packing"].alias("bin"))
    bin_window = Window.partitionBy("pool", "bin").orderBy("members.number")
    return (
        pools.join(best_packings, "pool")
        .select("pool", F.inline(F.arrays_zip("members", "bin")))
        .select(
            "members.*",
            F.min("members.number").over(bin_window).alias("sequence_id"),
            (F.sum("members.length").over(bin_window) - F.col("members.length")).alias(
                "offset"
            ),
            (F.col("bin") == 0).alias("is_last"),
        )
    )


def _merge_last_sequences(
    assignments: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    last_sequences, n_sequences = store_counting(
        assignments.where("is_last")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"))
    )
    repacked = _assign_sequences(
        last_sequences, n_sequences, capacity, evolution
    ).select("number", "sequence_id", "offset")
    return assignments.join(
        repacked.toDF("sequence_id", "merged_id", "shift"), "sequence_id", "left"
    ).select(
        "number",
        F.coalesce("merged_id", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _evolve_island(
    capacity: int, evolution: EvolutionConfig, epoch: int, residents: pa.RecordBatch
) -> Columns:
    """Evolve an island for one epoch and copy its best packing to the next island. Deterministic on task retry."""
    island_id = residents["island"][0].as_py()
    sizes = residents["sizes"][0].values.to_numpy()
    island = Island(
        sizes, capacity, np.random.default_rng([evolution.seed, island_id, epoch])
    )
    if epoch:
        population = sorted(
            residents["packing"].to_numpy(False), key=np.ndarray.tobytes
        )
    else:
        population = island.founders(evolution.population)
    population = island.evolve(population, evolution.population, evolution.children)

    output_packings = [*population, population[0]]
    relabelled_by_load = [
        np.argsort(np.argsort(island.loads(packing)))[packing]
        for packing in output_packings
    ]
    next_island_id = (
        island_id - island_id % evolution.islands + (island_id + 1) % evolution.islands
    )
    target_islands = [island_id] * len(population) + [next_island_id]
    return (
        target_islands,
        [sizes] * len(target_islands),
        list(map(island.fitness, relabelled_by_load)),
        relabelled_by_load,
    )
