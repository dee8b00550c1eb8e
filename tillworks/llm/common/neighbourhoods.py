"""Compare texts within each neighbourhood (a group of candidate matches) without materializing all pairs.

``members`` has a row with the ``text`` of each ``member`` of each ``neighbourhood``. A comparison function receives
complete tiles (bounded sets of these rows that share a ``tile`` value) and returns a row for each ``member`` that
matches an earlier one. A member may have several texts, but rows must be unique.

A small neighbourhood is a single tile. An oversized one is first hash-partitioned into blocks that are only compared
internally, which resolves a group of near-duplicates in linear time. Only the unresolved members are then compared
with all others, one pair of blocks at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.llm.common.tasks import BatchFunction, map_groups, store, store_counting


class BlockConfig(NamedTuple):
    """Target average block sizes. These affect performance only, never the result."""

    members_alone: int = 64
    members_in_pairs: int = 384
    text_bytes: int = 2 << 20


class TileComparison(NamedTuple):
    """A ``routine`` applied to complete tiles, its output ``schema``, and the sort ``order`` it expects within a tile."""

    routine: BatchFunction
    schema: str
    order: Sequence[str]
    blocks: BlockConfig

    def within_blocks(self, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the matches within blocks, and the members of oversized neighbourhoods (``None`` if there are none).

        The earliest member of a block has nothing to match, so unmatched members are reassigned to new blocks for as
        long as each iteration at least halves their number.
        """
        oversized, num_oversized = store_counting(
            self._crowds(members, self.blocks.members_alone)
        )
        matches = [
            self._matches_in_blocks(
                skew_join(members, oversized, "neighbourhood", "left"), 0
            )
        ]
        if not num_oversized:
            return matches[0], None
        oversized_members = unmatched = skew_join(
            members, oversized, "neighbourhood", "left_semi"
        )
        for iteration in itertools.count(1):
            unmatched = unmatched.join(
                matches[-1].select("member"), "member", "left_anti"
            )
            previous_sizes = oversized.select(
                "neighbourhood", F.col("size").alias("size_before")
            )
            oversized = self._crowds(unmatched, self.blocks.members_in_pairs).join(
                previous_sizes, "neighbourhood"
            )
            oversized, num_oversized = store_counting(
                oversized.where(2 * F.col("size") <= F.col("size_before")).drop(
                    "size_before"
                )
            )
            if not num_oversized:
                return union_by_name(matches), oversized_members
            matches.append(
                self._matches_in_blocks(
                    skew_join(unmatched, oversized, "neighbourhood"), iteration
                )
            )

    def across_blocks(self, members: DataFrame) -> DataFrame:
        """Compare each unresolved (``is_open``) member with the rest of its neighbourhood and return the matches."""
        members = store(members)
        is_open = F.col("is_open")
        block_size = self.blocks.members_in_pairs
        block_counts = members.groupBy("neighbourhood").agg(
            self._block_count(block_size, is_open).alias("open"),
            self._block_count(block_size, ~is_open).alias("settled"),
        )
        row_hash = F.xxhash64("member", "text")
        block_id = F.when(is_open, F.pmod(row_hash, "open")).otherwise(
            F.col("open") + F.pmod(row_hash, "settled")
        )
        num_partner_blocks = F.col("open") + F.when(
            is_open, F.col("settled")
        ).otherwise(0)
        tiles = (
            skew_join(members, block_counts.where(F.col("open") > 0), "neighbourhood")
            .select(
                "*",
                block_id.alias("own"),
                F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)).alias(
                    "partner"
                ),
            )
            .withColumn(
                "tile",
                F.xxhash64(
                    "neighbourhood",
                    F.least("own", "partner"),
                    F.greatest("own", "partner"),
                ),
            )
        )
        return self._compared(tiles)

    def _crowds(self, members: DataFrame, block_size: int) -> DataFrame:
        sizes = members.groupBy("neighbourhood").agg(
            F.count("*").alias("size"),
            self._block_count(block_size, F.lit(True)).alias("blocks"),
        )
        return sizes.where(F.col("blocks") > 1)

    def _block_count(self, block_size: int, condition: Column) -> Column:
        num_rows = F.count_if(condition)
        blocks_by_bytes = (
            F.sum(F.when(condition, F.octet_length("text"))) / self.blocks.text_bytes
        )
        return F.least(
            num_rows, F.ceil(F.greatest(num_rows / block_size, blocks_by_bytes))
        )

    def _matches_in_blocks(self, members: DataFrame, iteration: int) -> DataFrame:
        block_id = F.pmod(
            F.xxhash64(F.lit(iteration), "neighbourhood", "member", "text"), "blocks"
        )
        return store(
            self._compared(
                members.withColumn("tile", F.xxhash64("neighbourhood", block_id))
            )
        )

    def _compared(self, tiles: DataFrame) -> DataFrame:
        required_columns = dict.fromkeys(["tile", "member", *self.order, "text"])
        return map_groups(
            tiles.select(*required_columns),
            "tile",
            self.routine,
            self.schema,
            self.order,
        )
