"""Parquet tables written in numbered batches, so updates are idempotent and their cost scales with the changed data.

Each batch has its own directory and is visible only once Spark has committed it. Rewriting a batch overwrites it,
and a job that reads only the batches ``before`` its own gets the same input on every retry.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.core.joins import single_row_frame, skew_join, union_by_name
from tillworks.core.paths import child_names, exists, join_path

_PREFIX = "batch="


class AppendTable:
    """An append-only table, stored as an ordinary Parquet table partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as one batch, overwriting any existing data for ``batch_id``."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(batch_id), mode="overwrite")

    def batches(self, *, after: float = -math.inf) -> list[int]:
        """Return the sorted IDs of committed batches. Writes are sequential, so only the last can be incomplete."""
        names = (
            name.removeprefix(_PREFIX)
            for name in child_names(self.spark, self.path)
            if name.startswith(_PREFIX)
        )
        batch_ids = sorted(batch_id for batch_id in map(int, names) if batch_id > after)
        while batch_ids and not self.has(batch_ids[-1]):
            batch_ids.pop()
        return batch_ids

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return exists(self.spark, join_path(self._folder(batch_id), "_SUCCESS"))

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batches is None else batches
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"{_PREFIX}{batch_id}")


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key. Key matching is null-safe.

    It is stored as a snapshot plus a change log, which are compacted into a new snapshot every ``compact_every``
    batches. Directories older than the last two snapshots are never read again and can be removed by a retention
    policy. Compacted snapshots are sorted by ``clustered_by``, if given, to enable data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        compact_every: int = 50,
        clustered_by: str | None = None,
    ) -> None:
        self.key = list(key)
        self.compact_every = compact_every
        self.clustered_by = clustered_by
        self._snapshots = AppendTable(spark, join_path(path, "snapshots"), schema)
        self._changes = AppendTable(
            spark,
            join_path(path, "changes"),
            f"{schema}, _batch bigint, _deleted boolean",
        )

    def start_with(self, df: DataFrame) -> None:
        """Overwrite the table. ``df`` may have duplicate keys; a later change replaces all rows with that key."""
        self._snapshots.write(df, self.next_batch())

    def merge(
        self, upserts: DataFrame, batch_id: int, *, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts`` (at most one row per key), in a single commit."""
        changes = [upserts.withColumn("_deleted", F.lit(False))]
        if deletes is not None:
            changes.append(deletes.select(*self.key, F.lit(True).alias("_deleted")))
        self._changes.write(
            union_by_name(changes).withColumn("_batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        if (
            batch_id - max(self._parts(batch_id + 1)[0], default=-1)
            >= self.compact_every
        ):
            snapshot = self.read(before=batch_id + 1)
            self._snapshots.write(
                snapshot.orderBy(self.clustered_by) if self.clustered_by else snapshot,
                batch_id,
            )

    def read(self, *, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state ``before`` the given batch."""
        snapshot_ids, change_batch_ids = self._parts(before)
        if not change_batch_ids:
            return self._snapshots.read(snapshot_ids)
        changes = self._changes.read(change_batch_ids)
        latest_change_window = Window.partitionBy(*self.key).orderBy(
            F.desc("_batch"), "_deleted"
        )
        latest_upserts = (
            changes.withColumn("_place", F.row_number().over(latest_change_window))
            .where((F.col("_place") == 1) & ~F.col("_deleted"))
            .drop("_place", "_batch", "_deleted")
        )
        if not snapshot_ids:
            return latest_upserts
        key = F.struct(*self.key).alias("_key")
        unchanged = skew_join(
            self._snapshots.read(snapshot_ids).select("*", key),
            changes.select(key),
            "_key",
            "left_anti",
        )
        return unchanged.drop("_key").unionByName(latest_upserts)

    def next_batch(self) -> int:
        """Return the ID following that of the last committed batch."""
        snapshot_ids, change_batch_ids = self._parts(math.inf)
        return max([*snapshot_ids, *change_batch_ids], default=-1) + 1

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        if before == math.inf:
            snapshot_ids = self._snapshots.batches()[-1:]
            return snapshot_ids, self._changes.batches(
                after=max(snapshot_ids, default=-math.inf)
            )
        # Search backwards to the latest snapshot so that a running job does not list every batch directory.
        change_batch_ids: list[int] = []
        for batch_id in reversed(range(int(before))):
            if self._snapshots.has(batch_id):
                return [batch_id], change_batch_ids
            if self._changes.has(batch_id):
                change_batch_ids.append(batch_id)
        return [], change_batch_ids


class DayIndexedTable:
    """An append-only table with an index from ``day`` to batch IDs, so reads by day skip unrelated batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._rows = AppendTable(spark, join_path(path, "rows"), schema)
        self._days = KeyedTable(
            spark, join_path(path, "days"), "day date, holder bigint", ["day", "holder"]
        )

    def write(
        self, df: DataFrame, batch_id: int, *order: str, **aggregates: Column
    ) -> dict[str, Any]:
        """Write a batch, sorted by day and ``order`` for data skipping, and return its ``days`` and ``aggregates``."""
        observation = Observation()
        metrics = (
            expr.alias(name)
            for name, expr in {"days": F.collect_set("day"), **aggregates}.items()
        )
        self._rows.write(
            df.sortWithinPartitions("day", *order).observe(observation, *metrics),
            batch_id,
        )
        days = F.explode(
            F.lit(list(observation.get["days"])).cast("array<date>")
        ).alias("day")
        self._days.merge(
            single_row_frame(
                self._rows.spark, days, F.lit(batch_id).cast("bigint").alias("holder")
            ),
            batch_id,
        )
        return observation.get

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._rows.read([batch_id])

    def on_days(self, days: Iterable[date], *, through: int) -> DataFrame:
        """Read the rows for ``days`` from the batches up to and including ``through``."""
        day_filter = F.col("day").isin(list(days))
        index_rows = (
            self._days.read(before=through + 1)
            .where(day_filter)
            .select("holder")
            .distinct()
            .collect()
        )
        return self._rows.read([batch_id for (batch_id,) in index_rows]).where(
            day_filter
        )
