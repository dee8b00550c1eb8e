"""Incremental table maintenance. Each job is idempotent and can be rerun after an interruption at any point."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.paths import is_within, join_path
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import month_of
from tillworks.functions.money import SPEND_TOTAL_TYPE
from tillworks.operators.changes import (
    CHANGE_SORT_COLUMNS,
    apply_changes,
    get_latest_changes,
    monthly_spend,
)
from tillworks.operators.cleaning import ORDER_COLUMNS
from tillworks.operators.sales import LINE_TYPES, union_sales, sales_lines
from tillworks.sources.files import write_files
from tillworks.sources.incremental import KeyedTable
from tillworks.sources.schemas import ORDERS

log = logging.getLogger(__name__)

MONTHLY_SPEND_SCHEMA = f"customer_id bigint, order_count bigint, total_spent {SPEND_TOTAL_TYPE}, year_month string"


class OrdersTable:
    """Published orders table, maintained by merging a change data capture (CDC) feed.

    Each changed order stores the version of its latest change, and deletes are kept as tombstones. Batches can
    therefore arrive out of order or be replayed, and a late-arriving older change cannot restore a deleted order.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, compact_every: int = 50
    ) -> None:
        schema = (
            f"{ORDERS}, changed_at timestamp_ntz, change_id bigint, is_deleted boolean"
        )
        self._table = KeyedTable(
            spark, path, schema, ["order_id"], compact_every=compact_every
        )

    def is_published(self) -> bool:
        """Check whether the table has been initialized."""
        return self._table.next_batch() > 0

    def publish(self, orders: DataFrame) -> None:
        """Initialize or reset the table from a full snapshot of the orders."""
        self._table.start_with(orders.select(*ORDER_COLUMNS))

    def merge(self, changes: DataFrame) -> None:
        """Atomically upsert one batch, writing only changes newer than the stored version."""
        version = F.struct(*CHANGE_SORT_COLUMNS)
        applied_versions = (
            self._table.read()
            .where(all_not_null("change_id"))
            .select("order_id", version.alias("applied"))
        )
        joined = get_latest_changes(changes).join(applied_versions, "order_id", "left")
        newer_changes = joined.where(
            F.isnull("applied") | (version > F.col("applied"))
        ).drop("applied")
        self._table.merge(newer_changes, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the current orders, excluding tombstones."""
        return (
            self._table.read()
            .where(~F.col("is_deleted").eqNullSafe(True))
            .select(*ORDER_COLUMNS)
        )


def store_monthly_spend(orders: DataFrame, path: str) -> int:
    """Write monthly spend per customer, partitioned by month."""
    return _write_months(monthly_spend(orders), path, overwrite="static")


def read_monthly_spend(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored monthly spend per customer."""
    stored_spend = spark.read.schema(MONTHLY_SPEND_SCHEMA).parquet(path)
    return stored_spend.select(
        "customer_id", "year_month", "order_count", "total_spent"
    )


def refresh_monthly_spend(
    orders: DataFrame,
    changes: DataFrame,
    path: str,
    *,
    new_changes: DataFrame | None = None,
) -> list[str]:
    """Incrementally refresh the stored monthly spend and return the months rewritten.

    ``changes`` must be the full change feed since the ``orders`` snapshot. Every month that a changed order has ever
    belonged to is recomputed, and its partition is overwritten if it differs from the stored data. Pass the latest
    batch as ``new_changes`` to refresh only the months affected by its orders.
    """
    changed_ids = (
        (changes if new_changes is None else new_changes).select("order_id").distinct()
    )
    order_dates = union_by_name(
        df.where(all_not_null("order_date")).select("order_id", "order_date")
        for df in (orders, changes)
    )
    affected_months = (
        skew_join(order_dates, changed_ids, "order_id", "left_semi")
        .select(month_of("order_date"))
        .distinct()
    )
    months = [month for (month,) in affected_months.collect()]
    if not months:
        return []

    in_affected_months = (F.col("order_date") >= min(months)) & month_of(
        "order_date"
    ).isin(months)
    recomputed_spend = materialize(
        monthly_spend(apply_changes(orders, changes).where(in_affected_months))
    )
    partition_values = [month.isoformat()[:7] for month in months]
    stored_spend = read_monthly_spend(orders.sparkSession, path).where(
        F.col("year_month").isin(partition_values)
    )
    stale_months = _find_changed_months(recomputed_spend, stored_spend)
    if any(stale_months.values()):
        _write_months(
            recomputed_spend.where(F.col("year_month").isin(list(stale_months))),
            path,
            overwrite="dynamic",
        )
    # Dynamic partition overwrite skips partitions with no rows left, so overwrite those with an empty DataFrame.
    for month in (month for month, row_count in stale_months.items() if not row_count):
        write_files(
            recomputed_spend.drop("year_month").limit(0),
            join_path(path, f"year_month={month}"),
        )
    log.info("Rewrote the months %s of %s", sorted(stale_months), path)
    return sorted(stale_months)


def _find_changed_months(
    recomputed_spend: DataFrame, stored_spend: DataFrame
) -> dict[str, int]:
    """Return the recomputed row count for each month where the recomputed and stored rows differ."""
    match_counts = (
        union_by_name(
            [recomputed_spend.withColumn("is_fresh", F.lit(True)), stored_spend]
        )
        .groupBy(*recomputed_spend.columns)
        .agg(F.count("*").alias("sides"), F.count("is_fresh").alias("fresh_rows"))
    )
    month_stats = match_counts.groupBy("year_month").agg(
        F.bool_or(F.col("sides") != 2), F.sum("fresh_rows")
    )
    return {
        month: row_count
        for month, has_changed, row_count in month_stats.collect()
        if has_changed
    }


def _write_months(spend: DataFrame, path: str, *, overwrite: str) -> int:
    # Rebalancing avoids small files in each partition while still splitting a large month across tasks.
    rebalanced = spend.hint("rebalance", "year_month")
    return write_files(
        rebalanced,
        path,
        partition_by=["year_month"],
        options={"partitionOverwriteMode": overwrite},
    )


class RolloverCounts(NamedTuple):
    """Row counts of the new archive and the remaining live orders."""

    archived_lines: int
    live_orders: int


def roll_over_archive(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    archive: DataFrame,
    *,
    closed_year: int,
    archive_path: str,
    orders_path: str,
) -> RolloverCounts:
    """Write a new archive extended with live sales through ``closed_year``, and write the remaining live orders.

    Newly archived lines replace any existing archive lines for the same order. The inputs are not modified, so the
    job is safe to rerun until consumers switch to the new paths.
    """
    input_files = [
        file for df in (orders, items, products, archive) for file in df.inputFiles()
    ]
    if any(
        is_within(orders.sparkSession, input_files, output_path)
        for output_path in (archive_path, orders_path)
    ):
        raise ValueError(
            "The new archive and orders must not replace the tables that they are made from."
        )

    is_closed = F.col("order_date") < date(closed_year + 1, 1, 1)
    closed_sales = materialize(sales_lines(orders.where(is_closed), items, products))
    closed_order_ids = closed_sales.select("order_id").distinct()
    new_archive = union_sales(
        closed_sales, skew_join(archive, closed_order_ids, "order_id", "left_anti")
    )
    remaining_orders = skew_join(
        orders,
        closed_order_ids.withColumn("has_lines", F.lit(True)),
        "order_id",
        "left",
    ).where(~(is_closed & F.col("has_lines")).eqNullSafe(True))
    static_overwrite = {"partitionOverwriteMode": "static"}
    return RolloverCounts(
        archived_lines=write_files(
            new_archive,
            archive_path,
            partition_by=["order_year"],
            options=static_overwrite,
        ),
        live_orders=write_files(remaining_orders.select(*orders.columns), orders_path),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales lines from an archive written by ``roll_over_archive``."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())
    return spark.read.schema(schema).parquet(path).select(*LINE_TYPES)
