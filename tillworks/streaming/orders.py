"""Streaming jobs that clean orders and track each customer's order cadence."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.core.joins import single_row_frame
from tillworks.core.paths import join_path
from tillworks.core.scratch import materialize
from tillworks.functions.money import PRICE_TYPE
from tillworks.operators.churn import (
    is_overdue,
    compute_order_frequency,
    with_days_idle,
)
from tillworks.operators.cleaning import (
    ORDER_COLUMNS,
    filter_valid_customers,
    filter_by_customers,
    filter_well_formed_orders,
)
from tillworks.sources.incremental import AppendTable, KeyedTable
from tillworks.streaming.runtime import start

CLEAN_ORDERS = f"order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_amount {PRICE_TYPE}"
RHYTHM = "customer_id bigint, total_orders bigint, last_order_date timestamp_ntz, avg_order_gap double"


def start_clean_orders(
    orders: DataFrame,
    customers: DataFrame | Callable[[], DataFrame],
    folder: str,
    *,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid order from a valid customer exactly once, however late its duplicates arrive.

    An order is due if it is dated at or before the cutoff: the start of ``as_of`` if given, else the current time.
    Future-dated orders are buffered until the first micro-batch in which they are due, including after a restart with
    a later ``as_of``.

    ``customers`` is the raw table, or a function that reloads it for each micro-batch.
    """
    spark = orders.sparkSession
    table = get_clean_orders_table(spark, folder)
    pending_table = KeyedTable(
        spark,
        join_path(folder, "held"),
        CLEAN_ORDERS,
        ORDER_COLUMNS,
        clustered_by="order_date",
    )

    def process_batch(new_orders: DataFrame, batch_id: int) -> None:
        valid_customers = filter_valid_customers(
            customers() if callable(customers) else customers
        )
        # Stateful queries disable adaptive query execution (AQE). Join outside the query so AQE can split skewed keys.
        valid_orders = materialize(
            filter_by_customers(materialize(new_orders, spark), valid_customers)
        )
        cutoff = (
            as_of
            or single_row_frame(spark, F.localtimestamp().cast("string")).first()[0]
        )
        is_due = F.col("order_date") <= F.lit(cutoff).cast("timestamp_ntz")
        newly_due_orders = pending_table.read(before=batch_id).where(is_due)
        table.write(valid_orders.where(is_due).unionByName(newly_due_orders), batch_id)
        pending_table.merge(
            valid_orders.where(~is_due), batch_id, deletes=newly_due_orders
        )

    return start(
        filter_well_formed_orders(orders).dropDuplicates(),
        folder,
        process_batch,
        every=every,
    )


def get_clean_orders_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the output table of ``start_clean_orders``."""
    return AppendTable(spark, join_path(folder, "orders"), CLEAN_ORDERS)


def start_order_cadence(
    orders: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one row of order cadence metrics per customer. Each micro-batch upserts only the affected customers."""
    table = _get_cadence_table(orders.sparkSession, folder)
    return start(
        compute_order_frequency(orders),
        folder,
        table.merge,
        output_mode="update",
        every=every,
    )


def read_order_cadence(
    spark: SparkSession, folder: str, *, as_of: date | None = None
) -> DataFrame:
    """Return each customer's order cadence and churn flag.

    The flag is computed at read time, because customers become overdue when no new order arrives to trigger an update.
    """
    return with_days_idle(_get_cadence_table(spark, folder).read(), as_of).withColumn(
        "churn_risk", is_overdue()
    )


def _get_cadence_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, join_path(folder, "rhythm"), RHYTHM, ["customer_id"])
