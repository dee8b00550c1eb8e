"""Change data capture (CDC) for orders. Inserts, updates and deletes may arrive out of order and more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name, fill_nulls_with_zero
from tillworks.core.ordered import with_running_aggregates, with_previous
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import month_label, month_of
from tillworks.functions.money import SPEND_TOTAL_TYPE
from tillworks.operators.cleaning import ORDER_COLUMNS

DELETE_OP = "D"
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest change, with the order columns, ``changed_at``, ``change_id`` and ``is_deleted``."""
    # Spark applies the one-row limit in each task before the shuffle, so orders with many changes do not cause skew.
    recency_window = Window.partitionBy("order_id").orderBy(
        *map(F.desc, CHANGE_SORT_COLUMNS)
    )
    return (
        changes.withColumn("place", F.row_number().over(recency_window))
        .where(F.col("place") == 1)
        .select(
            *ORDER_COLUMNS,
            *CHANGE_SORT_COLUMNS,
            (F.col("change_type") == DELETE_OP).alias("is_deleted"),
        )
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes. An order's latest change replaces all its rows; other orders are unchanged."""
    latest_changes = get_latest_changes(changes)
    unchanged = skew_join(
        orders, changes.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_by_name(
        df.select(*ORDER_COLUMNS)
        for df in (unchanged, latest_changes.where(~F.col("is_deleted")))
    )


def monthly_spend(orders: DataFrame) -> DataFrame:
    """Aggregate order count and spend by customer and calendar month."""
    totals = (
        orders.where(all_not_null("order_date"))
        .groupBy("customer_id", month_of("order_date").alias("year_month"))
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_amount").cast(SPEND_TOTAL_TYPE).alias("total_spent"),
        )
    )
    return fill_nulls_with_zero(totals, "total_spent").withColumn(
        "year_month", month_label("year_month")
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per period in which an order had one status or was deleted."""
    is_deleted = F.col("change_type") == DELETE_OP
    states = changes.select(
        "order_id",
        *CHANGE_SORT_COLUMNS,
        F.when(~is_deleted, F.col("status")).alias("status"),
        is_deleted.alias("is_deleted"),
    ).distinct()
    is_unchanged = F.col("previous.status").eqNullSafe(F.col("status")) & (
        F.col("previous.is_deleted") == F.col("is_deleted")
    )
    flagged = with_previous(
        states,
        keys=["order_id"],
        order=CHANGE_SORT_COLUMNS,
        carry=["status", "is_deleted"],
    ).select(*states.columns, F.when(is_unchanged, 0).otherwise(1).alias("version_no"))
    versioned = with_running_aggregates(
        flagged, {"version_no": F.sum}, keys=["order_id"], order=CHANGE_SORT_COLUMNS
    )

    # Each change counts towards its own version and is also a candidate for the previous version's valid_to.
    is_own_version = F.col("periods_back") == 0
    return (
        versioned.withColumn("periods_back", F.explode(F.lit([0, 1])))
        .groupBy(
            "order_id",
            (F.col("version_no") - F.col("periods_back"))
            .cast("int")
            .alias("version_no"),
        )
        .agg(
            F.max(F.when(is_own_version, F.col("status"))).alias("status"),
            F.max(F.when(is_own_version, F.col("is_deleted"))).alias("is_deleted"),
            F.min(F.when(is_own_version, F.col("changed_at"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("changed_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("change_count"),
        )
        .where(F.col("version_no") > 0)
    )
