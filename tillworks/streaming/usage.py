"""Streaming queries over site and app usage: sessionization and abandoned cart detection."""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.core.joins import union_by_name
from tillworks.core.paths import join_path
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of
from tillworks.operators import usage as operators
from tillworks.sources.incremental import DayIndexedTable, KeyedTable
from tillworks.streaming.runtime import start

ACTIONS = "customer_id bigint, used_at timestamp_ntz, viewed_product bigint, checked_out boolean, day date"
SESSIONS = (
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, action_count bigint, "
    "products_viewed bigint, checked_out boolean"
)
CART_COLUMNS = ("usage_id", "customer_id", "product_id", "used_at")
CARTS = "usage_id bigint, customer_id bigint, product_id bigint, used_at timestamp_ntz"
CART_EVENTS = f"{CARTS}, order_date timestamp_ntz, day date"
STRETCH_GAP = timedelta(7)


def start_usage_sessions(
    usage: DataFrame,
    folder: str,
    *,
    idle_minutes: int = operators.IDLE_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of customer sessions, extending and merging them as actions arrive in any order.

    Spark's built-in session window requires a watermark and shuffles each customer to a single task. Instead, each
    micro-batch is aggregated into short activity spans, which are merged with stored sessions within the idle timeout.
    All other sessions are unchanged.
    """
    spark = usage.sparkSession
    actions_table = DayIndexedTable(spark, join_path(folder, "actions"), ACTIONS)
    sessions_table = get_sessions_table(spark, folder)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        days = actions_table.write(
            batch_df.withColumn("day", day_of("used_at")), batch_id
        )["days"]
        if not days:
            return
        spans = operators.build_activity_spans(
            actions_table.batch(batch_id), idle_minutes=idle_minutes
        )
        candidate_sessions = sessions_table.read(before=batch_id).where(
            _build_day_overlap_filter(days, "session_start", "session_end")
        )
        combined_spans = union_by_name(
            [
                candidate_sessions.join(spans, "customer_id", "left_semi"),
                spans.withColumn("is_new", F.lit(True)),
            ]
        )
        affected_spans = materialize(
            operators.assign_session_numbers(combined_spans, idle_minutes=idle_minutes)
            .withColumn(
                "touched",
                F.max("is_new").over(Window.partitionBy("customer_id", "session_no")),
            )
            .where("touched")
        )
        merged_sessions = affected_spans.groupBy("customer_id", "session_no").agg(
            *operators.build_session_aggregates()
        )
        affected_days = affected_spans.select(
            F.explode(F.sequence(day_of("session_start"), day_of("session_end")))
        ).distinct()
        actions = actions_table.on_days(
            (day for (day,) in affected_days.collect()), through=batch_id
        )
        upserts = operators.with_products_viewed(
            merged_sessions, actions, idle_minutes=idle_minutes
        )
        sessions_table.merge(
            upserts, batch_id, deletes=affected_spans.where(F.isnull("is_new"))
        )

    return start(
        operators.deduplicate_actions(usage), folder, upsert_sessions, every=every
    )


def get_sessions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the sessions table maintained by ``start_usage_sessions``."""
    path = join_path(folder, "sessions")
    return KeyedTable(
        spark, path, SESSIONS, operators.SESSION_KEY, clustered_by="session_start"
    )


def start_abandoned_carts(
    usage: DataFrame, orders: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of cart additions with no order from the same customer in the following 24 hours.

    Each micro-batch checks its additions against orders from the same or next day, and deletes stored additions
    matched by one of its orders, no matter how late that order arrived.
    """
    spark = usage.sparkSession
    events_table = DayIndexedTable(spark, join_path(folder, "events"), CART_EVENTS)
    pending_table = _get_pending_carts_table(spark, folder)

    def update_pending_carts(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = events_table.write(
            batch_df,
            batch_id,
            cart_days=F.collect_set(F.when(all_not_null("usage_id"), F.col("day"))),
        )
        if not batch_stats["days"]:
            return
        batch_events = events_table.batch(batch_id)
        carts = (
            batch_events.where(all_not_null("usage_id"))
            .select(*CART_COLUMNS)
            .distinct()
        )
        order_days = {
            day + timedelta(offset)
            for day in batch_stats["cart_days"]
            for offset in (0, 1)
        }
        candidate_orders = events_table.on_days(order_days, through=batch_id)
        unmatched_carts = (
            operators.with_ordered_flag(carts, candidate_orders)
            .where(~F.col("ordered"))
            .drop("ordered")
        )
        stored_carts = pending_table.read(before=batch_id).where(
            _build_day_overlap_filter(batch_stats["days"], "used_at", "used_at")
        )
        pending_table.merge(
            unmatched_carts,
            batch_id,
            deletes=operators.with_ordered_flag(stored_carts, batch_events).where(
                "ordered"
            ),
        )

    valid_orders = orders.where(all_not_null("customer_id", "order_date")).select(
        "customer_id", "order_date"
    )
    events = union_by_name([operators.filter_cart_additions(usage), valid_orders])
    return start(
        events.withColumn("day", day_of(F.coalesce("used_at", "order_date"))),
        folder,
        update_pending_carts,
        every=every,
    )


def read_abandoned_carts(
    spark: SparkSession, folder: str, *, as_of: date | None = None
) -> DataFrame:
    """Return pending cart additions whose 24-hour window had expired by the start of the run date."""
    return (
        _get_pending_carts_table(spark, folder)
        .read()
        .where(operators.is_cart_expired(as_of))
    )


def _get_pending_carts_table(spark: SparkSession, folder: str) -> KeyedTable:
    # usage_id alone is unique. Adding used_at to the key lets filters on it be pushed down before versions are compared.
    return KeyedTable(
        spark,
        join_path(folder, "carts"),
        CARTS,
        ["usage_id", "used_at"],
        clustered_by="used_at",
    )


def _build_day_overlap_filter(days: Collection[date], start: str, end: str) -> Column:
    """Build a predicate matching intervals within one day of any of ``days``.

    Nearby days are merged into ranges that scans can use for data skipping.
    """
    date_ranges: list[list[date]] = []
    for day in sorted(days):
        if date_ranges and day - date_ranges[-1][1] <= STRETCH_GAP:
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    predicates = (
        (F.col(end) >= first - timedelta(1)) & (F.col(start) < last + timedelta(2))
        for first, last in date_ranges
    )
    return reduce(operator.or_, predicates)
