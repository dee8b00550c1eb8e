"""Site and app usage analytics: conversion funnels, sessionization and abandoned carts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries, skew_join, fill_nulls_with_zero
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of, days, resolve_run_date, time_slot

VIEW, CART, CHECKOUT = "view", "cart", "checkout"
IDLE_MINUTES = 30
SESSION_KEY = ("customer_id", "session_start")


def usage_funnel(usage: DataFrame) -> DataFrame:
    """Count customers at each ordered funnel step (visit, view, cart, checkout) per day and platform."""
    # Struct equality treats null fields as equal, so this join key is null-safe for platform.
    visit_key = F.struct(
        day_of("used_at").alias("usage_day"), "platform", "customer_id"
    ).alias("visit")
    actions = _filter_signed_in(usage).select(visit_key, "feature", "used_at")
    visits = actions.groupBy("visit").agg(
        F.min(_get_feature_timestamp(VIEW)).alias("first_view"),
        F.max(_get_feature_timestamp(CART)).alias("last_cart"),
        F.max(_get_feature_timestamp(CHECKOUT)).alias("last_checkout"),
    )
    group_keys = ("visit.usage_day", "visit.platform")
    upper_funnel_counts = visits.groupBy(*group_keys).agg(
        F.count("*").alias("visitors"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("last_cart") > F.col("first_view")).alias("carted"),
    )
    checkout_visits = visits.where(F.col("first_view") < F.col("last_checkout"))
    checkout_counts = (
        skew_join(actions.where(F.col("feature") == CART), checkout_visits, "visit")
        .where(
            (F.col("first_view") < F.col("used_at"))
            & (F.col("used_at") < F.col("last_checkout"))
        )
        .groupBy(*group_keys)
        .agg(F.count_distinct("visit.customer_id").alias("checked_out"))
    )
    return fill_nulls_with_zero(
        merge_summaries(
            ["usage_day", "platform"], upper_funnel_counts, checkout_counts
        ),
        "checked_out",
    )


def deduplicate_actions(usage: DataFrame) -> DataFrame:
    """Return signed-in, timestamped actions, deduplicated by ``usage_id``. Supports streaming input."""
    actions = _filter_signed_in(usage).select(
        "usage_id",
        "customer_id",
        "used_at",
        F.when(F.col("feature") == VIEW, F.col("product_id")).alias("viewed_product"),
        F.col("feature").eqNullSafe(CHECKOUT).alias("checked_out"),
    )
    return actions.dropDuplicates(["usage_id"]).drop("usage_id")


def build_activity_spans(
    actions: DataFrame, *, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Pre-aggregate actions per customer and ``idle_minutes`` time slot, since a slot cannot contain two sessions."""
    return (
        actions.groupBy("customer_id", time_slot("used_at", idle_minutes).alias("slot"))
        .agg(
            F.min("used_at").alias("session_start"),
            F.max("used_at").alias("session_end"),
            F.count("*").alias("action_count"),
            F.max("checked_out").alias("checked_out"),
        )
        .drop("slot")
    )


def assign_session_numbers(
    spans: DataFrame, *, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Assign the same ``session_no`` to a customer's spans that overlap or are at most ``idle_minutes`` apart.

    Each window partition is bounded by the number of time slots, regardless of the customer's action count.
    """
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.lit(
        timedelta(minutes=idle_minutes)
    )
    return spans.withColumn("session_no", is_new_session).withColumn(
        "session_no", F.count_if("session_no").over(window)
    )


def build_session_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge activity spans into a session."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("action_count").alias("action_count"),
        F.max("checked_out").alias("checked_out"),
    ]


def with_products_viewed(
    sessions: DataFrame, actions: DataFrame, *, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Add ``products_viewed``, the number of distinct products viewed during each session."""
    slot_range = F.sequence(
        time_slot("session_start", idle_minutes), time_slot("session_end", idle_minutes)
    )
    session_slots = sessions.select(*SESSION_KEY, F.explode(slot_range).alias("slot"))
    views = actions.where(all_not_null("viewed_product")).select(
        "customer_id",
        time_slot("used_at", idle_minutes).alias("slot"),
        "viewed_product",
    )
    counts = (
        skew_join(views, session_slots, ["customer_id", "slot"])
        .groupBy(*SESSION_KEY)
        .agg(F.count_distinct("viewed_product").alias("products_viewed"))
    )
    return fill_nulls_with_zero(
        sessions.join(counts, list(SESSION_KEY), "left"), "products_viewed"
    ).select(
        *SESSION_KEY, "session_end", "action_count", "products_viewed", "checked_out"
    )


def usage_sessions(usage: DataFrame, *, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Sessionize each customer's actions, starting a new session after a gap longer than ``idle_minutes``."""
    actions = deduplicate_actions(usage)
    spans = assign_session_numbers(
        build_activity_spans(actions, idle_minutes=idle_minutes),
        idle_minutes=idle_minutes,
    )
    sessions = spans.groupBy("customer_id", "session_no").agg(
        *build_session_aggregates()
    )
    return with_products_viewed(sessions, actions, idle_minutes=idle_minutes)


def abandoned_carts(
    usage: DataFrame, orders: DataFrame, *, as_of: date | None = None
) -> DataFrame:
    """Return cart additions with no order from the same customer in the following 24 hours."""
    expired_carts = (
        filter_cart_additions(usage).where(is_cart_expired(as_of)).distinct()
    )
    return (
        with_ordered_flag(expired_carts, orders)
        .where(~F.col("ordered"))
        .drop("ordered")
    )


def filter_cart_additions(usage: DataFrame) -> DataFrame:
    """Return signed-in, timestamped add-to-cart actions. Supports streaming input."""
    return (
        _filter_signed_in(usage)
        .where(F.col("feature") == CART)
        .select("usage_id", "customer_id", "product_id", "used_at")
    )


def is_cart_expired(as_of: date | None) -> Column:
    """Check whether a cart addition is at least 24 hours old at the start of the run date."""
    return F.col("used_at") <= F.date_sub(resolve_run_date(as_of), 1)


def with_ordered_flag(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add an ``ordered`` flag, true if the customer placed an order within 24 hours after the cart addition.

    The window covers the rest of one day and the start of the next, so only that day's last order and the next day's
    first order need checking. This allows an equi-join on customer and day instead of a range join.
    """
    exploded_orders = orders.where(
        all_not_null("customer_id", "order_date")
    ).withColumn("days_back", F.explode(F.lit([0, 1])))
    is_same_day = F.col("days_back") == 0
    order_bounds = exploded_orders.groupBy(
        "customer_id", F.date_sub(day_of("order_date"), "days_back").alias("day")
    ).agg(
        F.max(F.when(is_same_day, F.col("order_date"))).alias("last_today"),
        F.min(F.when(~is_same_day, F.col("order_date"))).alias("first_tomorrow"),
    )
    has_order = (F.col("last_today") >= F.col("used_at")) | (
        F.col("first_tomorrow") <= F.col("used_at") + days(1)
    )
    return skew_join(
        carts.withColumn("day", day_of("used_at")),
        order_bounds,
        ["customer_id", "day"],
        "left",
    ).select(*carts.columns, has_order.eqNullSafe(True).alias("ordered"))


def _filter_signed_in(usage: DataFrame) -> DataFrame:
    return usage.where(all_not_null("customer_id", "used_at"))


def _get_feature_timestamp(feature: str) -> Column:
    return F.when(F.col("feature") == feature, F.col("used_at"))
