"""Historical fraud analysis: flagged periods, backtesting against manual reviews, and login context for orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import (
    single_row_frame,
    skew_join,
    union_by_name,
    fill_nulls_with_zero,
)
from tillworks.core.ordered import with_running_aggregates
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of, days
from tillworks.functions.money import SPEND_TOTAL_TYPE
from tillworks.operators.fraud import DEFAULT_RULE, SIGNALS, FraudRule
from tillworks.operators.timeline import (
    build_window_deltas,
    build_distinct_count_deltas,
    filter_to_lookback,
    aggregate_as_of,
    to_timeline,
)

ADDITIVE_SIGNALS = ("total_attempts", "order_count", "total_spent")

# The signal each threshold applies to, and the candidate values for the grid search.
THRESHOLD_SIGNALS = {
    "ip_limit": "unique_ips",
    "attempt_limit": "total_attempts",
    "spend_limit": "total_spent",
    "order_limit": "order_count",
}
THRESHOLD_GRID = {
    "ip_limit": (2, 3, 5),
    "attempt_limit": (5, 10, 20),
    "spend_limit": (1000, 2500, 5000),
    "order_limit": (3, 5, 8),
}


def build_signal_events(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Union logins and orders into one timeline with each event's contribution to the signals. Supports streaming."""
    order_count = all_not_null("order_id").cast("int").alias("order_count")
    return union_by_name(
        [
            to_timeline(
                logins, "login_date", "ip_address", F.lit(1).alias("total_attempts")
            ),
            to_timeline(
                orders,
                "order_date",
                order_count,
                F.col("total_amount").alias("total_spent"),
            ),
        ]
    )


def find_flagged_periods(
    logins: DataFrame,
    orders: DataFrame,
    start_date: date,
    end_date: date,
    *,
    rule: FraudRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the contiguous date ranges in which a nightly run of the rule would have flagged each customer.

    The flag can change only when activity enters or leaves the lookback window, so only those days are evaluated.
    """
    in_date_range = (F.col("at") >= start_date - timedelta(rule.days)) & (
        F.col("at") < end_date + timedelta(1)
    )
    daily_activity = (
        build_signal_events(logins, orders)
        .where(in_date_range)
        .groupBy("customer_id", day_of("at").alias("at"), "ip_address")
        .agg(*(F.sum(name).alias(name) for name in ADDITIVE_SIGNALS))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("at")
    rolling_totals = _aggregate_deltas(
        _build_rolling_deltas(daily_activity, rule.days + 1)
    ).withColumns({name: F.sum(name).over(customer_window) for name in SIGNALS})
    flag_changes = (
        rolling_totals.withColumn("flagged", rule.holds())
        .withColumn(
            "was_flagged", F.lag("flagged", default=False).over(customer_window)
        )
        .where(F.col("flagged") != F.col("was_flagged"))
        .withColumn("first_day", F.greatest("at", F.lit(start_date)))
        .withColumn(
            "last_day",
            F.least(F.date_sub(F.lead("at").over(customer_window), 1), F.lit(end_date)),
        )
    )
    return flag_changes.where(
        F.col("flagged") & (F.col("first_day") <= F.col("last_day"))
    ).select(
        "customer_id",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("flagged_days"),
    )


def find_first_flag_times(
    events: DataFrame, *, rule: FraudRule = DEFAULT_RULE
) -> DataFrame:
    """Return when each customer's running ``build_signal_events`` totals first met the rule, with those totals."""
    first_seen_ips = (
        events.where(all_not_null("ip_address"))
        .groupBy("customer_id", "ip_address")
        .agg(F.min("at").alias("at"), F.lit(1).alias("unique_ips"))
    )
    deltas = _aggregate_deltas(union_by_name([events, first_seen_ips]))
    running_totals = with_running_aggregates(
        deltas, dict.fromkeys(SIGNALS, F.sum), keys=["customer_id"], order=["at"]
    )
    return (
        running_totals.where(rule.holds())
        .groupBy("customer_id")
        .agg(
            F.min("at").alias("flagged_at"),
            *(F.min_by(name, "at").alias(name) for name in SIGNALS),
        )
        .withColumn("total_spent", F.col("total_spent").cast(SPEND_TOTAL_TYPE))
    )


def find_flag_candidates(
    events: DataFrame, *, rule: FraudRule = DEFAULT_RULE
) -> DataFrame:
    """Return customers who meet the rule on cheap upper bounds of its signals, with their ``active_days``.

    No other customer can meet the rule at any point in time. Uses a single aggregation, so it supports streaming.
    """
    upper_bounds = events.groupBy("customer_id").agg(
        F.count("ip_address").alias("unique_ips"),
        F.sum("total_attempts").alias("total_attempts"),
        F.sum("order_count").alias("order_count"),
        F.sum(F.when(F.col("total_spent") > 0, F.col("total_spent"))).alias(
            "total_spent"
        ),
        F.collect_set(day_of("at")).alias("active_days"),
    )
    return (
        fill_nulls_with_zero(upper_bounds, *SIGNALS)
        .where(rule.holds())
        .select("customer_id", "active_days")
    )


def compute_signals_before_reviews(
    reviews: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    *,
    period_days: int = DEFAULT_RULE.days,
) -> DataFrame:
    """Add the four fraud signals to each review, computed over the ``period_days`` days strictly before it."""
    timestamped_reviews = reviews.withColumn("at", F.col("reviewed_at"))
    events = materialize(
        filter_to_lookback(
            build_signal_events(logins, orders), timestamped_reviews, period_days
        )
    )
    deltas = _build_rolling_deltas(events, period_days)
    return fill_nulls_with_zero(
        aggregate_as_of(
            timestamped_reviews, deltas, dict.fromkeys(SIGNALS, F.sum), inclusive=False
        ),
        *SIGNALS,
    ).drop("at")


def sweep_thresholds(
    reviews: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    *,
    grid: Mapping[str, Sequence[int]] = THRESHOLD_GRID,
    period_days: int = DEFAULT_RULE.days,
) -> DataFrame:
    """Compute the rule's confusion matrix against labelled reviews for every threshold combination in ``grid``.

    Reviews are pre-aggregated by the highest threshold each signal exceeds, so few rows are exploded across the grid.
    """
    signals = compute_signals_before_reviews(
        reviews.where(all_not_null("is_fraud")), logins, orders, period_days=period_days
    )
    highest_exceeded = [
        F.coalesce(
            *(
                F.when(F.col(signal) > value, value)
                for value in sorted(grid[threshold], reverse=True)
            )
        ).alias(signal)
        for threshold, signal in THRESHOLD_SIGNALS.items()
    ]
    review_counts = signals.groupBy("is_fraud", *highest_exceeded).agg(
        F.count("*").alias("reviews")
    )
    # A zero-count placeholder row keeps every combination in the result even when no reviews are labelled yet.
    grid_counts = union_by_name(
        [
            review_counts,
            single_row_frame(reviews.sparkSession, F.lit(0).alias("reviews")),
        ]
    )
    for threshold in THRESHOLD_SIGNALS:
        grid_counts = grid_counts.withColumn(
            threshold, F.explode(F.lit(sorted(set(grid[threshold]))))
        )

    ips_exceeded, attempts_exceeded, spend_exceeded, orders_exceeded = (
        (F.col(signal) >= F.col(threshold)).eqNullSafe(True)
        for threshold, signal in THRESHOLD_SIGNALS.items()
    )
    is_flagged = (ips_exceeded | attempts_exceeded) & (spend_exceeded | orders_exceeded)
    is_fraud = F.col("is_fraud")
    outcome_conditions = {
        "true_positives": is_flagged & is_fraud,
        "false_positives": is_flagged & ~is_fraud,
        "false_negatives": ~is_flagged & is_fraud,
        "true_negatives": ~is_flagged & ~is_fraud,
    }
    return grid_counts.groupBy(*THRESHOLD_SIGNALS).agg(
        *(
            F.sum(F.when(condition, F.col("reviews")).otherwise(0)).alias(name)
            for name, condition in outcome_conditions.items()
        )
    )


def order_login_context(
    orders: DataFrame, logins: DataFrame, *, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Enrich each order with the last successful login, new-device flag and failed attempts within ``lookback``."""
    successful_logins = logins.where("succeeded")
    login_details = F.struct("login_date", "login_id", "ip_address", "device_id")
    success_events = to_timeline(
        successful_logins, "login_date", login_details.alias("login")
    )
    failure_events = (
        to_timeline(logins.where(~F.col("succeeded")), "login_date", "login_id")
        .distinct()
        .select("customer_id", "at", F.lit(1).alias("failed_attempts"))
    )
    events = union_by_name(
        [
            success_events,
            build_window_deltas(
                failure_events, F.lit(lookback + timedelta(microseconds=1))
            ),
        ]
    )

    order_events = to_timeline(
        orders.where(all_not_null("order_id")), "order_date", "order_id"
    ).distinct()
    enriched_orders = (
        aggregate_as_of(
            order_events,
            events,
            {"login": F.max, "failed_attempts": F.sum},
            inclusive=True,
        )
        .withColumn(
            "login",
            F.when(
                F.col("login.login_date") >= F.col("at") - F.lit(lookback),
                F.col("login"),
            ),
        )
        .select(
            "order_id",
            "customer_id",
            F.col("at").alias("order_date"),
            "login.*",
            "failed_attempts",
        )
    )
    devices = successful_logins.groupBy("customer_id", "device_id").agg(
        F.min("login_date").alias("first_seen")
    )
    return skew_join(
        fill_nulls_with_zero(enriched_orders, "failed_attempts"),
        devices,
        ["customer_id", "device_id"],
        "left",
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "login_id",
        "ip_address",
        "device_id",
        (F.col("login_date") == F.col("first_seen")).alias("new_device"),
        "failed_attempts",
    )


def _build_rolling_deltas(events: DataFrame, window_days: int) -> DataFrame:
    additive_deltas = build_window_deltas(events.drop("ip_address"), days(window_days))
    return union_by_name(
        [
            additive_deltas,
            build_distinct_count_deltas(
                events, "ip_address", window_days, "unique_ips"
            ),
        ]
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    net_deltas = deltas.groupBy("customer_id", "at").agg(
        *(F.sum(name).alias(name) for name in SIGNALS)
    )
    return fill_nulls_with_zero(net_deltas, *SIGNALS)
