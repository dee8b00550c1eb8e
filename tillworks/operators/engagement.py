"""Recent activity per customer across email, ads, purchases and support. String comparisons are exact."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries, fill_nulls_with_zero
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import filter_recent_days
from tillworks.operators.customers import aggregate_customer_spend

PROFILE_DAYS = 90

# Recognised channel and action values in campaign records.
EMAIL_CHANNELS = ("Email",)
AD_CHANNELS = ("Web", "App")
OPENED = "Opened"
CLICKED = "Clicked"
UNSUBSCRIBED = "Unsubscribed"

# Maps each interaction metric to the channels and action that it counts.
INTERACTION_METRICS = {
    "emails_opened": (EMAIL_CHANNELS, OPENED),
    "emails_clicked": (EMAIL_CHANNELS, CLICKED),
    "ad_views": (AD_CHANNELS, OPENED),
    "ad_clicks": (AD_CHANNELS, CLICKED),
}

# Profile metrics by source. The first in each group is a count, null only if the source has no rows for the customer.
METRIC_GROUPS = {
    "email": ("emails_opened", "emails_clicked"),
    "ads": ("ad_clicks", "ad_views"),
    "orders": ("purchases", "total_spent"),
    "tickets": ("total_ticket", "open_ticket", "resolved_ticket"),
}
PROFILE_METRICS = tuple(chain.from_iterable(METRIC_GROUPS.values()))


def flatten_interactions(campaigns: DataFrame) -> DataFrame:
    """Explode ``interactions`` into rows. The sender's counters repeat on each row, so they must not be summed."""
    counters = ("engagement.opens", "engagement.clicks")
    exploded = campaigns.select(
        "customer_id", "campaign_id", *counters, F.inline("interactions")
    )
    return exploded.select(
        "customer_id",
        "campaign_id",
        "opens",
        "clicks",
        "interaction_id",
        "occurred_at",
        "channel",
        "action",
    )


def flatten_tickets(tickets: DataFrame) -> DataFrame:
    """Add ``issue.status`` as a top-level ``status`` column."""
    return tickets.withColumn("status", F.col("issue.status"))


def build_interaction_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``INTERACTION_METRICS``."""
    return [
        F.count_if(
            F.col("channel").isin(*channels) & (F.col("action") == action)
        ).alias(name)
        for name, (channels, action) in INTERACTION_METRICS.items()
    ]


def channel_engagement(
    interactions: DataFrame, *, as_of: date | None = None, days: int = PROFILE_DAYS
) -> DataFrame:
    """Aggregate email and ad metrics in one pass. Customers active only on other channels get a row of zeros."""
    return (
        filter_recent_days(interactions, "occurred_at", days, as_of)
        .groupBy("customer_id")
        .agg(*build_interaction_aggregates())
    )


def aggregate_email_engagement(
    interactions: DataFrame, *, as_of: date | None = None, days: int = PROFILE_DAYS
) -> DataFrame:
    """Count email opens and clicks for each customer with a recent interaction."""
    return channel_engagement(interactions, as_of=as_of, days=days).select(
        "customer_id", *METRIC_GROUPS["email"]
    )


def aggregate_ad_engagement(
    interactions: DataFrame, *, as_of: date | None = None, days: int = PROFILE_DAYS
) -> DataFrame:
    """Count web and app ad clicks and views for each customer with a recent interaction."""
    return channel_engagement(interactions, as_of=as_of, days=days).select(
        "customer_id", *METRIC_GROUPS["ads"]
    )


def aggregate_purchase_activity(
    orders: DataFrame, *, as_of: date | None = None, days: int = PROFILE_DAYS
) -> DataFrame:
    """Aggregate each customer's recent order count and spend."""
    spend = aggregate_customer_spend(orders, as_of=as_of, days=days)
    return spend.select(
        "customer_id", F.col("total_orders").alias("purchases"), "total_spent"
    )


def aggregate_support_activity(
    tickets: DataFrame, *, as_of: date | None = None, days: int = PROFILE_DAYS
) -> DataFrame:
    """Count each customer's recent tickets: total (non-null ids only), open and resolved."""
    return (
        filter_recent_days(flatten_tickets(tickets), "opened_at", days, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("ticket_id").alias("total_ticket"),
            F.count_if(F.col("status") == "Open").alias("open_ticket"),
            F.count_if(F.col("status") == "Resolved").alias("resolved_ticket"),
        )
    )


def engagement_profile(
    campaigns: DataFrame,
    orders: DataFrame,
    tickets: DataFrame,
    *,
    as_of: date | None = None,
    days: int = PROFILE_DAYS,
    ordered: bool = True,
) -> DataFrame:
    """Return one zero-filled row per recently active customer, highest spend first if ``ordered``.

    Null customer ids are grouped into a single row.
    """
    profile = fill_nulls_with_zero(
        _merge_sources(campaigns, orders, tickets, as_of, days), *PROFILE_METRICS
    )
    return _sort_by_spend(profile) if ordered else profile


def engagement_profile_nullable(
    campaigns: DataFrame,
    orders: DataFrame,
    tickets: DataFrame,
    *,
    as_of: date | None = None,
    days: int = PROFILE_DAYS,
) -> DataFrame:
    """Return the profile in the legacy layout, where null metrics mean no activity in that source.

    Only customers with a non-null id and interactions get a single row; all others get one row per metric group.
    """
    return _sort_by_spend(
        _to_legacy_layout(_merge_sources(campaigns, orders, tickets, as_of, days))
    )


def engagement_profile_chained(
    campaigns: DataFrame,
    orders: DataFrame,
    tickets: DataFrame,
    *,
    as_of: date | None = None,
    days: int = PROFILE_DAYS,
) -> DataFrame:
    """Return the legacy layout for existing consumers: zero-filled, with a customer id only on rows with orders."""
    legacy_profile = _to_legacy_layout(
        _merge_sources(campaigns, orders, tickets, as_of, days)
    )
    zero_filled = fill_nulls_with_zero(
        legacy_profile.withColumn(
            "buyer", F.when(all_not_null("purchases"), F.col("customer_id"))
        ),
        *PROFILE_METRICS,
    )
    return _sort_by_spend(zero_filled).select(
        F.col("buyer").alias("customer_id"), *PROFILE_METRICS
    )


def _sort_by_spend(profile: DataFrame) -> DataFrame:
    # The secondary sort key avoids skew by spreading the many zero-spend customers across partitions.
    return profile.orderBy(F.desc("total_spent"), "customer_id")


def _merge_sources(
    campaigns: DataFrame,
    orders: DataFrame,
    tickets: DataFrame,
    as_of: date | None,
    days: int,
) -> DataFrame:
    return merge_summaries(
        ["customer_id"],
        channel_engagement(flatten_interactions(campaigns), as_of=as_of, days=days),
        aggregate_purchase_activity(orders, as_of=as_of, days=days),
        aggregate_support_activity(tickets, as_of=as_of, days=days),
    ).select("customer_id", *PROFILE_METRICS)


def _to_legacy_layout(profile: DataFrame) -> DataFrame:
    populated_groups = F.array_compact(
        F.array(
            *(
                F.when(all_not_null(names[0]), group)
                for group, names in METRIC_GROUPS.items()
            )
        )
    )
    output_groups = F.when(
        all_not_null("customer_id", "emails_opened"), F.array(F.lit("all"))
    ).otherwise(populated_groups)
    metrics = [
        F.when(F.col("part").isin("all", group), F.col(name)).alias(name)
        for group, names in METRIC_GROUPS.items()
        for name in names
    ]
    return profile.withColumn("part", F.explode(output_groups)).select(
        "customer_id", *metrics
    )
