"""Campaign performance metrics and order attribution by campaign and channel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.core.ordered import with_previous
from tillworks.functions.conditions import all_not_null
from tillworks.operators.cleaning import filter_paid_orders
from tillworks.operators.engagement import (
    CLICKED,
    OPENED,
    UNSUBSCRIBED,
    flatten_interactions,
)
from tillworks.operators.timeline import aggregate_as_of, to_timeline


def deduplicate_interactions(campaigns: DataFrame) -> DataFrame:
    """Flatten non-null interactions and deduplicate them within and across records. Supports streaming."""
    return campaigns.select(
        "customer_id", "campaign_id", F.inline(F.array_compact("interactions"))
    ).dropDuplicates()


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Compute interactions, opens, clicks, unsubscribes, reach and click rate per campaign and channel."""
    actions = {
        "open_count": OPENED,
        "click_count": CLICKED,
        "unsubscribe_count": UNSUBSCRIBED,
    }
    per_customer = (
        deduplicate_interactions(campaigns)
        .groupBy("campaign_id", "channel", "customer_id")
        .agg(
            F.count("*").alias("interaction_count"),
            *(
                F.count_if(F.col("action") == action).alias(name)
                for name, action in actions.items()
            ),
        )
    )
    return (
        per_customer.groupBy("campaign_id", "channel")
        .agg(
            *(F.sum(name).alias(name) for name in ("interaction_count", *actions)),
            F.count("customer_id").alias("reached_customers"),
            F.count_if(all_not_null("customer_id") & (F.col("click_count") > 0)).alias(
                "clicking_customers"
            ),
        )
        .withColumn(
            "click_rate", F.try_divide("clicking_customers", "reached_customers")
        )
    )


def last_click_attribution(
    orders: DataFrame, campaigns: DataFrame, *, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute orders and revenue to the campaign and channel of the last click within ``lookback`` of each order.

    Unattributed orders get a null campaign and channel. Timestamp ties are broken by lowest campaign ID, then channel.
    """
    clicks = (
        to_timeline(
            flatten_interactions(campaigns),
            "occurred_at",
            "campaign_id",
            "channel",
            "action",
        )
        .where(all_not_null("campaign_id", "channel") & (F.col("action") == CLICKED))
        .groupBy("customer_id", "at")
        .agg(F.min(F.struct("at", "campaign_id", "channel")).alias("click"))
    )
    order_events = to_timeline(filter_paid_orders(orders), "order_date", "total_amount")
    return (
        aggregate_as_of(order_events, clicks, {"click": F.max}, inclusive=True)
        .withColumn(
            "click",
            F.when(F.col("click.at") >= F.col("at") - F.lit(lookback), F.col("click")),
        )
        .groupBy("click.campaign_id", "click.channel")
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )


def count_channel_transitions(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions between consecutive channels in customer journeys.

    A null ``from_channel`` marks the start of a journey and a null ``to_channel`` the purchase that ends it. Touchpoints
    with no outgoing transition end non-converting journeys. Purchases with no preceding touchpoint are excluded.
    """
    touchpoints = to_timeline(
        flatten_interactions(campaigns), "occurred_at", "channel"
    ).where(all_not_null("channel"))
    events = (
        union_by_name([touchpoints, to_timeline(orders, "order_date")])
        .distinct()
        .withColumn("is_purchase", F.isnull("channel"))
    )
    return (
        with_previous(
            events, keys=["customer_id"], order=["at", "is_purchase", "channel"]
        )
        .where(all_not_null("previous.channel") | all_not_null("channel"))
        .groupBy(
            F.col("previous.channel").alias("from_channel"),
            F.col("channel").alias("to_channel"),
        )
        .agg(F.count("*").alias("steps"))
    )
