"""Customer-level views that combine the results of several analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import filter_recent_days
from tillworks.functions.text import normalize_text
from tillworks.operators.churn import churn_risk, is_overdue, order_cadence
from tillworks.operators.cleaning import filter_valid_customers
from tillworks.operators.customers import aggregate_customer_spend
from tillworks.operators.engagement import (
    CLICKED,
    UNSUBSCRIBED,
    flatten_interactions,
    aggregate_support_activity,
)
from tillworks.operators.fraud import aggregate_login_activity
from tillworks.operators.segments import OCCASIONAL, customer_segments


def customer_overview(
    customers: DataFrame,
    orders: DataFrame,
    logins: DataFrame,
    campaigns: DataFrame,
    tickets: DataFrame,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Return spend, order cadence, churn flag, logins, clicks and open tickets for every known customer."""
    clicks = (
        filter_recent_days(flatten_interactions(campaigns), "occurred_at", 90, as_of)
        .where(F.col("action") == CLICKED)
        .groupBy("customer_id")
        .agg(F.count("*").alias("clicks"))
    )
    customer_metrics = merge_summaries(
        ["customer_id"],
        customers.groupBy("customer_id").agg(F.count("*").alias("accounts")),
        aggregate_customer_spend(orders, as_of=as_of, days=365).drop(
            "last_purchase_date"
        ),
        order_cadence(orders, as_of=as_of).drop("total_orders"),
        aggregate_login_activity(logins, as_of=as_of, days=30),
        clicks,
        aggregate_support_activity(tickets, as_of=as_of, days=90).select(
            "customer_id", "open_ticket"
        ),
    )
    return customer_metrics.where(all_not_null("customer_id", "accounts")).select(
        "customer_id",
        F.zeroifnull("total_spent").alias("spent_365d"),
        F.zeroifnull("total_orders").alias("orders_365d"),
        "last_order_date",
        "avg_order_gap",
        is_overdue().alias("churn_risk"),
        F.zeroifnull("total_attempts").alias("logins_30d"),
        F.zeroifnull("unique_ips").alias("addresses_30d"),
        F.zeroifnull("clicks").alias("clicks_90d"),
        F.zeroifnull("open_ticket").alias("open_tickets_90d"),
    )


def winback_list(
    orders: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    campaigns: DataFrame,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Return regular and high-value customers at risk of churn who have a plausible email and never unsubscribed."""
    at_risk_customers = churn_risk(orders, as_of=as_of, ordered=False).select(
        "customer_id", "days_since_last_purchase"
    )
    target_segments = customer_segments(order_lines).where(
        F.col("customer_segment") != OCCASIONAL
    )
    emails = (
        filter_valid_customers(customers)
        .groupBy("customer_id")
        .agg(F.min(normalize_text("email")).alias("email"))
    )
    opted_out = (
        campaigns.where(F.array_contains("interactions.action", UNSUBSCRIBED))
        .select("customer_id")
        .distinct()
    )
    return (
        at_risk_customers.join(target_segments, "customer_id")
        .join(emails, "customer_id")
        .join(opted_out, "customer_id", "left_anti")
        .select(
            "customer_id",
            "email",
            "customer_segment",
            "total_spent",
            "days_since_last_purchase",
        )
    )
