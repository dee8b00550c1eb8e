"""Campaign, support ticket and site usage reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.attribution import compute_removal_effects
from tillworks.operators import engagement, experiments, marketing, support, usage
from tillworks.queries.shop import RUN_DATE, table, tables

PROFILE_INPUTS = ("campaign_responses", "shop_orders", "support_tickets")


def flatten_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested campaign responses to one row per interaction."""
    return engagement.flatten_interactions(table(spark, data_dir, "campaign_responses"))


def flatten_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ticket's ``issue`` struct into top-level columns."""
    tickets_df = engagement.flatten_tickets(table(spark, data_dir, "support_tickets"))
    return tickets_df.select(
        "*", "issue.category", "issue.priority", "issue.description"
    ).drop("issue")


def email_engagement(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count email opens and clicks per customer over the last 90 days."""
    return engagement.aggregate_email_engagement(
        flatten_interactions(spark, data_dir), as_of=run_date
    )


def ad_engagement(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count web and app ad clicks and views per customer over the last 90 days."""
    return engagement.aggregate_ad_engagement(
        flatten_interactions(spark, data_dir), as_of=run_date
    )


def purchase_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return order count and total spend per customer over the last 90 days."""
    return engagement.aggregate_purchase_activity(
        table(spark, data_dir, "shop_orders"), as_of=run_date
    )


def support_activity(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count total, open and resolved tickets per customer over the last 90 days."""
    return engagement.aggregate_support_activity(
        table(spark, data_dir, "support_tickets"), as_of=run_date
    )


def engagement_profile(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per customer with email, ad, purchase and support metrics for the last 90 days."""
    return engagement.engagement_profile(
        *tables(spark, data_dir, *PROFILE_INPUTS), as_of=run_date
    )


def engagement_profile_chained(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the legacy engagement profile with zero-filled metrics and a null ``customer_id`` for non-buyers."""
    return engagement.engagement_profile_chained(
        *tables(spark, data_dir, *PROFILE_INPUTS), as_of=run_date
    )


def engagement_profile_nullable(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the legacy engagement profile with null metrics for sources where a customer had no activity."""
    return engagement.engagement_profile_nullable(
        *tables(spark, data_dir, *PROFILE_INPUTS), as_of=run_date
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, opens, clicks and click rate per campaign and channel."""
    return marketing.campaign_performance(table(spark, data_dir, "campaign_responses"))


def campaign_lift_report(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute spend lift, its standard error and pre-period balance for each campaign's randomized holdout test."""
    input_dfs = tables(spark, data_dir, "campaign_holdouts", "shop_orders")
    return experiments.compute_campaign_lift(
        experiments.get_completed_trials(*input_dfs, as_of=run_date)
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the campaign and channel of the last click in the 7 days before each order."""
    return marketing.last_click_attribution(
        *tables(spark, data_dir, "shop_orders", "campaign_responses")
    )


def channel_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marketing channel's removal effect: the drop in conversion probability without it."""
    transitions_df = marketing.count_channel_transitions(
        *tables(spark, data_dir, "campaign_responses", "shop_orders")
    )
    return compute_removal_effects(transitions_df)


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily opened, resolved and backlog ticket counts per category for the last 365 days."""
    return support.ticket_backlog_daily(
        table(spark, data_dir, "support_tickets"), run_date - timedelta(364), run_date
    )


def usage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers at each funnel stage (view, cart, checkout) per day and platform."""
    return usage.usage_funnel(table(spark, data_dir, "usage_history"))


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events in a single batch over the full usage table."""
    return usage.usage_sessions(table(spark, data_dir, "usage_history"))


def abandoned_carts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find add-to-cart events with no order in the next 24 hours, in a single batch over the full tables."""
    return usage.abandoned_carts(
        *tables(spark, data_dir, "usage_history", "shop_orders"), as_of=run_date
    )
