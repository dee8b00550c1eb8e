"""Backfills of the streaming jobs: each replays full tables in several micro-batches and reads the job's output."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.fraud import DEFAULT_RULE
from tillworks.queries.shop import RUN_DATE, Workspace, stream, table
from tillworks.streaming import engagement, fraud, orders, usage


def stream_clean_orders(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean and deduplicate the order stream and return the resulting table."""
    folder = Workspace(spark).folder
    order_stream = stream(spark, data_dir, "shop_orders")
    customers = table(spark, data_dir, "shop_customers")
    orders.start_clean_orders(
        order_stream, customers, folder, as_of=run_date
    ).awaitTermination()
    return orders.get_clean_orders_table(spark, folder).read()


def stream_order_cadence(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each customer's order cadence and churn flag from the order stream."""
    folder = Workspace(spark).folder
    orders.start_order_cadence(
        stream(spark, data_dir, "shop_orders"), folder
    ).awaitTermination()
    return orders.read_order_cadence(spark, folder, as_of=run_date)


def stream_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which an account had too many login attempts or IP addresses."""
    folder = Workspace(spark).folder
    fraud.start_login_bursts(
        stream(spark, data_dir, "login_history"), folder
    ).awaitTermination()
    return fraud.get_login_bursts_table(spark, folder).read()


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the time at which each customer first met the fraud rule within the last 30 days."""
    folder = Workspace(spark).folder
    sources = (
        stream(spark, data_dir, name) for name in ("login_history", "shop_orders")
    )
    fraud.start_fraud_alerts(
        *sources, folder, since=run_date - timedelta(DEFAULT_RULE.days)
    ).awaitTermination()
    return fraud.get_fraud_alerts_table(spark, folder).read()


def stream_channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily email and ad interaction counts per campaign from the campaign response stream."""
    folder = Workspace(spark).folder
    engagement.start_channel_engagement(
        stream(spark, data_dir, "campaign_responses"), folder
    ).awaitTermination()
    return engagement.get_engagement_table(spark, folder).read()


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's usage events, splitting on more than 30 minutes of inactivity."""
    folder = Workspace(spark).folder
    usage.start_usage_sessions(
        stream(spark, data_dir, "usage_history"), folder
    ).awaitTermination()
    return usage.get_sessions_table(spark, folder).read()


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the add-to-cart events that were not followed by an order within a day."""
    folder = Workspace(spark).folder
    sources = (
        stream(spark, data_dir, name) for name in ("usage_history", "shop_orders")
    )
    usage.start_abandoned_carts(*sources, folder).awaitTermination()
    return usage.read_abandoned_carts(spark, folder, as_of=run_date)
