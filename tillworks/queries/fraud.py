"""Reports on rule-based fraud detection and accounts linked to confirmed fraud."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import fraud, fraud_history, fraud_network
from tillworks.queries.shop import RUN_DATE, table, tables

# Earliest date with a full 30-day lookback window of login history.
BACKFILL_START_DATE = date(2025, 2, 1)


def suspicious_logins(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers with more than 3 distinct IP addresses or more than 10 login attempts in the last 30 days."""
    return fraud.suspicious_logins(
        table(spark, data_dir, "login_history"), as_of=run_date
    )


def high_risk_orders(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers who spent more than 5000 or placed more than 5 orders in the last 30 days."""
    return fraud.high_risk_orders(table(spark, data_dir, "shop_orders"), as_of=run_date)


def high_risk_customers(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers with both suspicious logins and high-risk orders."""
    return fraud.find_high_risk_customers(
        *tables(spark, data_dir, "login_history", "shop_orders"), as_of=run_date
    )


def fraud_signal_evidence(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return login and order metrics for customers who meet either condition of the fraud rule."""
    return fraud.fraud_signal_evidence(
        *tables(spark, data_dir, "login_history", "shop_orders"), as_of=run_date
    )


def fraud_flag_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = BACKFILL_START_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill the fraud rule and return each customer's periods of consecutive flagged days."""
    return fraud_history.find_flagged_periods(
        *tables(spark, data_dir, "login_history", "shop_orders"), first_day, run_date
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of thresholds around the fraud rule's defaults against manual review labels."""
    return fraud_history.sweep_thresholds(
        *tables(spark, data_dir, "fraud_reviews", "login_history", "shop_orders")
    )


def order_login_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the latest successful login and failed attempt count from the preceding 24 hours."""
    return fraud_history.order_login_context(
        *tables(spark, data_dir, "shop_orders", "login_history")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that share devices, with each account's hop count to confirmed fraud."""
    return fraud_network.fraud_rings(
        *tables(spark, data_dir, "login_history", "fraud_reviews")
    )


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by propagating risk from confirmed fraud through shared login IP addresses."""
    return fraud_network.fraud_risk_spread(
        *tables(spark, data_dir, "login_history", "fraud_reviews")
    )
