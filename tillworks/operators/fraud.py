"""Fraud detection rule: suspicious login activity combined with high order count or spend."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries, fill_nulls_with_zero
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import filter_recent_days
from tillworks.operators.customers import aggregate_customer_spend

SIGNALS = ("unique_ips", "total_attempts", "order_count", "total_spent")


@dataclass(frozen=True)
class FraudRule:
    """Lookback window and the thresholds a customer must exceed to be flagged."""

    days: int = 30
    ip_limit: int = 3
    attempt_limit: int = 10
    spend_limit: int | Decimal = 5000
    order_limit: int = 5

    def logins_suspicious(self) -> Column:
        """Return whether distinct IPs or login attempts exceed their threshold."""
        return (F.col("unique_ips") > self.ip_limit) | (
            F.col("total_attempts") > self.attempt_limit
        )

    def orders_risky(self) -> Column:
        """Return whether total spend or order count exceeds its threshold."""
        return (F.col("total_spent") > self.spend_limit) | (
            F.col("order_count") > self.order_limit
        )

    def holds(self) -> Column:
        """Return whether both the login and order conditions are met."""
        return self.logins_suspicious() & self.orders_risky()


DEFAULT_RULE = FraudRule()


def aggregate_login_activity(
    logins: DataFrame, *, as_of: date | None = None, days: int = DEFAULT_RULE.days
) -> DataFrame:
    """Count distinct IPs and login attempts per customer over the last ``days`` days.

    A login with a null IP counts only as an attempt. Pre-aggregating by IP reduces skew from high-volume accounts.
    """
    attempts_per_ip = (
        filter_recent_days(logins, "login_date", days, as_of)
        .groupBy("customer_id", "ip_address")
        .count()
    )
    return attempts_per_ip.groupBy("customer_id").agg(
        F.count("ip_address").alias("unique_ips"),
        F.sum("count").alias("total_attempts"),
    )


def aggregate_order_activity(
    orders: DataFrame, *, as_of: date | None = None, days: int = DEFAULT_RULE.days
) -> DataFrame:
    """Compute order count and total spend per customer over the last ``days`` days."""
    spend = aggregate_customer_spend(orders, as_of=as_of, days=days)
    return spend.select(
        "customer_id", F.col("total_orders").alias("order_count"), "total_spent"
    )


def suspicious_logins(
    logins: DataFrame, *, as_of: date | None = None, rule: FraudRule = DEFAULT_RULE
) -> DataFrame:
    """Return customers who meet the rule's login condition, with their login signals."""
    return aggregate_login_activity(logins, as_of=as_of, days=rule.days).where(
        rule.logins_suspicious()
    )


def high_risk_orders(
    orders: DataFrame, *, as_of: date | None = None, rule: FraudRule = DEFAULT_RULE
) -> DataFrame:
    """Return customers who meet the rule's order condition, with their order signals."""
    return aggregate_order_activity(orders, as_of=as_of, days=rule.days).where(
        rule.orders_risky()
    )


def find_high_risk_customers(
    logins: DataFrame,
    orders: DataFrame,
    *,
    as_of: date | None = None,
    rule: FraudRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the IDs of customers who meet both the login and order conditions. Null IDs are excluded."""
    suspicious_customers = suspicious_logins(logins, as_of=as_of, rule=rule).select(
        "customer_id"
    )
    return suspicious_customers.join(
        high_risk_orders(orders, as_of=as_of, rule=rule), "customer_id", "left_semi"
    )


def fraud_signal_evidence(
    logins: DataFrame,
    orders: DataFrame,
    *,
    as_of: date | None = None,
    rule: FraudRule = DEFAULT_RULE,
) -> DataFrame:
    """Return all four signals and a flag per condition for customers who meet the login or order condition."""
    signals = merge_summaries(
        ["customer_id"],
        aggregate_login_activity(logins, as_of=as_of, days=rule.days),
        aggregate_order_activity(orders, as_of=as_of, days=rule.days),
    )
    return (
        fill_nulls_with_zero(signals.where(all_not_null("customer_id")), *SIGNALS)
        .withColumns(
            {
                "suspicious_logins": rule.logins_suspicious(),
                "high_risk_orders": rule.orders_risky(),
            }
        )
        .where(F.col("suspicious_logins") | F.col("high_risk_orders"))
    )
