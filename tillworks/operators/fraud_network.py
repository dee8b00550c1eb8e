"""Graph analysis of each account's proximity to confirmed fraud via shared devices and IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.graph import (
    LINKS_PER_TASK,
    connected_components,
    propagate_levels,
    hops_from_sources,
)
from tillworks.core.joins import skew_join
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null


def fraud_rings(
    logins: DataFrame, reviews: DataFrame, *, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Group accounts connected by successful logins from shared devices, with their hop count to confirmed fraud."""
    edges = materialize(_build_edges(logins.where("succeeded"), "device_id"))
    members = (
        connected_components(edges)
        .join(
            _get_confirmed_fraud_customers(reviews).withColumn(
                "is_source", F.lit(True)
            ),
            "member",
            "left",
        )
        .fillna(False, subset="is_source")
    )
    ring_stats = members.groupBy("component").agg(
        F.min("member").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.count_if("is_source").alias("confirmed_count"),
    )
    ring_members = materialize(skew_join(members, ring_stats, "component"))
    fraud_ring_members = ring_members.where(F.col("confirmed_count") > 0).select(
        "member", "component", "is_source"
    )
    hops = hops_from_sources(
        skew_join(edges, fraud_ring_members, "member"), links_per_task=links_per_task
    )
    return ring_members.join(hops, "member", "left").select(
        F.col("member").alias("customer_id"),
        "ring_id",
        "ring_size",
        "confirmed_count",
        F.col("hops").alias("hops_to_fraud"),
    )


def fraud_risk_spread(
    logins: DataFrame,
    reviews: DataFrame,
    *,
    damping: float = 0.85,
    iterations: int = 10,
) -> DataFrame:
    """Propagate a 0-1 risk score from confirmed fraud over login IPs. High-degree IPs (gateways) contribute little."""
    risk_scores = propagate_levels(
        _build_edges(logins, "ip_address"),
        _get_confirmed_fraud_customers(reviews),
        damping=damping,
        passes=iterations,
    )
    return risk_scores.toDF("customer_id", "confirmed", "risk")


def _build_edges(logins: DataFrame, group_col: str) -> DataFrame:
    return (
        logins.where(all_not_null("customer_id", group_col))
        .select("customer_id", group_col)
        .distinct()
        .toDF("member", "group")
    )


def _get_confirmed_fraud_customers(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where("is_fraud")
        .select(F.col("customer_id").alias("member"))
        .distinct()
    )
