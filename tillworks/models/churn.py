"""Churn prediction: the probability that a customer places no order in the next 90 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries
from tillworks.functions.conditions import all_not_null
from tillworks.models.classifier import (
    MAX_ITERATIONS,
    fit_classifier,
    predict_probability,
)
from tillworks.models.cutoffs import (
    get_earlier_cutoffs,
    is_in_lookback,
    is_in_horizon,
    is_before_cutoff,
    expand_by_cutoff,
)
from tillworks.operators.engagement import CLICKED, UNSUBSCRIBED, flatten_interactions

HORIZON_DAYS = 90
FEATURES = (
    "recency_days",
    "tenure_days",
    "orders_ever",
    "orders_30d",
    "orders_90d",
    "orders_365d",
    "orders_missed",
    "tickets_90d",
    "interactions_90d",
    "clicks_90d",
    "unsubscribes",
)


def build_churn_examples(
    orders: DataFrame, tickets: DataFrame, campaigns: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build pre-cutoff ``FEATURES`` and a post-cutoff ``lapsed`` label per cutoff and customer with a prior order."""
    keys = ["customer_id", "cutoff"]
    order_features = (
        expand_by_cutoff(orders, "order_date", cutoffs)
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_before_cutoff(), F.col("age"))).alias("recency_days"),
            F.max("age").alias("tenure_days"),
            F.count_if(is_before_cutoff()).alias("orders_ever"),
            *(
                F.count_if(is_in_lookback(days)).alias(f"orders_{days}d")
                for days in (30, 90, 365)
            ),
            (F.count_if(is_in_horizon(HORIZON_DAYS)) == 0).alias("lapsed"),
        )
    )
    ticket_features = (
        expand_by_cutoff(tickets, "opened_at", cutoffs)
        .where(is_in_lookback(90))
        .groupBy(*keys)
        .agg(F.count("*").alias("tickets_90d"))
    )
    engagement_features = (
        expand_by_cutoff(flatten_interactions(campaigns), "occurred_at", cutoffs)
        .where(is_before_cutoff())
        .groupBy(*keys)
        .agg(
            F.count_if(is_in_lookback(90)).alias("interactions_90d"),
            F.count_if(is_in_lookback(90) & (F.col("action") == CLICKED)).alias(
                "clicks_90d"
            ),
            F.count_if(F.col("action") == UNSUBSCRIBED).alias("unsubscribes"),
        )
    )
    # Expected number of orders since the last one, at the customer's historical order rate.
    orders_missed = (
        F.col("recency_days")
        * F.col("orders_ever")
        / (F.col("tenure_days") - F.col("recency_days") + 30)
    )
    return (
        merge_summaries(keys, order_features, ticket_features, engagement_features)
        .where(all_not_null("recency_days"))
        .withColumn("orders_missed", orders_missed)
        .select(
            *keys,
            "lapsed",
            *(F.log1p(F.zeroifnull(name)).alias(name) for name in FEATURES),
        )
    )


def fit_churn_model(
    orders: DataFrame,
    tickets: DataFrame,
    campaigns: DataFrame,
    cutoff: date,
    *,
    periods: int = 2,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit the churn model on the last ``periods`` horizons whose labels were known at ``cutoff``."""
    examples = build_churn_examples(
        orders, tickets, campaigns, get_earlier_cutoffs(cutoff, HORIZON_DAYS, periods)
    )
    return fit_classifier(examples, FEATURES, "lapsed", max_iterations=max_iterations)


def score_churn(
    model: PipelineModel,
    orders: DataFrame,
    tickets: DataFrame,
    campaigns: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return each customer's churn probability at ``cutoff``, with a ``lapsed`` label based on the available orders."""
    examples = build_churn_examples(orders, tickets, campaigns, [cutoff])
    return examples.select(
        "customer_id", "lapsed", predict_probability(model).alias("churn_probability")
    )
