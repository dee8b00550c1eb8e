"""Forecast each customer's spend over the next 90 days.

A baseline estimate comes from the customer's recent order rate and average order value. It is calibrated against past
outcomes for customers in the same missed-order and order-count buckets. The correction is multiplicative, so it
applies to both high-volume marketplace accounts and occasional buyers.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.scratch import materialize_observed
from tillworks.functions.money import AMOUNT_SANITY_LIMIT
from tillworks.models.cutoffs import (
    get_earlier_cutoffs,
    is_in_lookback,
    is_in_horizon,
    is_before_cutoff,
    expand_by_cutoff,
)
from tillworks.operators.cleaning import filter_paid_orders

HALF_LIFE_DAYS = 180
# Smoothing priors: shrink short histories towards the mean by adding this many inactive days and average orders.
PRIOR_DAYS = 30
PRIOR_ORDERS = 3
NUM_GRADES = 5
# Spend is right-skewed: its median, which minimises absolute error, is about this many orders below its mean.
MEDIAN_SHORTFALL = 1 / 3


def forecast_spend(
    orders: DataFrame, cutoff: date, *, horizon_days: int = 90, periods: int = 4
) -> DataFrame:
    """Return each customer's predicted median spend for the horizon from ``cutoff``, with previous and actual spend.

    Correction factors are fitted on the ``periods`` horizons before the cutoff; four 90-day horizons cover all seasons.
    """
    age = F.col("age")
    amount = F.col("total_amount")
    is_current = F.col("cutoff") == cutoff
    cutoffs = [cutoff, *get_earlier_cutoffs(cutoff, horizon_days, periods)]
    customer_stats, metrics = materialize_observed(
        expand_by_cutoff(
            filter_paid_orders(orders, below=AMOUNT_SANITY_LIMIT), "order_date", cutoffs
        )
        .groupBy("customer_id", "cutoff")
        .agg(
            F.count_if(is_before_cutoff()).alias("orders"),
            F.sum(F.when(is_before_cutoff(), F.pow(0.5, age / HALF_LIFE_DAYS))).alias(
                "faded_orders"
            ),
            F.sum(F.when(is_before_cutoff(), amount)).alias("spent"),
            F.min(F.when(is_before_cutoff(), age)).alias("recency"),
            F.max(age).alias("tenure"),
            F.count_if(is_in_horizon(horizon_days)).alias("actual_orders"),
            F.zeroifnull(F.sum(F.when(is_in_lookback(horizon_days), amount))).alias(
                "previous_spend"
            ),
            F.zeroifnull(F.sum(F.when(is_in_horizon(horizon_days), amount))).alias(
                "actual_spend"
            ),
        )
        .where(F.col("orders") > 0),
        order_value=F.try_divide(
            F.sum(F.when(is_current, F.col("spent"))),
            F.sum(F.when(is_current, F.col("orders"))),
        ),
    )
    tenure = F.col("tenure")
    recency = F.col("recency")
    order_count = F.col("orders")
    decayed_days = (1 - F.pow(0.5, tenure / HALF_LIFE_DAYS)) * (
        HALF_LIFE_DAYS / math.log(2)
    )
    orders_missed = recency * order_count / (tenure - recency + PRIOR_DAYS)
    baselines = customer_stats.withColumns(
        {
            "guess": F.col("faded_orders") * horizon_days / (decayed_days + PRIOR_DAYS),
            "overdue": F.least(
                F.floor(F.log2(1 + orders_missed)), F.lit(NUM_GRADES - 1)
            ),
            "experience": F.least(
                F.floor(F.log2(order_count) / 2), F.lit(NUM_GRADES - 1)
            ),
        }
    )
    corrections = (
        baselines.where(~is_current)
        .groupBy("overdue", "experience")
        .agg(
            (
                (F.sum("actual_orders") + PRIOR_ORDERS)
                / (F.sum("guess") + PRIOR_ORDERS)
            ).alias("factor")
        )
    )
    expected_orders = F.col("guess") * F.coalesce("factor", F.lit(1.0))
    avg_order_value = (
        F.col("spent") + PRIOR_ORDERS * float(metrics["order_value"] or 0)
    ) / (order_count + PRIOR_ORDERS)
    predicted_spend = (
        F.greatest(expected_orders - MEDIAN_SHORTFALL, F.lit(0.0)) * avg_order_value
    )
    # The corrections table has at most NUM_GRADES ** 2 rows, so it is safe to broadcast.
    return (
        baselines.where(is_current)
        .join(F.broadcast(corrections), ["overdue", "experience"], "left")
        .select(
            "customer_id",
            "previous_spend",
            "actual_spend",
            predicted_spend.alias("predicted_spend"),
        )
    )
