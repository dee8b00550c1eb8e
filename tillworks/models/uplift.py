"""Uplift modelling: the incremental spend caused by targeting a customer with a campaign.

Campaigns target customers who are already likely to buy, so campaign records suffer from selection bias. The effect is
estimated from randomised holdout tests instead, comparing treatment and control customers with the same assignment date
and similar prior history. Each assignment has its own date, so always-on campaigns need no special handling.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries, skew_join, fill_nulls_with_zero
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of
from tillworks.functions.money import AMOUNT_SANITY_LIMIT
from tillworks.operators.cleaning import is_valid_customer, filter_paid_orders
from tillworks.operators.engagement import CLICKED, UNSUBSCRIBED, flatten_interactions
from tillworks.operators.experiments import get_completed_trials

# Features that define a peer group, all computed from the days before assignment.
PEER_GROUP_COLUMNS = ("order_grade", "has_clicked", "is_newcomer")
HISTORY_DAYS = 180


def estimate_campaign_uplift(
    holdouts: DataFrame,
    campaigns: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    *,
    contact_cost: float = 5.0,
    min_controls: int = 30,
) -> DataFrame:
    """Estimate each customer's spend ``uplift`` over a 14-day trial from the treatment effect in their peer group.

    ``comparable_controls`` counts the control assignments behind the estimate; if there are none, the uplift is 0.
    ``contact`` flags customers who have at least ``min_controls`` controls, an uplift that exceeds ``contact_cost`` by
    more than one standard error and a plausible email, and who have not unsubscribed.
    """
    trials = materialize(
        get_completed_trials(holdouts, orders, as_of=as_of).withColumn(
            "day", day_of("assigned_at")
        )
    )
    peer_groups = materialize(
        _assign_peer_groups(trials, campaigns, orders, customers, as_of)
    )

    treatment = F.when(F.col("contacted"), F.col("spend"))
    control = F.when(~F.col("contacted"), F.col("spend"))
    daily_effects = (
        skew_join(trials, peer_groups, ["customer_id", "day"])
        .groupBy(*PEER_GROUP_COLUMNS, "day")
        .agg(
            (F.avg(treatment) - F.avg(control)).alias("difference"),
            (F.count(treatment) * (F.count(control) / F.count("*"))).alias("weight"),
            F.var_samp("spend").alias("variance"),
            F.count(control).alias("controls"),
        )
        .where(F.col("weight") > 0)
    )
    effects = daily_effects.groupBy(*PEER_GROUP_COLUMNS).agg(
        (F.sum(F.col("weight") * F.col("difference")) / F.sum("weight")).alias(
            "uplift"
        ),
        (F.sqrt(F.sum(F.col("weight") * F.col("variance"))) / F.sum("weight")).alias(
            "standard_error"
        ),
        F.sum("controls").alias("comparable_controls"),
    )
    scored = skew_join(
        peer_groups.where(all_not_null("has_email")),
        effects,
        PEER_GROUP_COLUMNS,
        "left",
    )
    is_profitable = (F.col("comparable_controls") >= min_controls) & (
        F.col("uplift") - F.col("standard_error") > contact_cost
    )
    should_contact = (
        is_profitable.eqNullSafe(True) & F.col("has_email") & ~F.col("unsubscribed")
    )
    return fill_nulls_with_zero(scored, "uplift", "comparable_controls").select(
        "customer_id",
        "uplift",
        "standard_error",
        "comparable_controls",
        should_contact.alias("contact"),
    )


def _assign_peer_groups(
    trials: DataFrame,
    campaigns: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute each customer's point-in-time peer group on each of their assignment dates and on ``as_of``."""
    assignments = trials.select("customer_id", "day", F.lit(True).alias("drawn"))
    purchases = filter_paid_orders(
        orders.where(F.col("order_date") < as_of), below=AMOUNT_SANITY_LIMIT
    ).select("customer_id", day_of("order_date").alias("day"), F.lit(1).alias("bought"))
    interactions = (
        flatten_interactions(campaigns)
        .where(
            all_not_null("customer_id") & F.col("action").isin(CLICKED, UNSUBSCRIBED)
        )
        .select(
            "customer_id",
            day_of("occurred_at").alias("day"),
            (F.col("action") == CLICKED).cast("int").alias("clicked"),
            (F.col("action") == UNSUBSCRIBED).alias("unsubscribed"),
        )
    )
    accounts = (
        customers.where(all_not_null("customer_id"))
        .groupBy("customer_id", F.lit(as_of).alias("day"))
        .agg(
            F.min("created_at").alias("created_at"),
            F.bool_or(is_valid_customer()).alias("has_email"),
        )
    )
    customer_window = Window.partitionBy("customer_id")

    def trailing_sum(column: str) -> Column:
        return F.zeroifnull(
            F.sum(column).over(
                customer_window.orderBy(F.unix_date("day")).rangeBetween(
                    -HISTORY_DAYS, -1
                )
            )
        )

    account_age_days = F.datediff("day", F.max("created_at").over(customer_window))
    return (
        merge_summaries(
            ["customer_id", "day"], assignments, purchases, interactions, accounts
        )
        .withColumns(
            {
                "order_grade": F.ceil(F.log2(1 + trailing_sum("bought"))),
                "has_clicked": trailing_sum("clicked") > 0,
                "is_newcomer": (account_age_days < HISTORY_DAYS).eqNullSafe(True),
                "unsubscribed": F.max("unsubscribed")
                .over(customer_window)
                .eqNullSafe(True),
            }
        )
        .where(all_not_null("drawn") | all_not_null("has_email"))
    )
