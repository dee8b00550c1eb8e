"""Analysis of campaign holdout tests, which randomly assign customers to treatment (contacted) or control."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import days, resolve_run_date
from tillworks.functions.money import AMOUNT_SANITY_LIMIT
from tillworks.operators.cleaning import ORDER_COLUMNS
from tillworks.operators.timeline import aggregate_as_of, to_timeline

TRIAL_DAYS = 14


def get_completed_trials(
    holdouts: DataFrame,
    orders: DataFrame,
    *,
    as_of: date | None = None,
    trial_days: int = TRIAL_DAYS,
) -> DataFrame:
    """Return each customer's first assignment per campaign, with ``spend`` from then on and ``prior_spend`` before it.

    Both sum distinct orders with a plausible amount over ``trial_days``. An assignment is excluded if its rows conflict
    on the arm or its trial has not ended by the run date. Each sum is the difference of two as-of lookups of the
    customer's running total, so the cost per customer is O(assignments + orders) rather than O(assignments * orders).
    """
    trials = (
        holdouts.where(
            all_not_null("customer_id", "campaign_id", "assigned_at", "contacted")
        )
        .groupBy("customer_id", "campaign_id")
        .agg(
            F.min("assigned_at").alias("assigned_at"),
            F.min("contacted").alias("contacted"),
            F.max("contacted"),
        )
        .where(F.col("contacted") == F.col("max(contacted)"))
        .where(F.col("assigned_at") <= F.date_sub(resolve_run_date(as_of), trial_days))
        .drop("max(contacted)")
    )
    valid_orders = orders.where(
        (F.col("total_amount") > 0) & (F.col("total_amount") < AMOUNT_SANITY_LIMIT)
    )
    purchases = to_timeline(
        valid_orders.select(*ORDER_COLUMNS).distinct(), "order_date", "total_amount"
    )
    boundaries = trials.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    boundaries = boundaries.withColumn(
        "at", F.col("assigned_at") + days(trial_days) * F.col("step")
    )

    def running_total_at(step: int) -> Column:
        return F.zeroifnull(F.max(F.when(F.col("step") == step, F.col("total_amount"))))

    return (
        aggregate_as_of(boundaries, purchases, {"total_amount": F.sum}, inclusive=False)
        .groupBy(*trials.columns)
        .agg(
            (running_total_at(1) - running_total_at(0)).cast("double").alias("spend"),
            (running_total_at(0) - running_total_at(-1))
            .cast("double")
            .alias("prior_spend"),
        )
    )


def compute_campaign_lift(trials: DataFrame) -> DataFrame:
    """Compute each campaign's difference in mean spend between treatment and control, with its standard error.

    ``prior_lift`` is the pre-assignment difference and should be near 0. Metrics that depend on an empty arm are null.
    """

    def split_by_arm(metric: str) -> tuple[Column, Column]:
        return F.when(F.col("contacted"), F.col(metric)), F.when(
            ~F.col("contacted"), F.col(metric)
        )

    (treatment, control), (prior_treatment, prior_control) = split_by_arm(
        "spend"
    ), split_by_arm("prior_spend")
    lift = F.avg(treatment) - F.avg(control)
    variance = sum(
        F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (treatment, control)
    )
    return trials.groupBy("campaign_id").agg(
        F.count(treatment).alias("contacted_customers"),
        F.count(control).alias("held_out_customers"),
        F.avg(treatment).alias("contacted_mean"),
        F.avg(control).alias("held_out_mean"),
        lift.alias("lift"),
        F.sqrt(variance).alias("lift_std_error"),
        (F.avg(prior_treatment) - F.avg(prior_control)).alias("prior_lift"),
        (lift * F.count(treatment)).alias("extra_revenue"),
    )
