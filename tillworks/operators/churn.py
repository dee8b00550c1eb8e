"""Customer order frequency and rule-based churn detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import single_row_frame, merge_summaries, fill_nulls_with_zero
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import (
    day_of,
    month_of,
    resolve_run_date,
    with_parsed_time,
)

GAP_FACTOR = 2


def compute_order_frequency(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, latest order date and mean calendar days between consecutive orders.

    This is a single aggregation with constant state per customer, so it also works on streaming DataFrames.
    """
    return (
        with_parsed_time(orders, "order_date")
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.max("order_date").alias("last_order_date"),
            compute_mean_gap_days(
                F.min("order_date"), F.max("order_date"), F.count("order_date")
            ).alias("avg_order_gap"),
        )
    )


def compute_mean_gap_days(first: Column, last: Column, count: Column) -> Column:
    """Return the mean days between ``count`` events, or null for fewer than two. The gaps sum to ``last - first``."""
    return F.datediff(last, first) / F.when(count > 1, count - 1)


def with_days_idle(order_frequency: DataFrame, as_of: date | None) -> DataFrame:
    """Add the calendar days from the latest order to the run date."""
    days_inactive = F.datediff(resolve_run_date(as_of), "last_order_date").alias(
        "days_since_last_purchase"
    )
    return order_frequency.select(
        "customer_id", "total_orders", "last_order_date", days_inactive, "avg_order_gap"
    )


def order_cadence(orders: DataFrame, *, as_of: date | None = None) -> DataFrame:
    """Return each customer's lifetime order frequency and days since their last purchase."""
    return with_days_idle(compute_order_frequency(orders), as_of)


def is_overdue(gap_factor: float = GAP_FACTOR) -> Column:
    """Check whether inactivity in an ``order_cadence`` row exceeds ``gap_factor`` times the mean gap; never null."""
    return (
        F.col("days_since_last_purchase") > gap_factor * F.col("avg_order_gap")
    ).eqNullSafe(True)


def churn_risk(
    orders: DataFrame,
    *,
    as_of: date | None = None,
    gap_factor: float = GAP_FACTOR,
    ordered: bool = True,
) -> DataFrame:
    """Return overdue customers, longest inactive first if ``ordered``.

    Customers with a single dated order have no mean gap and are never flagged.
    """
    overdue = order_cadence(orders, as_of=as_of).where(is_overdue(gap_factor))
    return (
        overdue.orderBy(F.desc("days_since_last_purchase"), "customer_id")
        if ordered
        else overdue
    )


def churn_rule_backtest(
    orders: DataFrame,
    first_cutoff: date,
    last_cutoff: date,
    *,
    horizon_days: int = 90,
    gap_factor: float = GAP_FACTOR,
) -> DataFrame:
    """Backtest the churn rule on the first of each month, reporting precision and recall against actual churn.

    Orders are pre-aggregated to one row per customer and month. Each row applies to every cutoff until the
    customer's next order, so orders are scanned once regardless of the number of cutoffs.
    """
    if first_cutoff.day != 1 or last_cutoff.day != 1:
        raise ValueError("Cutoffs must be the first days of months.")
    day = day_of("order_date")
    monthly = (
        orders.where(all_not_null("customer_id", "order_date"))
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("orders"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    mean_gap = compute_mean_gap_days(
        F.min("first_day").over(window), F.col("last_day"), F.sum("orders").over(window)
    )
    cutoff_ranges = monthly.select(
        "last_day",
        mean_gap.alias("avg_order_gap"),
        F.lead("first_day").over(window).alias("next_day"),
        F.greatest(F.add_months("month", 1), F.lit(first_cutoff)).alias("from_cutoff"),
        F.least(F.lead("month").over(window), F.lit(last_cutoff)).alias("to_cutoff"),
    ).where(
        all_not_null("avg_order_gap") & (F.col("from_cutoff") <= F.col("to_cutoff"))
    )

    flagged = is_overdue(gap_factor)
    lapsed = F.col("next_day").isNull() | (
        F.datediff("next_day", "cutoff_date") >= horizon_days
    )
    outcomes = {
        "assessed": F.lit(True),
        "flagged": flagged,
        "lapsed": lapsed,
        "flagged_and_lapsed": flagged & lapsed,
    }
    counts = (
        cutoff_ranges.withColumn(
            "cutoff_date", _explode_months(F.col("from_cutoff"), F.col("to_cutoff"))
        )
        .withColumn("days_since_last_purchase", F.datediff("cutoff_date", "last_day"))
        .groupBy("cutoff_date")
        .agg(*(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()))
    )
    cutoffs = single_row_frame(
        orders.sparkSession,
        _explode_months(F.lit(first_cutoff), F.lit(last_cutoff)).alias("cutoff_date"),
    )
    return (
        fill_nulls_with_zero(
            merge_summaries(["cutoff_date"], cutoffs, counts), *outcomes
        )
        .withColumn("flag_precision", F.try_divide("flagged_and_lapsed", "flagged"))
        .withColumn("flag_recall", F.try_divide("flagged_and_lapsed", "lapsed"))
        .orderBy("cutoff_date")
    )


def _explode_months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
