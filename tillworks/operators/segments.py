"""Customer segmentation: value segments, RFM scores and first-purchase cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name, fill_nulls_with_zero
from tillworks.core.ordered import with_running_aggregates
from tillworks.core.scratch import materialize_observed
from tillworks.functions.conditions import first_matching_label, all_not_null
from tillworks.functions.dates import (
    filter_recent_days,
    month_label,
    month_index,
    month_of,
    resolve_run_date,
)
from tillworks.operators.cleaning import filter_paid_orders


class Segment(NamedTuple):
    """A segment label with the minimum order line count and spend required to qualify."""

    label: str
    min_lines: int
    min_spend: int | Decimal


# Value segments from highest to lowest, followed by the fallback labels.
SEGMENTS = (
    Segment("High-Value Customer", 10, 1000),
    Segment("Regular Customer", 5, 500),
)
OCCASIONAL = "Occasional Buyer"
NO_PURCHASES = "No Purchases"


def customer_segments(
    lines: DataFrame, *, segments: Sequence[Segment] = SEGMENTS
) -> DataFrame:
    """Return each customer's totals and first matching segment. ``purchase_count`` counts lines, not orders."""
    totals = lines.groupBy("customer_id").agg(
        F.count("*").alias("purchase_count"),
        F.sum("sales_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )
    return totals.withColumn(
        "customer_segment", _assign_segment("purchase_count", "total_spent", segments)
    )


def segment_migration(
    lines: DataFrame,
    from_year: int,
    to_year: int,
    *,
    segments: Sequence[Segment] = SEGMENTS,
) -> DataFrame:
    """Return the customer count and spend for each segment transition between ``from_year`` and ``to_year``."""
    in_from_year = F.col("order_year") == from_year
    in_to_year = F.col("order_year") == to_year
    totals = (
        lines.where(all_not_null("customer_id") & (in_from_year | in_to_year))
        .groupBy("customer_id")
        .agg(
            F.count_if(in_from_year).alias("lines_before"),
            F.count_if(in_to_year).alias("lines_after"),
            F.sum(F.when(in_from_year, F.col("sales_amount"))).alias("spent_before"),
            F.sum(F.when(in_to_year, F.col("sales_amount"))).alias("spent_after"),
        )
    )
    return (
        fill_nulls_with_zero(totals, "spent_before", "spent_after")
        .groupBy(
            _assign_segment("lines_before", "spent_before", segments).alias(
                "from_segment"
            ),
            _assign_segment("lines_after", "spent_after", segments).alias("to_segment"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("spent_before").alias("spent_before"),
            F.sum("spent_after").alias("spent_after"),
        )
    )


def compute_rfm_metrics(
    paid_orders: DataFrame, *, as_of: date | None = None
) -> DataFrame:
    """Compute recency, frequency and spend per customer as of the start of the run date.

    ``paid_orders`` is the output of ``filter_paid_orders``.
    """
    return (
        paid_orders.where(F.col("order_date") <= resolve_run_date(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(resolve_run_date(as_of), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
    )


def rfm_scores(
    orders: DataFrame,
    *,
    as_of: date | None = None,
    lookback_days: int = 365,
    levels: int = 5,
) -> DataFrame:
    """Score each recent customer from 1 to ``levels`` by percentile rank on recency, frequency and spend.

    The rank is the share of customers with a strictly worse value. To avoid sorting customers, exact cumulative counts
    over each metric's distinct values give the lower bound of every score. This small set of bounds is then applied
    to all customers in one scan.
    """
    metrics, observed = materialize_observed(
        compute_rfm_metrics(
            filter_paid_orders(
                filter_recent_days(orders, "order_date", lookback_days, as_of)
            ),
            as_of=as_of,
        ),
        buyers=F.count("*"),
    )
    score_to_metric = {
        "recency_score": "recency_days",
        "frequency_score": "order_count",
        "spend_score": "total_spent",
    }
    value_counts = (
        metrics.unpivot([], list(score_to_metric.values()), "figure", "value")
        .groupBy("figure", "value")
        .agg(F.count("*").alias("equal"), F.count("*").alias("at_most"))
    )
    cumulative = with_running_aggregates(
        value_counts, {"at_most": F.sum}, keys=["figure"], order=["value"]
    )
    customer_count = F.lit(observed["buyers"])
    lower_ranked_count = F.when(
        F.col("figure") == "recency_days", customer_count - F.col("at_most")
    ).otherwise(F.col("at_most") - F.col("equal"))
    score = (
        F.call_function("div", lower_ranked_count * levels, customer_count) + 1
    ).alias("score")
    # Safe to collect: at most ``levels`` rows for each of the three metrics.
    bounds = (
        cumulative.groupBy("figure", score)
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    bounds.sort(key=lambda bound: bound.lowest, reverse=True)

    def score_metric(metric: str) -> Column:
        branches = (
            F.when(F.col(metric) >= bound.lowest, bound.score)
            for bound in bounds
            if bound.figure == metric
        )
        return F.coalesce(*branches, F.lit(None)).cast("int")

    return metrics.withColumns(
        {name: score_metric(metric) for name, metric in score_to_metric.items()}
    )


def cohort_retention(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first purchase."""
    active_months = union_by_name(
        source.where(all_not_null("customer_id", "order_date")).select(
            "customer_id", month_of("order_date").alias("month")
        )
        for source in (orders, archive)
    ).distinct()
    counts = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return counts.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention_share"),
    )


def _assign_segment(
    count_column: str, spend_column: str, segments: Sequence[Segment]
) -> Column:
    conditions = {
        tier.label: (F.col(count_column) >= tier.min_lines)
        & (F.col(spend_column) >= tier.min_spend)
        for tier in segments
    }
    return first_matching_label(
        {NO_PURCHASES: F.col(count_column) == 0, **conditions}, otherwise=OCCASIONAL
    )
