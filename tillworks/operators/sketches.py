"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would shuffle every id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.core.scratch import materialize_observed
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of, month_label, month_of
from tillworks.operators.timeline import to_timeline

# Log2 of the sketch sizes. They give standard errors of about 0.8 and 0.4 percent respectively.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 16

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
CAMPAIGNS_PER_TILE = 16


def build_daily_activity_sketches(
    logins: DataFrame, usage: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per day of the customers who logged in, used the site or ordered."""
    activity = union_by_name(
        [
            to_timeline(logins, "login_date"),
            to_timeline(usage, "used_at"),
            to_timeline(orders, "order_date"),
        ]
    )
    return activity.groupBy(day_of("at").alias("activity_day")).agg(
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_active_customers(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the approximate distinct count of customers active in an inclusive date range."""
    in_range = sketches.where(F.col("activity_day").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers")
    )


def estimate_rolling_active_customers(
    sketches: DataFrame, *, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate rolling distinct customers for each day with activity, with one column per trailing period in days."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < period, F.col("sketch")))
        ).alias(f"active_{period}d")
        for period in periods
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
        )
        .groupBy(F.date_add("activity_day", "age").alias("activity_day"))
        .agg(F.min(age).alias("newest"), *estimates)
        .where(F.col("newest") == 0)
        .drop("newest")
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    *,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of positive order amounts per month and overall (labelled ``"all"``).

    The relative rank error is at most ``1 / accuracy``.
    """
    amounts = orders.where(
        all_not_null("order_date") & (F.col("total_amount") > 0)
    ).select(month_of("order_date").alias("month"), "total_amount")
    summaries = amounts.rollup("month").agg(
        F.count("*").alias("order_rows"),
        F.percentile_approx("total_amount", list(quantiles.values()), accuracy).alias(
            "values"
        ),
    )
    return summaries.select(
        F.coalesce(month_label("month"), F.lit("all")).alias("year_month"),
        "order_rows",
        *(F.col("values")[index].alias(name) for index, name in enumerate(quantiles)),
    )


def heavy_login_addresses(
    logins: DataFrame, *, share_denominator: int = 1000
) -> DataFrame:
    """Find heavy-hitter IP addresses and estimate the number of distinct accounts each one tried.

    An address qualifies if it accounts for at least ``1 / share_denominator`` of failed logins.
    """
    failed_logins = logins.where(~F.col("succeeded") & all_not_null("ip_address"))
    total_failures = failed_logins.select(F.count("*")).scalar()
    heavy_hitters = (
        failed_logins.groupBy("ip_address")
        .count()
        .where(F.col("count") * share_denominator >= total_failures)
    )
    # At most ``share_denominator`` addresses can qualify, which bounds the broadcast size and the number of sketches.
    return (
        failed_logins.join(F.broadcast(heavy_hitters), "ip_address", "left_semi")
        .groupBy("ip_address")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K)
            ).alias("accounts_tried"),
        )
    )


def estimate_campaign_overlap(campaigns: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection for every campaign pair, using one theta sketch per campaign.

    Customer rows are scanned once and never self-joined. Sketches are hash-partitioned into tiles, and each pair of
    tiles is a unit of work, so a task holds only a few sketches regardless of the number of campaigns.
    """
    audience = campaigns.where(
        all_not_null("customer_id", "campaign_id")
        & (F.array_size("interactions.occurred_at") > 0)
    )
    sketches, observed = materialize_observed(
        audience.groupBy("campaign_id").agg(
            F.theta_sketch_agg("customer_id", THETA_LG_NOM_ENTRIES).alias("sketch")
        ),
        campaigns=F.count("*"),
    )
    num_tiles = observed["campaigns"] // CAMPAIGNS_PER_TILE + 1
    tile_id = F.pmod(F.hash("campaign_id"), num_tiles)
    paired_tile_id = F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    left = sketches.select("*", tile_id, paired_tile_id).toDF(
        "campaign_a", "sketch_a", "tile_a", "tile_b"
    )
    right = sketches.select("*", tile_id, paired_tile_id).toDF(
        "campaign_b", "sketch_b", "tile_b", "tile_a"
    )
    return (
        left.join(right.hint("merge"), ["tile_a", "tile_b"])
        .where(F.col("campaign_a") < F.col("campaign_b"))
        .select(
            "campaign_a",
            "campaign_b",
            F.theta_sketch_estimate(
                F.theta_union("sketch_a", "sketch_b", THETA_LG_NOM_ENTRIES)
            ).alias("combined_customers"),
            F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias(
                "shared_customers"
            ),
        )
    )
