"""Customer value, retention and churn reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import churn, customers, overview, segments
from tillworks.queries.shop import RUN_DATE, load_live_sales_lines, table, tables


def customer_spend(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return total spend, order count and last purchase date per customer over the last 365 days."""
    return customers.aggregate_customer_spend(
        table(spark, data_dir, "shop_orders"), as_of=run_date
    )


def top_customers_by_country(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top 10 customers per country by spend over the last 365 days."""
    return customers.get_top_customers_by_country(
        *tables(spark, data_dir, "shop_orders", "shop_customers"), as_of=run_date
    )


def top_customers_matching_country(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return full records for the top 10 customers by spend in each country whose name starts with "United "."""
    input_dfs = tables(spark, data_dir, "shop_orders", "shop_customers")
    return customers.top_customers_matching_country(*input_dfs, as_of=run_date)


def order_cadence(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's average order interval and days since their last order."""
    return churn.order_cadence(table(spark, data_dir, "shop_orders"), as_of=run_date)


def churn_risk(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers who have not ordered for more than twice their average order interval."""
    return churn.churn_risk(table(spark, data_dir, "shop_orders"), as_of=run_date)


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest the churn rule's precision and recall at each month start since January of the previous year.

    Only cutoffs with a complete 90-day outcome window are included.
    """
    first_cutoff = date(run_date.year - 1, 1, 1)
    last_cutoff = (run_date - timedelta(90)).replace(day=1)
    return churn.churn_rule_backtest(
        table(spark, data_dir, "shop_orders"),
        first_cutoff,
        last_cutoff,
        horizon_days=90,
    )


def customer_overview(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return spend, order cadence, churn flag, logins, clicks and open tickets for each known customer."""
    input_tables = (
        "shop_customers",
        "shop_orders",
        "login_history",
        "campaign_responses",
        "support_tickets",
    )
    return overview.customer_overview(
        *tables(spark, data_dir, *input_tables), as_of=run_date
    )


def winback_list(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return high-value and regular customers who are at risk of churn and can still be emailed."""
    orders_df, customers_df, responses_df = tables(
        spark, data_dir, "shop_orders", "shop_customers", "campaign_responses"
    )
    return overview.winback_list(
        orders_df,
        load_live_sales_lines(spark, data_dir),
        customers_df,
        responses_df,
        as_of=run_date,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers as high-value, regular or occasional based on their live order lines."""
    return segments.customer_segments(load_live_sales_lines(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize customer segment transitions between the last two full calendar years."""
    return segments.segment_migration(
        load_live_sales_lines(spark, data_dir), run_date.year - 2, run_date.year - 1
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Score buyers in the last 365 days from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return segments.rfm_scores(table(spark, data_dir, "shop_orders"), as_of=run_date)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return segments.cohort_retention(
        *tables(spark, data_dir, "shop_orders", "sales_archive")
    )
