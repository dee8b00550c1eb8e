"""Customer spend aggregates and top-customer rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.functions.dates import filter_recent_days

SPEND_METRICS = ("total_spent", "total_orders", "last_purchase_date")


def aggregate_customer_spend(
    orders: DataFrame, *, as_of: date | None = None, days: int = 365
) -> DataFrame:
    """Return each customer's spend, order count and latest order date in the last ``days`` days, for all statuses."""
    return (
        filter_recent_days(orders, "order_date", days, as_of)
        .groupBy("customer_id")
        .agg(F.sum("total_amount"), F.count("order_id"), F.max("order_date"))
        .toDF("customer_id", *SPEND_METRICS)
    )


def get_top_customers_by_country(
    orders: DataFrame,
    customers: DataFrame,
    *,
    as_of: date | None = None,
    days: int = 365,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` spenders per country, with name and email. Ties share a rank and can add extra rows."""
    full_name = F.concat("first_name", F.lit(" "), "last_name").alias("full_name")
    contacts = customers.select("country", "customer_id", full_name, "email")
    top_spenders = _rank_top_spenders_by_country(
        contacts, aggregate_customer_spend(orders, as_of=as_of, days=days), places
    )
    return top_spenders.select(*contacts.columns, *SPEND_METRICS, "spending_rank")


def top_customers_matching_country(
    orders: DataFrame,
    customers: DataFrame,
    *,
    country_like: str = "United %",
    as_of: date | None = None,
    days: int = 365,
    places: int = 10,
) -> DataFrame:
    """Return the top spenders, with all customer columns, in each country that matches a SQL ``LIKE`` pattern."""
    matching_customers = customers.where(F.col("country").like(country_like))
    top_spenders = _rank_top_spenders_by_country(
        matching_customers,
        aggregate_customer_spend(orders, as_of=as_of, days=days),
        places,
    )
    return top_spenders.select(
        "customer_id",
        *SPEND_METRICS,
        *customers.drop("customer_id").columns,
        "spending_rank",
    )


def _rank_top_spenders_by_country(
    customers: DataFrame, spend: DataFrame, places: int
) -> DataFrame:
    # Spark applies the rank limit in each task before the shuffle, so only a large country's top rows are shuffled.
    spend_window = Window.partitionBy("country").orderBy(
        F.desc_nulls_last("total_spent")
    )
    return (
        skew_join(customers, spend, "customer_id")
        .withColumn("spending_rank", F.rank().over(spend_window))
        .where(F.col("spending_rank") <= places)
    )
