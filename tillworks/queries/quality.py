"""Cleaned tables, quarantined rows and data quality checks on the raw data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.text import LENIENT_EMAIL_PATTERN
from tillworks.operators import cleaning, identity, quality
from tillworks.plans.quarantine import customer_quarantine_job, order_quarantine_job
from tillworks.queries.shop import RUN_DATE, run_and_read, table, tables
from tillworks.sources.schemas import INPUT_KEYS, INPUT_TABLES


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized, deduplicated customers with a valid email format."""
    return cleaning.clean_customers(table(spark, data_dir, "shop_customers"))


def clean_customers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers using the legacy email pattern, which does not require a dot."""
    return cleaning.clean_customers(
        table(spark, data_dir, "shop_customers"), email_pattern=LENIENT_EMAIL_PATTERN
    )


def clean_orders(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return deduplicated orders with a positive amount and a valid customer, excluding future-dated orders."""
    orders, customers = tables(spark, data_dir, "shop_orders", "shop_customers")
    return cleaning.clean_orders(
        orders, cleaning.filter_valid_customers(customers), as_of=run_date
    )


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer rows that fail validation and return each with its rejection reason."""
    rejected = run_and_read(
        spark, data_dir, customer_quarantine_job, "shop_customers", run_date=RUN_DATE
    )
    return rejected.select("customer_id", "email", "reason", "lenient_accepts")


def order_quarantine(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the order rows that fail validation and return each with the first rule it violates."""
    return run_and_read(
        spark,
        data_dir,
        order_quarantine_job,
        "shop_orders",
        "shop_customers",
        run_date=run_date,
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of the nine input tables is non-empty and has no null keys."""
    return quality.build_quality_report(_load_input_tables(spark, data_dir), INPUT_KEYS)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a join on each foreign key would drop or duplicate."""
    return quality.check_referential_integrity(_load_input_tables(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header total does not reconcile with their line items."""
    return quality.order_total_reconciliation(
        *tables(spark, data_dir, "shop_orders", "order_items")
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the sales archive by year."""
    return quality.archive_audit(
        *tables(spark, data_dir, "sales_archive", "shop_orders", "products")
    )


def similar_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same zip code and a fuzzy name match."""
    return identity.find_similar_records(table(spark, data_dir, "shop_customers"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by person, linking them transitively through shared emails and phone numbers."""
    return identity.resolve_identities(table(spark, data_dir, "shop_customers"))


def _load_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in INPUT_TABLES}
