"""Validation and cleaning of raw customers and orders, with reporting of rejected rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.functions.conditions import first_matching_label, all_not_null
from tillworks.functions.dates import parse_time, resolve_run_date, with_parsed_time
from tillworks.functions.money import PRICE_TYPE
from tillworks.functions.text import (
    EMAIL_PATTERN,
    LENIENT_EMAIL_PATTERN,
    digits_only,
    normalize_text,
    is_plausible_email,
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "total_amount")


def is_valid_customer(email_pattern: str = EMAIL_PATTERN) -> Column:
    """Check whether a raw customer row has an id and a plausible email; never null."""
    return all_not_null("customer_id", "email") & is_plausible_email(
        "email", email_pattern
    )


def filter_valid_customers(
    customers: DataFrame, *, email_pattern: str = EMAIL_PATTERN
) -> DataFrame:
    """Return the raw customer rows that pass validation, without normalizing them."""
    return customers.where(is_valid_customer(email_pattern))


def clean_customers(
    customers: DataFrame, *, email_pattern: str = EMAIL_PATTERN
) -> DataFrame:
    """Normalize the text of valid customers and drop exact duplicates. Differing rows with the same id are all kept."""
    normalized = filter_valid_customers(
        customers, email_pattern=email_pattern
    ).withColumns(
        {
            **{name: F.trim(name) for name in ("first_name", "last_name", "address")},
            "email": normalize_text("email"),
            "phone": digits_only("phone"),
            "zip_code": F.col("zip_code").cast("string"),
        }
    )
    contact_columns = ("first_name", "last_name", "email", "phone")
    address_columns = ("address", "city", "state", "zip_code", "country")
    return normalized.select(
        "customer_id", *contact_columns, *address_columns, "created_at"
    ).distinct()


def filter_valid_orders(orders: DataFrame, *, as_of: date | None = None) -> DataFrame:
    """Return well-formed orders with a timestamp no later than the start of the run date."""
    return filter_well_formed_orders(orders).where(
        F.col("order_date") <= resolve_run_date(as_of)
    )


def filter_well_formed_orders(orders: DataFrame) -> DataFrame:
    """Return orders with an order id, a customer id, a timestamp and a positive amount.

    Amounts are rounded to cents after validation, so 0.004 is kept as 0.00. Amounts that overflow the type become null.
    """
    valid_orders = with_parsed_time(orders, "order_date").select(*ORDER_COLUMNS)
    for rule in _build_order_validation_rules(all_not_null("order_date")).values():
        valid_orders = valid_orders.where(rule)
    return valid_orders.withColumn(
        "total_amount", F.col("total_amount").try_cast(PRICE_TYPE)
    )


def filter_by_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders whose customer is in ``customers``. Duplicate customer rows do not cause join fan-out."""
    return skew_join(
        orders, customers.select("customer_id").distinct(), "customer_id", "left_semi"
    ).select(*orders.columns)


def clean_orders(
    orders: DataFrame, valid_customers: DataFrame, *, as_of: date | None = None
) -> DataFrame:
    """Return the distinct valid orders of ``valid_customers``. Differing rows with the same order id are all kept."""
    return filter_by_customers(
        filter_valid_orders(orders, as_of=as_of), valid_customers
    ).distinct()


def filter_paid_orders(orders: DataFrame, *, below: int | None = None) -> DataFrame:
    """Return distinct orders with both ids, a date and a positive amount, which is left unrounded.

    ``below`` is an exclusive upper bound for filtering out implausible amounts.
    """
    paid_orders = orders.where(
        all_not_null("order_id", "customer_id", "order_date")
        & (F.col("total_amount") > 0)
    )
    if below is not None:
        paid_orders = paid_orders.where(F.col("total_amount") < below)
    return paid_orders.select(*ORDER_COLUMNS).distinct()


def get_rejected_customers(customers: DataFrame) -> DataFrame:
    """Return raw rows rejected by ``clean_customers``, with the reason and whether the lenient email rule passes."""
    reasons = {
        "missing_id": F.col("customer_id").isNull(),
        "missing_email": F.col("email").isNull(),
    }
    return customers.where(~is_valid_customer()).withColumns(
        {
            "reason": first_matching_label(reasons, otherwise="bad_email"),
            "lenient_accepts": is_valid_customer(LENIENT_EMAIL_PATTERN),
        }
    )


def get_rejected_orders(
    orders: DataFrame, customers: DataFrame, *, as_of: date | None = None
) -> DataFrame:
    """Return raw rows rejected by ``clean_orders``, with the first failed rule. ``customers`` is the raw table."""
    customer_validity = customers.groupBy("customer_id").agg(
        F.bool_or(is_valid_customer()).alias("accepted")
    )
    rules = _build_order_validation_rules(
        parse_time(orders, "order_date") <= resolve_run_date(as_of)
    )
    reasons = {reason: ~rule.eqNullSafe(True) for reason, rule in rules.items()}
    reasons["unknown_customer"] = F.col("accepted").isNull()
    reasons["rejected_customer"] = ~F.col("accepted")
    return (
        skew_join(orders, customer_validity, "customer_id", "left")
        .select(*orders.columns, first_matching_label(reasons).alias("reason"))
        .where(all_not_null("reason"))
    )


def _build_order_validation_rules(is_valid_date: Column) -> dict[str, Column]:
    """Return the conditions that an order must satisfy, keyed by rejection reason."""
    return {
        "missing_order_id": all_not_null("order_id"),
        "missing_customer_id": all_not_null("customer_id"),
        "bad_amount": F.col("total_amount") > 0,
        "bad_date": is_valid_date,
    }
