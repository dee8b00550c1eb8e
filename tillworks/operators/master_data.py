"""Merge conflicting account rows into one master record per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, fill_nulls_with_zero

CONTACT_FIELDS = ("first_name", "last_name", "email", "phone")
ADDRESS_FIELDS = ("address", "city", "state", "zip_code", "country")


def build_master_records(
    identities: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Merge cleaned ``customers`` and ``orders`` for each person from ``resolve_identities`` who has a customer row.

    Each contact field takes its latest non-empty value. All address fields come from the latest row with a street
    address, so different addresses are never mixed. Ties on ``created_at`` are broken by highest customer ID and then
    by field values, so the result does not depend on input order.
    """
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("created_at")
    sort_keys = (
        age,
        F.bitwise_not("customer_id"),
        *map(F.col, CONTACT_FIELDS + ADDRESS_FIELDS),
    )
    ranked = customers.withColumn(
        "rank", F.struct(*(F.struct(key.isNull(), key) for key in sort_keys))
    )

    def is_non_empty(col_name: str) -> Column:
        return (F.col(col_name) != "").eqNullSafe(True)

    master_records = (
        skew_join(ranked, identities, "customer_id")
        .groupBy("person_id", "account_count")
        .agg(
            *(
                F.min_by(name, F.when(is_non_empty(name), F.col("rank"))).alias(name)
                for name in CONTACT_FIELDS
            ),
            F.min_by(
                F.struct(*ADDRESS_FIELDS), F.struct(~is_non_empty("address"), "rank")
            ).alias("place"),
            F.min("created_at").alias("created_at"),
        )
    )
    order_totals = (
        skew_join(orders, identities, "customer_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
    )
    return fill_nulls_with_zero(
        master_records.join(order_totals, "person_id", "left"),
        "order_count",
        "total_spent",
    ).select(
        "person_id",
        "account_count",
        *CONTACT_FIELDS,
        "place.*",
        "created_at",
        "order_count",
        "total_spent",
    )
