"""Data quality checks for empty tables, null keys, referential integrity and amount reconciliation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import (
    single_row_frame,
    skew_join,
    union_by_name,
    fill_nulls_with_zero,
)
from tillworks.functions.conditions import first_matching_label, all_not_null
from tillworks.functions.money import LINE_AMOUNT_TYPE, PRICE_TYPE, line_amount


class DataQualityError(Exception):
    """Raised when a table is empty or has null keys."""


class ForeignKey(NamedTuple):
    """A foreign key column in ``child`` whose values should each match exactly one row in ``parent``."""

    child: str
    key: str
    parent: str


SHOP_FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", "shop_customers"),
    ForeignKey("sales_archive", "customer_id", "shop_customers"),
    ForeignKey("login_history", "customer_id", "shop_customers"),
    ForeignKey("campaign_responses", "customer_id", "shop_customers"),
    ForeignKey("support_tickets", "customer_id", "shop_customers"),
    ForeignKey("usage_history", "customer_id", "shop_customers"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("sales_archive", "product_id", "products"),
    ForeignKey("usage_history", "product_id", "products"),
    ForeignKey("order_items", "order_id", "shop_orders"),
)


def check_quality(
    df: DataFrame, table_name: str, key_column: str | None = None
) -> DataFrame:
    """Return one row with the row count, null key count and verdict, using a single scan. Duplicate keys pass."""
    is_null_key = F.isnull(key_column) if key_column else F.lit(False)
    verdict = first_matching_label(
        {"empty": F.col("record_count") == 0, "null_keys": F.col("null_keys") > 0}, "ok"
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key_column).cast("string").alias("key_column"),
        F.count("*").alias("record_count"),
        F.count_if(is_null_key).alias("null_keys"),
    ).withColumn("verdict", verdict)


def enforce_quality(
    df: DataFrame, table_name: str, key_column: str | None = None
) -> int:
    """Return the row count of a table that passes ``check_quality``; raise ``DataQualityError`` otherwise."""
    result = check_quality(df, table_name, key_column).first()
    if result.verdict == "empty":
        raise DataQualityError(f"Table {table_name} is empty.")
    if result.verdict == "null_keys":
        raise DataQualityError(
            f"Table {table_name} has {result.null_keys} rows with a null {key_column}."
        )
    return result.record_count


def build_quality_report(
    tables: Mapping[str, DataFrame], key_columns: Mapping[str, str | None]
) -> DataFrame:
    """Union the ``check_quality`` results, passing or failing, for every table in ``key_columns``."""
    return union_by_name(
        check_quality(tables[name], name, key) for name, key in key_columns.items()
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = SHOP_FOREIGN_KEYS,
) -> DataFrame:
    """Count the rows that a join on each foreign key would drop or duplicate.

    The joins are never executed: one aggregation per parent counts each key in the parent and all its child tables.
    """
    children = defaultdict(list)
    for foreign_key in foreign_keys:
        children[foreign_key.parent, foreign_key.key].append(foreign_key.child)
    return union_by_name(
        _check_parent_references(tables, parent, key, names)
        for (parent, key), names in children.items()
    )


def order_total_reconciliation(
    orders: DataFrame, items: DataFrame, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders whose header and line totals differ by at least ``tolerance`` or cannot be compared."""
    header_totals = (
        orders.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("header_count"),
            F.min("total_amount").alias("lowest_total"),
            F.max("total_amount").alias("header_total"),
        )
    )
    line_totals = (
        items.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.sum(line_amount()).alias("line_total"))
    )
    finding = first_matching_label(
        {
            "no_header": F.isnull("header_count"),
            "no_lines": F.col("line_count") == 0,
            "conflicting_headers": F.col("lowest_total") != F.col("header_total"),
            "missing_amount": F.isnull("difference"),
            "mismatch": F.abs("difference") >= tolerance,
        }
    )
    return (
        fill_nulls_with_zero(
            header_totals.join(line_totals, "order_id", "full"), "line_count"
        )
        .withColumn("difference", F.col("header_total") - F.col("line_total"))
        .select(
            "order_id",
            "header_total",
            "line_count",
            "line_total",
            "difference",
            finding.alias("finding"),
        )
        .where(all_not_null("finding"))
    )


def archive_audit(
    archive: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count archived lines per year with an incorrect period or amount, an unknown product or a matching live order."""
    period_matches = F.year("order_date").eqNullSafe(F.col("order_year")) & F.month(
        "order_date"
    ).eqNullSafe(F.col("order_month"))
    amount_matches = F.col("sales_amount").try_cast(LINE_AMOUNT_TYPE) == F.col(
        "quantity"
    ) * F.col("unit_price").try_cast(PRICE_TYPE)
    flagged = archive.select(
        "order_id",
        "product_id",
        F.year("order_date").alias("date_year"),
        (all_not_null("order_date") & ~period_matches).alias("misbooked"),
        amount_matches.alias("adds_up"),
    )
    for lookup, key, flag in (
        (products, "product_id", "listed"),
        (orders, "order_id", "live"),
    ):
        flagged = skew_join(
            flagged,
            lookup.select(key).distinct().withColumn(flag, F.lit(True)),
            key,
            "left",
        )
    return flagged.groupBy("date_year").agg(
        F.count("*").alias("line_count"),
        F.count_if("misbooked").alias("wrong_period"),
        F.count_if(F.isnull("adds_up")).alias("unusable_numbers"),
        F.count_if(~F.col("adds_up")).alias("wrong_amount"),
        F.count_if(F.isnull("listed")).alias("unknown_product"),
        F.count("live").alias("also_live"),
    )


def _check_parent_references(
    tables: Mapping[str, DataFrame], parent: str, key: str, children: Sequence[str]
) -> DataFrame:
    sources = [parent, *children]
    key_counts = (
        union_by_name(
            tables[name].select(key, F.lit(index).alias("source"))
            for index, name in enumerate(sources)
        )
        .groupBy(key)
        .agg(
            F.array(
                *(F.count_if(F.col("source") == index) for index in range(len(sources)))
            ).alias("counts")
        )
    )
    # A zero-count placeholder row keeps every foreign key in the report even if all the tables are empty.
    placeholder = single_row_frame(
        key_counts.sparkSession, F.lit([0] * len(sources)).alias("counts")
    )
    child_count = F.col("rows")
    parent_count = F.when(all_not_null(key), F.col("counts")[0])
    return (
        union_by_name([key_counts, placeholder])
        .select(
            "*",
            F.posexplode(F.slice("counts", 2, len(children))).alias("child", "rows"),
        )
        .groupBy("child")
        .agg(
            F.lit(list(children))[F.col("child")].alias("child_table"),
            F.lit(key).alias("key_column"),
            F.sum(child_count).alias("child_rows"),
            F.sum(F.when(F.isnull(key), child_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(parent_count == 0, child_count).otherwise(0)).alias(
                "orphan_rows"
            ),
            F.count_if((parent_count == 0) & (child_count > 0)).alias("orphan_keys"),
            F.sum(F.when(parent_count > 1, child_count).otherwise(0)).alias(
                "multiplied_rows"
            ),
            F.sum(child_count * F.zeroifnull(parent_count)).alias("joined_rows"),
        )
        .drop("child")
    )
