"""The sales fact table: one row per order line, live or archived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from tillworks.core.joins import skew_join
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import with_parsed_time
from tillworks.functions.money import LINE_AMOUNT_TYPE, PRICE_TYPE, line_amount

# Sales line schema, mapping column names to data types.
LINE_TYPES: dict[str, str | DataType] = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "timestamp_ntz",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "sales_amount": LINE_AMOUNT_TYPE,
    "order_year": "int",
    "order_month": "int",
}
DERIVED_COLUMNS = ("sales_amount", "order_year", "order_month")


def sales_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Build sales lines by inner joining orders, order items and the product catalogue.

    Items with no matching order or product are dropped. Duplicate rows in any input produce duplicate lines.
    """
    headers = with_parsed_time(orders, "order_date").select(
        "order_id", "customer_id", "order_date"
    )
    line_items = items.select("order_id", "product_id", "quantity", "unit_price")
    matched_items = skew_join(line_items, products.select("product_id"), "product_id")
    return with_derived_columns(skew_join(matched_items, headers, "order_id"))


def with_derived_columns(live_lines: DataFrame) -> DataFrame:
    """Add ``DERIVED_COLUMNS`` to live lines. These are cheaper to recompute than to shuffle or store."""
    expressions = (line_amount(), F.year("order_date"), F.month("order_date"))
    return live_lines.withColumns(dict(zip(DERIVED_COLUMNS, expressions))).select(
        *LINE_TYPES
    )


def aggregate_sales_by_order(
    orders: DataFrame, items: DataFrame, products: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the customer, date and amount columns of ``union_sales``, with live lines summed per order row.

    Duplicate catalogue entries become a weight, and items are aggregated before the join to orders, so many-to-many
    keys scale the amounts without row fan-out. Used by reports that do not need product-level detail.
    """
    listing_counts = products.groupBy("product_id").agg(
        F.count("*").cast("int").alias("listings")
    )
    order_totals = (
        skew_join(items, listing_counts, "product_id")
        .groupBy("order_id")
        .agg(F.sum(line_amount() * F.col("listings")).alias("sales_amount"))
    )
    live_sales = skew_join(
        with_parsed_time(orders, "order_date"), order_totals, "order_id"
    )
    live_sales = live_sales.select(
        "customer_id",
        "order_date",
        F.year("order_date").alias("order_year"),
        "sales_amount",
    )
    return live_sales.unionByName(conform_history(archive).select(*live_sales.columns))


def conform_history(archive: DataFrame, *, like: DataFrame | None = None) -> DataFrame:
    """Cast the archive to the sales line schema. Values that fail the cast become null; nothing is recomputed.

    If live lines are passed as ``like``, their id and timestamp types are used, so that string ids and
    timezone-aware timestamps also match.
    """
    types = dict(LINE_TYPES)
    if like is not None:
        reference_schema = like.select(
            "order_id", "customer_id", "product_id", "order_date"
        ).schema
        types.update(
            {
                field.name: field.dataType
                for field in reference_schema
                if field.dataType != DateType()
            }
        )
    return archive.select(
        *(
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def union_sales(live_lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Union live lines with the raw archive. Orders present in both are not deduplicated."""
    return live_lines.unionByName(conform_history(archive, like=live_lines))


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one row per product, taking the minimum category if it has several."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def join_order_dates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join items that have a product id and a positive quantity to their order's earliest ``order_date``."""
    order_dates = (
        orders.where(all_not_null("order_date"))
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    return skew_join(
        items.where(all_not_null("product_id") & (F.col("quantity") > 0)),
        order_dates,
        "order_id",
    )
