"""Pricing and market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets, lookalikes, pricing
from tillworks.queries.shop import table, tables


def product_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices paid per product, with the month-over-month change and a three-month moving average."""
    return pricing.product_price_trends(
        *tables(spark, data_dir, "shop_orders", "order_items")
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category that is unaffected by changes in product mix."""
    return pricing.category_price_index(
        *tables(spark, data_dir, "shop_orders", "order_items", "products")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return pricing.price_elasticity(table(spark, data_dir, "order_items"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with confidence and lift."""
    return baskets.bought_together(table(spark, data_dir, "order_items"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products ordered together, as candidates for bundles."""
    return baskets.frequent_product_sets(table(spark, data_dir, "order_items"))


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs whose sets of purchased products have a Jaccard similarity of at least 0.5."""
    return lookalikes.lookalike_customers(
        *tables(spark, data_dir, "shop_orders", "order_items")
    )
