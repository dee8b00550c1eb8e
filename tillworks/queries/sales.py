"""Sales reports over live and archived order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.core.scratch import materialize
from tillworks.operators import revenue, sales, trends
from tillworks.queries.shop import (
    load_all_sales_lines,
    load_live_sales_lines,
    table,
    tables,
)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live order lines with their sales amount, year and month."""
    return load_live_sales_lines(spark, data_dir)


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sales archive to the schema of live sales lines."""
    return sales.conform_history(table(spark, data_dir, "sales_archive"))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live and archived sales lines into the fact table underlying all sales reports."""
    return load_all_sales_lines(spark, data_dir)


def peak_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month, highest first."""
    return trends.peak_sales_months(_load_sales_by_order(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by lifetime sales."""
    return trends.get_top_spenders(_load_sales_by_order(spark, data_dir))


def top_spender_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five spenders' purchases by month and product."""
    return trends.top_spender_purchases(
        _load_top_spender_monthly_sales(spark, data_dir)
    )


def top_spender_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top five spenders' monthly purchases of each product with the same month of an earlier year."""
    return trends.top_spender_yoy(_load_top_spender_monthly_sales(spark, data_dir))


def customer_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly order count and spend, with growth over their previous active month."""
    return trends.customer_monthly_trend(load_all_sales_lines(spark, data_dir))


def yearly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each year's customers who also purchased in the previous year."""
    return trends.yearly_retention(_load_sales_by_order(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly quantity and sales, with growth over its previous month with sales."""
    return trends.product_monthly_growth(
        load_all_sales_lines(spark, data_dir), table(spark, data_dir, "products")
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, order counts and customer counts by year, country and category, with subtotals."""
    return revenue.sales_rollup(
        load_all_sales_lines(spark, data_dir),
        *tables(spark, data_dir, "shop_customers", "products"),
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by lifetime sales and assign ABC revenue classes."""
    return revenue.product_revenue_classes(load_all_sales_lines(spark, data_dir))


def _load_sales_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.aggregate_sales_by_order(
        *tables(
            spark, data_dir, "shop_orders", "order_items", "products", "sales_archive"
        )
    )


def _load_top_spender_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    required_columns = ("customer_id", "product_id", "order_date", "sales_amount")
    live_lines = materialize(
        load_live_sales_lines(spark, data_dir).select(*required_columns)
    )
    all_lines = live_lines.unionByName(
        conform_history(spark, data_dir).select(*required_columns)
    )
    return trends.aggregate_top_spender_monthly_sales(
        all_lines, table(spark, data_dir, "products")
    )
