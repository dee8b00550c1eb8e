"""Price trends, category price indices and price elasticity, based on the prices customers actually paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import month_label, month_index, month_of
from tillworks.functions.money import line_amount
from tillworks.operators.sales import join_order_dates, get_product_categories

EPSILON = 1e-6


def product_price_trends(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly units and prices per product, with a month-over-month price ratio and 3-month rolling average."""
    rolling_avg_price = _sum_over_months("revenue", -2, 0).cast(
        "double"
    ) / _sum_over_months("units", -2, 0)
    return _aggregate_monthly_prices(orders, items).select(
        "product_id",
        month_label("month").alias("year_month"),
        "units",
        "min_price",
        "max_price",
        "avg_price",
        (F.col("avg_price") / _sum_over_months("avg_price", -1, -1)).alias(
            "price_ratio"
        ),
        rolling_avg_price.alias("avg_price_3m"),
    )


def category_price_index(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute a chained Laspeyres index per category, valuing the previous month's quantities at current prices."""
    prev_month_units = _sum_over_months("units", -1, -1)
    basket_costs = _aggregate_monthly_prices(orders, items).select(
        "product_id",
        "month",
        (F.col("avg_price") * prev_month_units).alias("cost_now"),
        (_sum_over_months("avg_price", -1, -1) * prev_month_units).alias("cost_then"),
    )
    price_links = (
        basket_costs.join(
            get_product_categories(products).where(all_not_null("category")),
            "product_id",
        )
        .groupBy("category", "month")
        .agg(
            F.count("cost_now").alias("matched_products"),
            F.coalesce(F.sum("cost_now") / F.sum("cost_then"), F.lit(1.0)).alias(
                "price_link"
            ),
        )
    )
    chained_index = 100 * F.product("price_link").over(
        Window.partitionBy("category").orderBy("month")
    )
    year_month = month_label("month").alias("year_month")
    return price_links.select(
        "category",
        year_month,
        "matched_products",
        "price_link",
        chained_index.alias("price_index"),
    )


def price_elasticity(
    items: DataFrame, *, min_lines: int = 30, min_prices: int = 3
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product with enough data and variation."""
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    regressions = (
        items.where(
            all_not_null("product_id")
            & (F.col("quantity") > 0)
            & (F.col("unit_price") > 0)
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("unit_price").alias("price_count"),
            (F.min("quantity") < F.max("quantity")).alias("quantity_varies"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
        )
    )
    has_enough_data = (
        (F.col("line_count") >= min_lines)
        & (F.col("price_count") >= min_prices)
        & F.col("quantity_varies")
    )
    coefficients = ("elasticity", "intercept")
    thresholded_coefficients = {
        name: F.when(F.abs(name) < EPSILON, 0.0).otherwise(F.col(name))
        for name in coefficients
    }
    return (
        regressions.where(has_enough_data)
        .withColumns(thresholded_coefficients)
        .drop("quantity_varies")
    )


def _aggregate_monthly_prices(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (
        join_order_dates(orders, items.where(F.col("unit_price") > 0))
        .groupBy("product_id", month_of("order_date").alias("month"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .withColumns(
            {
                "avg_price": F.col("revenue").cast("double") / F.col("units"),
                "month_no": month_index("month"),
            }
        )
    )


def _sum_over_months(col_name: str, start_offset: int, end_offset: int) -> Column:
    """Sum a column per product over a range of calendar months relative to the current row; null if none had sales."""
    return F.sum(col_name).over(
        Window.partitionBy("product_id")
        .orderBy("month_no")
        .rangeBetween(start_offset, end_offset)
    )
