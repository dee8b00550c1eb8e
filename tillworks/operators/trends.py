"""Sales trends computed from the sales fact table.

All windows run over monthly or yearly totals, so their size scales with the number of periods rather than lines.
"Previous" always means the last period with sales, however long ago that was. The large reports accept
``ordered=False`` to skip the final sort, which is unnecessary when writing to a table. Sorts use an id as a
tie-breaker where many equal values could otherwise cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import month_label, month_of
from tillworks.functions.money import (
    SALES_TOTAL_TYPE,
    growth_pct,
    growth_pct_from_ratio,
)

BOOKED_PERIOD_COLUMNS = ("order_year", "order_month")


def aggregate_customer_monthly_sales(sales: DataFrame) -> DataFrame:
    """Sum sales per customer, month and booked year, as input to the peak month, top spender and retention reports."""
    month = month_of("order_date").alias("order_date")
    return sales.groupBy("customer_id", month, "order_year").agg(
        F.sum("sales_amount").alias("sales_amount")
    )


def peak_sales_months(sales: DataFrame) -> DataFrame:
    """Return total sales per calendar month, highest first."""
    monthly = sales.groupBy(month_of("order_date").alias("month")).agg(
        _sum_sales().alias("total")
    )
    labelled = monthly.select(
        month_label("month").alias("year_month"),
        F.col("total").alias("monthly_product_sales"),
    )
    return labelled.orderBy(F.desc("monthly_product_sales"))


def get_top_spenders(sales: DataFrame, *, places: int = 5) -> DataFrame:
    """Return the top ``places`` customers by lifetime sales. Ties go to the lower id; the null id is also ranked."""
    totals = sales.groupBy("customer_id").agg(_sum_sales().alias("total_sales"))
    return totals.orderBy(
        F.desc_nulls_last("total_sales"), F.asc_nulls_first("customer_id")
    ).limit(places)


def aggregate_top_spender_monthly_sales(
    sales: DataFrame,
    products: DataFrame,
    *,
    places: int = 5,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each top spender's line count and sales per month and catalogue entry, for both top-spender reports.

    Duplicate catalogue entries multiply the totals, and products missing from the catalogue are dropped.
    Spenders are ranked from ``totals`` (the output of ``aggregate_customer_monthly_sales``) if provided.
    Otherwise ``sales`` is read twice and should be materialized.
    """
    # The broadcast side has at most ``places`` rows.
    top_spenders = F.broadcast(
        get_top_spenders(sales if totals is None else totals, places=places)
    )
    top_spender_sales = sales.join(top_spenders, "customer_id", "left_semi")
    monthly = top_spender_sales.groupBy(
        "customer_id", "product_id", month_of("order_date").alias("month")
    ).agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("amount"))
    listing_counts = (
        _select_catalogue(products)
        .groupBy("product_id", "product_name", "category")
        .agg(F.count("*").alias("copies"))
    )
    return skew_join(monthly, listing_counts, "product_id").select(
        "customer_id",
        "product_id",
        "product_name",
        "category",
        "month",
        (F.col("lines") * F.col("copies")).alias("line_count"),
        (F.col("amount") * F.col("copies"))
        .cast(monthly.schema["amount"].dataType)
        .alias("monthly_sales"),
    )


def top_spender_purchases(
    monthly_sales: DataFrame, *, ordered: bool = True
) -> DataFrame:
    """Return each top spender's monthly purchases by product, largest first.

    ``monthly_sales`` is the output of ``aggregate_top_spender_monthly_sales``.
    """
    year_month = month_label("month").alias("year_month")
    purchases = (
        monthly_sales.orderBy("customer_id", F.desc("monthly_sales"), "product_id")
        if ordered
        else monthly_sales
    )
    return purchases.select(
        "customer_id",
        year_month,
        "line_count",
        "product_name",
        "category",
        "monthly_sales",
    )


def top_spender_yoy(monthly_sales: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Compute year-over-year growth against the same calendar month of the latest earlier year with sales.

    ``monthly_sales`` is the output of ``aggregate_top_spender_monthly_sales``.
    """
    keys = ("customer_id", "product_id", "product_name", "category")
    period_sales = monthly_sales.select(
        *keys,
        F.year("month").alias("sales_year"),
        F.month("month").alias("sales_month"),
        "monthly_sales",
    )
    yoy_window = Window.partitionBy(*keys, "sales_month").orderBy("sales_year")
    yoy = period_sales.withColumn(
        "prev_year_sales", F.lag("monthly_sales").over(yoy_window)
    )
    yoy = yoy.withColumn(
        "yoy_growth_percent", growth_pct_from_ratio("monthly_sales", "prev_year_sales")
    )
    return (
        yoy.orderBy("customer_id", F.desc("yoy_growth_percent"), "product_id")
        if ordered
        else yoy
    )


def customer_monthly_trend(sales: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Compute order count, spend and growth per customer and booked month. ``avg_order_value`` is a mean over lines."""
    monthly = sales.groupBy("customer_id", *BOOKED_PERIOD_COLUMNS).agg(
        F.count_distinct("order_id").alias("orders_per_month"),
        F.sum("sales_amount").alias("monthly_spent"),
        F.avg("sales_amount").alias("avg_order_value"),
    )
    lagged = monthly.withColumn(
        "previous_month_spent",
        _get_previous_month_value("monthly_spent", "customer_id"),
    )
    growth = growth_pct("monthly_spent", "previous_month_spent").alias(
        "spending_growth_pct"
    )
    trend = lagged.select(
        *lagged.drop("avg_order_value").columns, growth, "avg_order_value"
    )
    return trend.orderBy("customer_id", "spending_growth_pct") if ordered else trend


def product_monthly_growth(
    sales: DataFrame, products: DataFrame, *, ordered: bool = True
) -> DataFrame:
    """Compute quantity, sales and growth per product and booked month, repeated for each matching catalogue entry."""
    monthly = (
        sales.groupBy("product_id", *BOOKED_PERIOD_COLUMNS)
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("sales_amount").alias("total_sales_amount"),
        )
        .withColumn(
            "previous_month_sales",
            _get_previous_month_value("total_sales_amount", "product_id"),
        )
        .withColumn(
            "month_over_month_growth_pct",
            growth_pct("total_sales_amount", "previous_month_sales"),
        )
    )
    metric_columns = monthly.drop("product_id", *BOOKED_PERIOD_COLUMNS).columns
    # Each product has at most one row per month, so the join can reuse the window's partitioning.
    enriched = monthly.join(_select_catalogue(products), "product_id")
    enriched = enriched.select(
        *BOOKED_PERIOD_COLUMNS,
        "product_id",
        "product_name",
        "category",
        *metric_columns,
    )
    return (
        enriched.orderBy("product_id", *BOOKED_PERIOD_COLUMNS) if ordered else enriched
    )


def yearly_retention(sales: DataFrame) -> DataFrame:
    """Compute the percentage of each booked year's customers who also purchased in the year before.

    The denominator is the current year's customers, so this measures the share who are returning rather than the
    share of last year's customers who were retained.
    """
    previous_year = F.lag("current_year").over(
        Window.partitionBy("customer_id").orderBy("current_year")
    )
    active_years = (
        sales.select("customer_id", F.col("order_year").alias("current_year"))
        .distinct()
        .withColumn(
            "returning",
            all_not_null("customer_id") & (previous_year + 1 == F.col("current_year")),
        )
    )
    yearly = active_years.groupBy("current_year").agg(
        F.count("customer_id").alias("total_customers_current_year"),
        F.count_if("returning").alias("retained_customers"),
    )
    retention_pct = F.try_divide(
        (F.col("retained_customers") * 100).cast("decimal(17,0)"),
        "total_customers_current_year",
    )
    return yearly.withColumn(
        "retention_rate_pct", retention_pct.cast("decimal(5,2)")
    ).orderBy("current_year")


def _sum_sales() -> Column:
    """Sum ``sales_amount``, casting to the same type for both line-level and pre-aggregated input."""
    return F.sum("sales_amount").cast(SALES_TOTAL_TYPE)


def _select_catalogue(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", F.col("name").alias("product_name"), "category"
    )


def _get_previous_month_value(metric_column: str, partition_key: str) -> Column:
    return F.lag(metric_column).over(
        Window.partitionBy(partition_key).orderBy(*BOOKED_PERIOD_COLUMNS)
    )
