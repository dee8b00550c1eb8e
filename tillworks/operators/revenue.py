"""Revenue breakdowns by year, country and category, and by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.core.ordered import with_running_aggregates
from tillworks.core.scratch import materialize, materialize_observed
from tillworks.core.session import SMALL_TASK_BYTES, small_tasks
from tillworks.functions.conditions import first_matching_label, all_not_null
from tillworks.functions.money import SALES_TOTAL_TYPE
from tillworks.operators.sales import get_product_categories

ROLLUP_LEVELS = ("sales_year", "country", "category")

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
REVENUE_CLASSES = {"A": 80, "B": 95}
LONG_TAIL_CLASS = "C"


def sales_rollup(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    task_bytes: int = SMALL_TASK_BYTES,
) -> DataFrame:
    """Aggregate lines, orders, customers and sales by year, country and category, with subtotals and a grand total.

    A rollup with two distinct counts would shuffle twelve copies of every line. Instead, orders and customers are
    deduplicated at the finest grain, and each is flagged in only one row per group at every coarser level. This makes
    the distinct counts additive, so only the group totals need to be rolled up.

    The pre-aggregation holds nearly one entry per line in memory, so it runs in tasks of about ``task_bytes`` of input
    and its totals are materialized. The task size does not affect the result.
    """
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    enriched = skew_join(sales, get_product_categories(products), "product_id", "left")
    enriched = skew_join(enriched, countries, "customer_id", "left").withColumn(
        "sales_year", F.year("order_date")
    )

    is_order = F.col("is_order")
    ids = (
        F.when(is_order, F.col("order_id")).alias("order"),
        F.when(~is_order, F.col("customer_id")).alias("buyer"),
    )
    base_totals = (
        enriched.withColumn("is_order", F.explode(F.lit([True, False])))
        .groupBy(*ids, *ROLLUP_LEVELS)
        .agg(
            F.count_if(is_order).alias("lines"),
            F.sum(F.when(is_order, F.col("sales_amount"))).alias("amount"),
        )
        .withColumn(
            "counts_from",
            _get_first_changed_level(
                Window.partitionBy("order", "buyer").orderBy(*ROLLUP_LEVELS)
            ),
        )
        .groupBy(*ROLLUP_LEVELS, "counts_from")
        .agg(F.count("order"), F.count("buyer"), F.sum("lines"), F.sum("amount"))
        .toDF(*ROLLUP_LEVELS, "counts_from", "orders", "buyers", "lines", "amount")
    )
    with small_tasks(sales.sparkSession, task_bytes):
        base_totals = materialize(base_totals)
    level = F.col("detail_level")
    count_flag = (level >= F.col("counts_from")).cast("int")
    return (
        base_totals.withColumn(
            "detail_level", F.explode(F.sequence(F.lit(0), F.lit(len(ROLLUP_LEVELS))))
        )
        .groupBy(
            level,
            *(
                F.when(level > depth, F.col(name)).alias(name)
                for depth, name in enumerate(ROLLUP_LEVELS)
            ),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.col("orders") * count_flag).alias("order_count"),
            F.sum(F.col("buyers") * count_flag).alias("customer_count"),
            F.sum("amount").cast(SALES_TOTAL_TYPE).alias("total_sales"),
        )
    )


def product_revenue_classes(sales: DataFrame) -> DataFrame:
    """Rank all products with positive lifetime sales and add their cumulative share and ABC class."""
    totals, observed = materialize_observed(
        sales.where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .where(F.col("total_sales") > 0),
        sales=F.sum("total_sales"),
    )
    ranked = with_running_aggregates(
        totals.withColumns(
            {"sales_rank": F.lit(1), "cumulative": F.col("total_sales")}
        ),
        {"sales_rank": F.sum, "cumulative": F.sum},
        order=[F.desc("total_sales"), "product_id"],
    )
    grand_total = F.lit(observed["sales"] or 0)
    preceding_sales = F.col("cumulative") - F.col("total_sales")
    class_conditions = {
        label: preceding_sales * 100 < grand_total * percent
        for label, percent in REVENUE_CLASSES.items()
    }
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        (F.col("cumulative").cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        first_matching_label(class_conditions, otherwise=LONG_TAIL_CLASS).alias(
            "revenue_class"
        ),
    )


def _get_first_changed_level(window: WindowSpec) -> Column:
    """Return the coarsest rollup level at which a row's group differs from the previous row's (0 for the first row)."""
    level = F.when(F.row_number().over(window) == 1, 0)
    for depth, name in enumerate(ROLLUP_LEVELS[:-1], start=1):
        level = level.when(~F.lag(name).over(window).eqNullSafe(F.col(name)), depth)
    return level.otherwise(len(ROLLUP_LEVELS))
