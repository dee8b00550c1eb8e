"""Analysis jobs. Each job returns the number of rows written per output table."""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.core.scratch import materialize
from tillworks.core.session import run_concurrently
from tillworks.operators import trends
from tillworks.operators.churn import churn_risk
from tillworks.operators.customers import get_top_customers_by_country
from tillworks.operators.engagement import (
    engagement_profile,
    engagement_profile_chained,
)
from tillworks.operators.fraud import find_high_risk_customers
from tillworks.operators.sales import (
    DERIVED_COLUMNS,
    union_sales,
    sales_lines,
    with_derived_columns,
)
from tillworks.operators.segments import customer_segments
from tillworks.plans.job import (
    JobConfig,
    RowCounts,
    audited,
    publish_parts,
    publish_result,
    read_inputs,
)
from tillworks.sources.legacy import LEGACY_REPORTS


@audited
def top_customers_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish each country's top customers (ten by default) by spend over the last 365 days."""
    inputs = read_inputs(spark, config, "shop_orders", "shop_customers")
    top_customers = get_top_customers_by_country(
        *inputs, as_of=config.run_date, places=config.places_per_country
    )
    return publish_result(spark, config, top_customers)


@audited
def churn_risk_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish customers inactive for more than ``config.gap_factor`` times their typical gap between orders."""
    inputs = read_inputs(spark, config, "shop_orders")
    at_risk_customers = churn_risk(
        *inputs, as_of=config.run_date, gap_factor=config.gap_factor, ordered=False
    )
    return publish_result(spark, config, at_risk_customers)


@audited
def fraud_screening_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish customers with both suspicious logins and suspicious orders in the last 30 days."""
    inputs = read_inputs(spark, config, "login_history", "shop_orders")
    return publish_result(
        spark,
        config,
        find_high_risk_customers(
            *inputs, as_of=config.run_date, rule=config.fraud_rule
        ),
    )


@audited
def engagement_profile_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish each customer's email, ad, purchase and support activity over the last 90 days."""
    inputs = read_inputs(
        spark, config, "campaign_responses", "shop_orders", "support_tickets"
    )
    return publish_result(
        spark, config, engagement_profile(*inputs, as_of=config.run_date, ordered=False)
    )


@audited
def chained_profile_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish the engagement profile in its legacy schema for consumers that still depend on it."""
    inputs = read_inputs(
        spark, config, "campaign_responses", "shop_orders", "support_tickets"
    )
    return publish_result(
        spark, config, engagement_profile_chained(*inputs, as_of=config.run_date)
    )


@audited
def sales_trends_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish seven reports on peak months, top spenders, growth, retention and segments.

    Each table is named ``<job name>_<report>``. Live sales lines are joined once, and materialized monthly totals per
    customer feed the peak month, retention and top spender reports. The archive only needs casts, so it is read
    directly without being materialized.
    """
    orders, items, products, archive = read_inputs(
        spark, config, "shop_orders", "order_items", "products", "sales_archive"
    )
    materialize_zstd = partial(materialize, compression="zstd")
    live_sales = with_derived_columns(
        materialize_zstd(sales_lines(orders, items, products).drop(*DERIVED_COLUMNS))
    )
    sales = union_sales(live_sales, archive)

    def publish_line_reports() -> RowCounts:
        return _publish_reports(
            spark,
            config,
            customer_monthly_trend=trends.customer_monthly_trend(sales, ordered=False),
            product_monthly_growth=trends.product_monthly_growth(
                sales, products, ordered=False
            ),
            customer_segments=customer_segments(live_sales),
        )

    def publish_aggregate_reports() -> RowCounts:
        monthly_totals = materialize_zstd(
            trends.aggregate_customer_monthly_sales(sales)
        )
        top_spender_sales = materialize_zstd(
            trends.aggregate_top_spender_monthly_sales(
                sales, products, totals=monthly_totals
            )
        )
        return _publish_reports(
            spark,
            config,
            peak_sales_months=trends.peak_sales_months(monthly_totals),
            yearly_retention=trends.yearly_retention(monthly_totals),
            top_spender_purchases=trends.top_spender_purchases(
                top_spender_sales, ordered=False
            ),
            top_spender_yoy=trends.top_spender_yoy(top_spender_sales, ordered=False),
        )

    counts = run_concurrently(
        spark, operator.call, [publish_aggregate_reports, publish_line_reports]
    )
    return counts[publish_aggregate_reports] | counts[publish_line_reports]


def _publish_reports(
    spark: SparkSession, config: JobConfig, **reports: DataFrame
) -> RowCounts:
    name_mapping = LEGACY_REPORTS if config.legacy_names else {}
    return publish_parts(
        spark,
        config,
        {name_mapping.get(name, name): df for name, df in reports.items()},
    )
