"""Approximate aggregations using data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import sketches
from tillworks.queries.shop import Workspace, table, tables
from tillworks.sources.files import read_files, write_files


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, sketch_path: str | None = None
) -> DataFrame:
    """Write one sketch per day and use the sketches to estimate daily, weekly and monthly active customers."""
    sketches_df = sketches.build_daily_activity_sketches(
        *tables(spark, data_dir, "login_history", "usage_history", "shop_orders")
    )
    output_path = sketch_path or Workspace(spark).path("daily_activity")
    write_files(sketches_df, output_path)
    return sketches.estimate_rolling_active_customers(
        read_files(spark, output_path, file_format="parquet", schema=sketches_df.schema)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per month and overall."""
    return sketches.estimate_order_value_quantiles(
        table(spark, data_dir, "shop_orders")
    )


def heavy_login_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses with at least 0.1% of failed logins and the approximate number of accounts each tried."""
    return sketches.heavy_login_addresses(table(spark, data_dir, "login_history"))


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns."""
    return sketches.estimate_campaign_overlap(
        table(spark, data_dir, "campaign_responses")
    )
