"""Runners for the publishing jobs. Each returns results read back from the published tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.joins import single_row_frame, union_by_name
from tillworks.core.session import run_concurrently
from tillworks.operators.engagement import UNSUBSCRIBED, flatten_interactions
from tillworks.plans import analyses, people, prepare
from tillworks.plans.migration import Databases, compare_migration
from tillworks.plans.nightly import PREPARATION_JOB, run_nightly_refresh
from tillworks.queries.shop import (
    RUN_DATE,
    Workspace,
    run_and_read,
    table,
    summarize_tables,
)
from tillworks.sources.audit import read_audit_log
from tillworks.sources.catalog import publish_table, read_table
from tillworks.sources.schemas import INPUT_TABLES, PERSONAL_TABLES

# Column to sum as the control total for each sales report.
CONTROL_COLUMNS = {
    "peak_sales_months": "monthly_product_sales",
    "top_spender_purchases": "monthly_sales",
    "customer_monthly_trend": "monthly_spent",
    "yearly_retention": "retained_customers",
    "product_monthly_growth": "total_sales_amount",
    "top_spender_yoy": "monthly_sales",
    "customer_segments": "total_spent",
}


def prepare_tables_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean and publish the nine shop tables, and return row and customer counts per table."""
    with Workspace(spark) as workspace:
        config = workspace.job_config(
            "prepare_tables_job", data_dir, *INPUT_TABLES, run_date=run_date
        )
        return _count_rows_and_customers(
            spark, config.output_db, prepare.prepare_tables_job(spark, config)
        )


def promote_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the seven tables that need no cleaning to another database, and return their row and customer counts."""
    with Workspace(spark) as workspace:
        config = workspace.job_config(
            "promote_tables", data_dir, *prepare.COPIED_TABLES
        )
        return _count_rows_and_customers(
            spark, config.output_db, prepare.promote_tables(spark, config)
        )


def top_customers_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the top 10 customers per country by spend over the last 365 days."""
    return run_and_read(
        spark,
        data_dir,
        analyses.top_customers_job,
        "shop_orders",
        "shop_customers",
        run_date=run_date,
    )


def churn_risk_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish customers at risk of churn and return them sorted by days since last purchase, descending."""
    published_df = run_and_read(
        spark, data_dir, analyses.churn_risk_job, "shop_orders", run_date=run_date
    )
    return published_df.orderBy(F.desc("days_since_last_purchase"), "customer_id")


def fraud_screening_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish customers with both suspicious logins and high-risk orders."""
    input_tables = ("login_history", "shop_orders")
    return run_and_read(
        spark, data_dir, analyses.fraud_screening_job, *input_tables, run_date=run_date
    )


def engagement_profile_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish a 90-day engagement profile per active customer and return the profiles sorted by spend, descending."""
    input_tables = ("campaign_responses", "shop_orders", "support_tickets")
    published_df = run_and_read(
        spark,
        data_dir,
        analyses.engagement_profile_job,
        *input_tables,
        run_date=run_date,
    )
    return published_df.orderBy(F.desc("total_spent"), "customer_id")


def sales_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven sales reports and return a row count and control total for each."""
    with Workspace(spark) as workspace:
        input_tables = ("shop_orders", "order_items", "products", "sales_archive")
        config = workspace.job_config("sales_trends_job", data_dir, *input_tables)
        analyses.sales_trends_job(spark, config)
        report_dfs = {
            name: read_table(spark, config.output_db, f"{config.job_name}_{name}")
            for name in CONTROL_COLUMNS
        }
        control_total_exprs = {
            name: F.zeroifnull(F.sum(column))
            .cast("decimal(38,2)")
            .alias("control_total")
            for name, column in CONTROL_COLUMNS.items()
        }
        return summarize_tables(report_dfs, control_total_exprs)


def nightly_refresh_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Prepare the tables, run all five analysis jobs and return row counts for the twenty published tables."""
    with Workspace(spark) as workspace:
        raw_db = workspace.raw_database(data_dir, *INPUT_TABLES)
        clean_db = workspace.database("clean")
        results_db = workspace.database("results")
        summary_dfs = []
        for job_name, table_names in run_nightly_refresh(
            spark, workspace.path("published"), raw_db, clean_db, results_db, run_date
        ).items():
            database = clean_db if job_name == PREPARATION_JOB else results_db
            published_dfs = {
                name.removeprefix(f"{job_name}_"): read_table(spark, database, name)
                for name in table_names
            }
            summary_dfs.append(
                summarize_tables(published_dfs).select(
                    F.lit(job_name).alias("job_name"), "*"
                )
            )
        return union_by_name(summary_dfs)


def job_audit_log(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the audit log after three churn job runs: a success, a deliberate missing-input failure and a rerun."""
    with Workspace(spark) as workspace:
        config = workspace.job_config(
            "churn_risk_job", data_dir, "shop_orders", run_date=run_date
        )
        analyses.churn_risk_job(spark, config)
        with suppress(AnalysisException):
            analyses.churn_risk_job(
                spark, replace(config, input_db=workspace.database("empty"))
            )
        analyses.churn_risk_job(spark, config)
        return read_audit_log(spark, config.target_path)


def migration_comparison_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the tables and sales reports under both legacy and default rules, and count the rows that differ."""
    with Workspace(spark) as workspace:
        raw_db = workspace.raw_database(data_dir, *INPUT_TABLES)
        legacy_dbs, default_dbs = (
            Databases(*map(workspace.database, Databases._fields)) for _ in range(2)
        )
        diff_counts = compare_migration(
            spark,
            workspace.path("published"),
            raw_db,
            legacy_dbs,
            default_dbs,
            run_date,
        )
        return _build_row_counts_df(spark, diff_counts)


def customer_master_job(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish one master record per person, merged from all their accounts, with their combined orders."""
    with Workspace(spark) as workspace:
        config = workspace.job_config(
            "customer_master_job", data_dir, *prepare.CLEANED_TABLES, run_date=run_date
        )
        people.customer_master_job(spark, config)
        return read_table(spark, config.output_db, f"{config.job_name}_records")


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unsubscribed customers from published copies of the tables and return erasure counts per table."""
    interactions_df = flatten_interactions(table(spark, data_dir, "campaign_responses"))
    with Workspace(spark) as workspace:
        database = workspace.database("published")

        def copy_table(name: str) -> int:
            return publish_table(
                table(spark, data_dir, name), workspace.path(name), database, name
            )

        run_concurrently(spark, copy_table, PERSONAL_TABLES)
        unsubscribed_df = interactions_df.where(F.col("action") == UNSUBSCRIBED)
        erasure_counts = people.erase_customers(
            spark, database, unsubscribed_df, workspace.path("journal")
        )
        return _build_row_counts_df(spark, erasure_counts).join(
            _count_rows_and_customers(spark, database, erasure_counts), "table_name"
        )


def _build_row_counts_df(
    spark: SparkSession, counts: Mapping[str, NamedTuple]
) -> DataFrame:
    def build_row_struct(name: str) -> Column:
        count_cols = (
            F.lit(value).cast("bigint").alias(field)
            for field, value in counts[name]._asdict().items()
        )
        return F.struct(F.lit(name).alias("table_name"), *count_cols)

    return single_row_frame(spark, F.inline(F.array(*map(build_row_struct, counts))))


def _count_rows_and_customers(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    published_dfs = {name: read_table(spark, database, name) for name in table_names}
    tables_with_customer_id = [
        name for name, df in published_dfs.items() if "customer_id" in df.columns
    ]
    customer_count = F.count_distinct("customer_id").alias("customer_count")
    return summarize_tables(
        published_dfs, dict.fromkeys(tables_with_customer_id, customer_count)
    )
