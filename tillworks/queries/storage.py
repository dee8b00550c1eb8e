"""Ingestion, export and incremental update queries. Those that write output return the data read back from storage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.functions.dates import day_of
from tillworks.operators.changes import build_status_history
from tillworks.plans import exchange, maintenance
from tillworks.queries.shop import RUN_DATE, Workspace, table, tables
from tillworks.sources.catalog import publish_table, read_table
from tillworks.sources.order_files import write_landing_files


def order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the outlets' order CSV files, returning each data line as typed values or as raw text in ``bad_line``."""
    landing_path, orders_path, quarantine_path = map(
        Workspace(spark).path, ("landing", "orders", "quarantine")
    )
    write_landing_files(table(spark, data_dir, "order_csv_lines"), landing_path)
    exchange.ingest_order_files(
        spark, landing_path, orders_path, quarantine_path, options={"sep": ","}
    )
    return union_by_name(
        [spark.read.parquet(orders_path), spark.read.parquet(quarantine_path)]
    )


def ticket_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the support tickets as JSON Lines and read them back, flattened."""
    export_path = Workspace(spark).path("tickets")
    exchange.export_tickets(table(spark, data_dir, "support_tickets"), export_path)
    issue_fields = ("issue.category", "issue.priority", "issue.description")
    return exchange.read_ticket_export(spark, export_path).select(
        "ticket_id", "customer_id", "opened_at", "resolved_at", "status", *issue_fields
    )


def customer_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned customers as CSV files with a header, and read them back."""
    export_path = Workspace(spark).path("customers")
    exchange.export_customers(table(spark, data_dir, "shop_customers"), export_path)
    return exchange.read_customer_export(spark, export_path)


def login_table_append(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish historical logins as a table, append those from the run date's month onward, and return daily counts."""
    logins = table(spark, data_dir, "login_history")
    is_new = F.col("login_date") >= run_date.replace(day=1)
    with Workspace(spark) as workspace:
        database = workspace.database("published")
        destination = (workspace.path("login_history"), database, "login_history")
        publish_table(logins.where(F.isnull("login_date") | ~is_new), *destination)
        publish_table(logins.where(is_new), *destination, mode="append")
        published_logins = read_table(spark, database, "login_history")
    return published_logins.groupBy(day_of("login_date").alias("login_day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("login_id").alias("login_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def order_upsert(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the orders, then merge the change feed into them in three batches of about five days each."""
    orders, changes = tables(spark, data_dir, "shop_orders", "order_changes")
    orders_table = maintenance.OrdersTable(spark, Workspace(spark).path("orders"))
    orders_table.publish(orders)
    after_first_batch, after_second_batch = (
        F.col("changed_at") >= run_date + timedelta(days) for days in (5, 10)
    )
    for batch_filter in (
        ~after_first_batch,
        after_first_batch & ~after_second_batch,
        after_second_batch,
    ):
        orders_table.merge(changes.where(batch_filter))
    return orders_table.read()


def monthly_spend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly spend per customer, then incrementally refresh the months affected by the change feed."""
    orders, changes = tables(spark, data_dir, "shop_orders", "order_changes")
    output_path = Workspace(spark).path("monthly_spend")
    maintenance.store_monthly_spend(orders, output_path)
    maintenance.refresh_monthly_spend(orders, changes, output_path)
    return maintenance.read_monthly_spend(spark, output_path)


def archive_rollover(
    spark: SparkSession, data_dir: str, *, closed_year: int = 2023
) -> DataFrame:
    """Move a closed year's live sales into a new archive and return the archive's totals by order year and month."""
    archive_path, orders_path = map(
        Workspace(spark).path, ("sales_archive", "shop_orders")
    )
    input_dfs = tables(
        spark, data_dir, "shop_orders", "order_items", "products", "sales_archive"
    )
    maintenance.roll_over_archive(
        *input_dfs,
        closed_year=closed_year,
        archive_path=archive_path,
        orders_path=orders_path,
    )
    return (
        maintenance.read_archive(spark, archive_path)
        .groupBy("order_year", "order_month")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each status for every order in the change feed."""
    return build_status_history(table(spark, data_dir, "order_changes"))
