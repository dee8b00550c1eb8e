"""Prepare raw tables and publish them to the clean database."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.core.paths import join_path
from tillworks.operators.cleaning import (
    filter_valid_customers,
    clean_customers,
    clean_orders,
)
from tillworks.plans.job import (
    JobConfig,
    Output,
    RowCounts,
    audited,
    publish,
    read_inputs,
)
from tillworks.sources.catalog import read_table
from tillworks.sources.legacy import LEGACY_TABLES, resolve_table_name
from tillworks.sources.schemas import INPUT_TABLES

CLEANED_TABLES = ("shop_customers", "shop_orders")
COPIED_TABLES = tuple(table for table in INPUT_TABLES if table not in CLEANED_TABLES)


@audited
def prepare_tables_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish cleaned customers and orders, and the seven other tables unchanged, all under their input names."""
    return prepare_tables(spark, config)


def prepare_tables(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Run the ``prepare_tables_job`` logic without writing an audit record, for reuse in other jobs."""
    customers, orders = read_inputs(spark, config, *CLEANED_TABLES)
    valid_customers = filter_valid_customers(
        customers, email_pattern=config.email_pattern
    )
    # Sort each file by order date to enable data skipping for jobs that read only recent days.
    cleaned_orders = clean_orders(
        orders, valid_customers, as_of=config.run_date
    ).sortWithinPartitions("order_date")
    cleaned_dfs = (
        clean_customers(customers, email_pattern=config.email_pattern),
        cleaned_orders,
    )
    tables = {
        resolve_table_name(spark, config.input_db, table): df
        for table, df in zip(CLEANED_TABLES, cleaned_dfs)
    }
    return _publish_clean(
        spark, config, tables | _read_raw_tables(spark, config, COPIED_TABLES)
    )


def promote_tables(
    spark: SparkSession, config: JobConfig, tables: Iterable[str] = COPIED_TABLES
) -> RowCounts:
    """Copy tables to the output database without changing their data or schema."""
    return _publish_clean(spark, config, _read_raw_tables(spark, config, tables))


def _read_raw_tables(
    spark: SparkSession, config: JobConfig, tables: Iterable[str]
) -> dict[str, DataFrame]:
    names = (resolve_table_name(spark, config.input_db, table) for table in tables)
    return {name: read_table(spark, config.input_db, name) for name in names}


def _publish_clean(
    spark: SparkSession, config: JobConfig, tables: dict[str, DataFrame]
) -> RowCounts:
    if config.legacy_names:
        tables = {LEGACY_TABLES.get(name, name): df for name, df in tables.items()}
    outputs = {
        name: Output(df, join_path(config.folder, f"{name}_clean"))
        for name, df in tables.items()
    }
    return publish(spark, config, outputs)
