"""Readers for the shop's input tables and an isolated workspace for query output."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.core.paths import join_path
from tillworks.core.scratch import new_scratch_path
from tillworks.operators.sales import union_sales, sales_lines
from tillworks.plans.job import Job, JobConfig
from tillworks.sources.catalog import create_database, read_table, register_raw_tables
from tillworks.sources.schemas import SCHEMAS
from tillworks.streaming.runtime import replay

# Snapshot date of the shop's tables. Date-dependent queries accept a ``run_date`` override.
RUN_DATE = date(2025, 6, 30)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [table(spark, data_dir, name) for name in names]


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a table as a stream of micro-batches."""
    return replay(spark, join_path(data_dir, f"{name}.parquet"), SCHEMAS[name])


def load_live_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales lines of live orders."""
    return sales_lines(
        *tables(spark, data_dir, "shop_orders", "order_items", "products")
    )


def load_all_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of live and archived sales lines."""
    return union_sales(
        load_live_sales_lines(spark, data_dir), table(spark, data_dir, "sales_archive")
    )


class Workspace:
    """A dedicated directory and databases under the shared scratch directory that isolate a run from other runs.

    When used as a context manager, it drops its databases from the catalog on exit. The tables are external, so
    their files remain and any DataFrame already read from them stays valid.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark, "workspace")
        self._databases: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for name in self._databases:
            self.spark.sql(f"DROP DATABASE {name} CASCADE")

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return join_path(self.folder, name)

    def database(self, prefix: str) -> str:
        """Create an empty database and return its name."""
        name = f"{prefix}_{uuid.uuid4().hex}"
        create_database(self.spark, name, self.path(f"{name}.db"))
        self._databases.append(name)
        return name

    def raw_database(self, data_dir: str, *table_names: str) -> str:
        """Create a database and register the named files in ``data_dir`` as its tables."""
        database = self.database("raw")
        register_raw_tables(self.spark, data_dir, database, table_names)
        return database

    def job_config(
        self,
        job_name: str,
        data_dir: str,
        *input_tables: str,
        run_date: date = RUN_DATE,
    ) -> JobConfig:
        """Build the config for a job that reads ``input_tables`` from ``data_dir`` and publishes to the workspace."""
        raw_db = self.raw_database(data_dir, *input_tables)
        return JobConfig(
            job_name,
            self.path("published"),
            raw_db,
            self.database("published"),
            run_date,
        )


def run_and_read(
    spark: SparkSession, data_dir: str, job: Job, *input_tables: str, run_date: date
) -> DataFrame:
    """Run a job that publishes one table, and read that table back."""
    with Workspace(spark) as workspace:
        config = workspace.job_config(
            job.__name__, data_dir, *input_tables, run_date=run_date
        )
        job(spark, config)
        return read_table(spark, config.output_db, config.job_name)


def summarize_tables(
    table_dfs: Mapping[str, DataFrame], aggregates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per table with its name, row count and optional aggregate from ``aggregates``."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *([aggregates[name]] if aggregates and name in aggregates else []),
        )
        for name, df in table_dfs.items()
    )
