"""Migration reconciliation: compare legacy and default outputs to assess the impact of stricter email validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.paths import join_path
from tillworks.core.scratch import materialize, temporary_stages
from tillworks.core.session import run_concurrently
from tillworks.functions.text import LENIENT_EMAIL_PATTERN
from tillworks.plans.analyses import sales_trends_job
from tillworks.plans.job import JobConfig
from tillworks.plans.prepare import CLEANED_TABLES, prepare_tables_job
from tillworks.sources.catalog import read_table
from tillworks.sources.files import write_files
from tillworks.sources.legacy import LEGACY_REPORTS, LEGACY_TABLES

SALES_JOB = "sales_trends_job"

# Checksum keys for large or wide tables, grouping rows that tend to change together. They only affect performance.
CHANGE_KEYS = {
    "customers": ("customer_id",),
    "top_customers": ("customer_id",),
    "yoy_comparison": ("customer_id",),
    "customer_purchase_trend": ("customer_id",),
    "month_over_month_growth_pct": ("product_id", "order_year"),
}


class Databases(NamedTuple):
    """Output databases for one run's prepared tables and reports."""

    clean: str
    results: str


class TableDiff(NamedTuple):
    """Total and unmatched row counts for one table in each run."""

    legacy_rows: int
    default_rows: int
    only_legacy: int
    only_default: int


def compare_migration(
    spark: SparkSession,
    target_path: str,
    input_db: str,
    legacy: Databases,
    default: Databases,
    run_date: date,
    *,
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> dict[str, TableDiff]:
    """Publish the prepared tables and sales reports under both legacy and default rules, and compare them.

    The runs write to ``<target_path>/legacy`` and ``<target_path>/default``. Results are keyed by legacy table name.
    Unmatched rows are written to ``<target_path>/differences/<table>``, with their source in ``run`` and the number of
    unmatched occurrences in ``copies``.
    """
    if set(legacy) & set(default):
        raise ValueError("The two runs must not share a database.")

    def run_pipeline(variant: str) -> None:
        output_path = join_path(target_path, variant)
        databases = legacy if variant == "legacy" else default
        config = JobConfig(
            "prepare_tables_job", output_path, input_db, databases.clean, run_date
        )
        config = replace(config, file_format=file_format, mode=mode)
        if variant == "legacy":
            config = replace(
                config, email_pattern=LENIENT_EMAIL_PATTERN, legacy_names=True
            )
        prepare_tables_job(spark, config)
        config = replace(
            config,
            job_name=SALES_JOB,
            input_db=databases.clean,
            output_db=databases.results,
        )
        sales_trends_job(spark, config)

    run_concurrently(spark, run_pipeline, ["legacy", "default"])
    table_pairs = {}
    for name in CLEANED_TABLES:
        legacy_name = LEGACY_TABLES[name]
        table_pairs[legacy_name] = read_table(
            spark, legacy.clean, legacy_name
        ), read_table(spark, default.clean, name)
    for name, legacy_name in LEGACY_REPORTS.items():
        tables = (legacy.results, f"{SALES_JOB}_{legacy_name}"), (
            default.results,
            f"{SALES_JOB}_{name}",
        )
        table_pairs[legacy_name] = tuple(read_table(spark, *table) for table in tables)

    def compare_table(name: str) -> TableDiff:
        path = join_path(target_path, "differences", name)
        return _compared(
            *table_pairs[name], CHANGE_KEYS.get(name, ()), path, file_format
        )

    with temporary_stages(spark):
        return run_concurrently(spark, compare_table, table_pairs)


def _compared(
    legacy: DataFrame,
    default: DataFrame,
    keys: Sequence[str],
    path: str,
    file_format: str,
) -> TableDiff:
    weighted_rows = union_by_name(
        [legacy.withColumn("copies", F.lit(1)), default.withColumn("copies", F.lit(-1))]
    )
    count_diff = F.col("copies")
    observation = Observation()
    unmatched = (
        (_filter_changed_keys(weighted_rows, keys) if keys else weighted_rows)
        .groupBy(*legacy.columns)
        .agg(F.sum("copies").alias("copies"))
        .where(count_diff != 0)
        .observe(
            observation,
            F.sum(F.greatest(count_diff, F.lit(0))).alias("legacy"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("default"),
        )
    )
    source_run = F.when(count_diff > 0, "legacy").otherwise("default")
    write_files(
        unmatched.withColumns({"run": source_run, "copies": F.abs(count_diff)}),
        path,
        file_format=file_format,
    )
    metrics = observation.get
    return TableDiff(
        legacy.count(), default.count(), metrics["legacy"] or 0, metrics["default"] or 0
    )


def _filter_changed_keys(weighted_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose per-key checksum differs between runs, to avoid shuffling the rest.

    The checksum sums a 64-bit hash of each row, so it accounts for duplicates. Spark's hash functions skip nulls, so
    null flags are included in the row hash.
    """
    columns = weighted_rows.drop("copies").columns
    row_hash = F.xxhash64(*map(F.isnull, columns), *columns).cast("decimal(20,0)")
    keyed_rows = weighted_rows.withColumn("_key", F.hash(*keys))
    checksums = keyed_rows.groupBy("_key").agg(
        F.sum(row_hash * F.col("copies")).alias("checksum")
    )
    changed_keys = materialize(checksums.where(F.col("checksum") != 0).select("_key"))
    return skew_join(keyed_rows, changed_keys, "_key", "left_semi").drop("_key")
