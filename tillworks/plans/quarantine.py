"""Quarantine rows rejected during cleaning so that they can be corrected."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.cleaning import get_rejected_customers, get_rejected_orders
from tillworks.plans.job import (
    JobConfig,
    RowCounts,
    audited,
    publish_result,
    read_inputs,
)
from tillworks.sources.catalog import read_table

log = logging.getLogger(__name__)


@audited
def customer_quarantine_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish rejected customer rows with all raw columns and return counts by rejection reason."""
    return _quarantine_rejected_rows(
        spark,
        config,
        get_rejected_customers(*read_inputs(spark, config, "shop_customers")),
    )


@audited
def order_quarantine_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish rejected order rows and return counts by rejection reason."""
    inputs = read_inputs(spark, config, "shop_orders", "shop_customers")
    return _quarantine_rejected_rows(
        spark, config, get_rejected_orders(*inputs, as_of=config.run_date)
    )


def _quarantine_rejected_rows(
    spark: SparkSession, config: JobConfig, rejected_rows: DataFrame
) -> RowCounts:
    publish_result(spark, config, rejected_rows)
    counts_by_reason = dict(
        read_table(spark, config.output_db, config.job_name)
        .groupBy("reason")
        .count()
        .collect()
    )
    log.info(
        "Job %s set rows aside for these reasons: %s", config.job_name, counts_by_reason
    )
    return counts_by_reason
