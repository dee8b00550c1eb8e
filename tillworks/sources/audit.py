"""Append-only audit log of job runs."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.paths import child_names, hadoop_path, join_path, rename

AUDIT_FOLDER = "audit_log"
AUDIT_SCHEMA = "job_name string, status string, record_count bigint, start_time timestamp, end_time timestamp, log_ts timestamp"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"


def append_audit(
    spark: SparkSession,
    target_path: str,
    job_name: str,
    status: str,
    record_count: int,
    start_time: datetime,
    end_time: datetime,
) -> None:
    """Append one row to ``<target_path>/audit_log``.

    Concurrent appends to one path share a staging directory, so one application's commit can delete another's row.
    To avoid this, each row is written to its own hidden directory and its file is then moved into the log.
    """
    entry = spark.range(1, numPartitions=1).select(
        F.lit(job_name).alias("job_name"),
        F.lit(status).alias("status"),
        F.lit(record_count).cast("bigint").alias("record_count"),
        F.lit(start_time).alias("start_time"),
        F.lit(end_time).alias("end_time"),
        F.greatest(F.lit(end_time), F.lit(datetime.now(UTC))).alias("log_ts"),
    )
    audit_dir = join_path(target_path, AUDIT_FOLDER)
    staging_dir = join_path(audit_dir, f"_pending-{uuid.uuid4().hex}")
    entry.write.parquet(staging_dir)
    for name in child_names(spark, staging_dir):
        if name.endswith(".parquet"):
            rename(spark, join_path(staging_dir, name), join_path(audit_dir, name))
    file_system, location = hadoop_path(spark, staging_dir)
    file_system.delete(location, True)


def read_audit_log(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the audit log under ``target_path``, with one row per job run."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(join_path(target_path, AUDIT_FOLDER))
