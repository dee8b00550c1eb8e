"""Shared job configuration, audit logging and table publishing helpers."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import KW_ONLY, dataclass, field
from datetime import UTC, date, datetime
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.core.paths import join_path
from tillworks.core.scratch import temporary_stages
from tillworks.core.session import run_concurrently
from tillworks.functions.text import EMAIL_PATTERN
from tillworks.operators.churn import GAP_FACTOR
from tillworks.operators.fraud import DEFAULT_RULE, FraudRule
from tillworks.sources.audit import AUDIT_FOLDER, FAILURE, SUCCESS, append_audit
from tillworks.sources.catalog import create_database, publish_table
from tillworks.sources.legacy import read_shop_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobConfig:
    """A job's input and output locations and business rules. Files are written to ``<target_path>/<job_name>``.

    ``file_format`` and ``mode`` apply to every output table. With ``legacy_names``, the prepared tables and sales
    reports are published under their legacy names.
    """

    job_name: str
    target_path: str
    input_db: str
    output_db: str
    run_date: date = field(default_factory=date.today)
    _: KW_ONLY
    file_format: str = "parquet"
    mode: str = "overwrite"
    legacy_names: bool = False
    email_pattern: str = EMAIL_PATTERN
    places_per_country: int = 10
    gap_factor: float = GAP_FACTOR
    fraud_rule: FraudRule = DEFAULT_RULE

    def __post_init__(self) -> None:
        # The job overwrites its directory, which must not be the target root, a path outside it, or the audit log.
        if (
            not re.fullmatch(r"[A-Za-z]\w*", self.job_name, re.ASCII)
            or self.job_name.lower() == AUDIT_FOLDER
        ):
            raise ValueError(
                f"{self.job_name!r} cannot name a job: use letters, digits and underscores."
            )
        if not self.target_path:
            raise ValueError("The target path must not be empty.")

    @property
    def folder(self) -> str:
        """The job's output directory."""
        return join_path(self.target_path, self.job_name)


class Output(NamedTuple):
    """A DataFrame to publish and its output directory."""

    rows: DataFrame
    folder: str


RowCounts = dict[str, int]
Job = Callable[[SparkSession, JobConfig], RowCounts]


def audited(job: Job) -> Job:
    """Record each run of ``job`` in the target's audit log. Exceptions are logged and re-raised."""

    @wraps(job)
    def wrapper(spark: SparkSession, config: JobConfig) -> RowCounts:
        started_at = datetime.now(UTC)

        def write_audit_record(status: str, row_count: int) -> None:
            ended_at = max(started_at, datetime.now(UTC))
            append_audit(
                spark,
                config.target_path,
                config.job_name,
                status,
                row_count,
                started_at,
                ended_at,
            )

        try:
            with temporary_stages(spark):
                counts = job(spark, config)
        except Exception as error:
            log.error(
                "Job %s failed: %s", config.job_name, str(error).partition("\n")[0]
            )
            try:
                write_audit_record(FAILURE, 0)
            except Exception as audit_error:
                error.add_note(
                    f"The failure could not be written to the audit log either: {audit_error}"
                )
            raise
        write_audit_record(SUCCESS, sum(counts.values()))
        return counts

    return wrapper


def read_inputs(
    spark: SparkSession, config: JobConfig, *tables: str
) -> list[DataFrame]:
    """Read the given shop tables from the job's input database."""
    return [read_shop_table(spark, config.input_db, table) for table in tables]


def publish(
    spark: SparkSession, config: JobConfig, outputs: Mapping[str, Output]
) -> RowCounts:
    """Publish tables concurrently to the output database and return their row counts."""
    create_database(spark, config.output_db)
    options = {"file_format": config.file_format, "mode": config.mode}
    return run_concurrently(
        spark,
        lambda name: publish_table(*outputs[name], config.output_db, name, **options),
        outputs,
    )


def publish_parts(
    spark: SparkSession, config: JobConfig, parts: Mapping[str, DataFrame]
) -> RowCounts:
    """Publish multiple job outputs, each as table ``<job name>_<part>`` in its own subdirectory."""
    outputs = {
        f"{config.job_name}_{name}": Output(df, join_path(config.folder, name))
        for name, df in parts.items()
    }
    return publish(spark, config, outputs)


def publish_result(spark: SparkSession, config: JobConfig, df: DataFrame) -> RowCounts:
    """Publish a single output table named after the job."""
    return publish(spark, config, {config.job_name: Output(df, config.folder)})
