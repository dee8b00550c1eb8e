"""Nightly refresh: prepare the raw tables, run data quality checks, then run all five analysis jobs."""

from __future__ import annotations

import json
import logging
import threading
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillworks.core.paths import join_path, read_text_file, write_text_file
from tillworks.core.session import run_concurrently
from tillworks.operators.quality import enforce_quality
from tillworks.plans import analyses
from tillworks.plans.job import Job, JobConfig, RowCounts, audited
from tillworks.plans.prepare import CLEANED_TABLES, prepare_tables
from tillworks.sources.catalog import table_exists
from tillworks.sources.legacy import read_shop_table
from tillworks.sources.schemas import INPUT_KEYS

log = logging.getLogger(__name__)

PREPARATION_JOB = "prepare_tables_job"
ANALYSIS_JOBS: dict[str, Job] = {
    "sales_trends_job": analyses.sales_trends_job,
    "top_customers_job": analyses.top_customers_job,
    "churn_risk_job": analyses.churn_risk_job,
    "fraud_screening_job": analyses.fraud_screening_job,
    "engagement_profile_job": analyses.engagement_profile_job,
}
PROGRESS_FILE = "_nightly_progress.json"


def run_nightly_refresh(
    spark: SparkSession,
    target_path: str,
    raw_db: str,
    clean_db: str,
    result_db: str,
    run_date: date | None = None,
    **options: Any,
) -> dict[str, RowCounts]:
    """Run all six jobs and return row counts per job and table. ``options`` are passed to ``JobConfig``.

    After an interruption or failure, a call with the same arguments resumes from the checkpoint and skips finished
    jobs. The checkpoint is reset once all jobs finish. Every job overwrites its output, so reruns are idempotent.
    """
    run_date = run_date or date.today()
    settings = [
        raw_db,
        clean_db,
        result_db,
        str(run_date),
        repr(sorted(options.items())),
    ]
    checkpoint = _RefreshCheckpoint(
        spark, join_path(target_path, PROGRESS_FILE), settings
    )

    def run_job(name: str, job: Job, input_db: str, output_db: str) -> None:
        if checkpoint.is_finished(name, output_db):
            log.info("Job %s finished before the restart and is skipped", name)
        else:
            checkpoint.record(
                name,
                job(
                    spark,
                    JobConfig(
                        name, target_path, input_db, output_db, run_date, **options
                    ),
                ),
            )

    if not checkpoint.is_finished(PREPARATION_JOB, clean_db):
        checkpoint.reset()
    run_job(PREPARATION_JOB, _prepare_and_check, raw_db, clean_db)
    run_concurrently(
        spark,
        lambda name: run_job(name, ANALYSIS_JOBS[name], clean_db, result_db),
        ANALYSIS_JOBS,
    )

    counts = dict(checkpoint.finished)
    checkpoint.reset()
    return counts


@audited
def _prepare_and_check(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Prepare the tables and fail if customers or orders do not pass quality checks, so a restart reruns this job."""
    counts = prepare_tables(spark, config)
    for table in CLEANED_TABLES:
        enforce_quality(
            read_shop_table(spark, config.output_db, table), table, INPUT_KEYS[table]
        )
    return counts


class _RefreshCheckpoint:
    """Tracks finished jobs in the current refresh. A checkpoint that is corrupt or has other settings is ignored."""

    def __init__(self, spark: SparkSession, path: str, settings: list[str]) -> None:
        self._spark = spark
        self._path = path
        self._settings = settings
        self._lock = threading.Lock()
        try:
            state = json.loads(read_text_file(spark, path))
        except (json.JSONDecodeError, Py4JJavaError):
            state = {}
        self.finished: dict[str, RowCounts] = (
            state["finished"] if state.get("settings") == settings else {}
        )

    def is_finished(self, job: str, database: str) -> bool:
        return job in self.finished and all(
            table_exists(self._spark, database, table) for table in self.finished[job]
        )

    def record(self, job: str, counts: RowCounts) -> None:
        with self._lock:
            self.finished[job] = counts
            self._save()

    def reset(self) -> None:
        self.finished = {}
        self._save()

    def _save(self) -> None:
        write_text_file(
            self._spark,
            self._path,
            json.dumps({"settings": self._settings, "finished": self.finished}),
        )
