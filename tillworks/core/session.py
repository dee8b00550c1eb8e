"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_ACTIONS = 12
SMALL_TASK_BYTES = 16 << 20
SMALL_TASK_PARTITIONS = 512


def build_session(
    app_name: str = "tillworks",
    *,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings. ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(
    spark: SparkSession, task_bytes: int = SMALL_TASK_BYTES
) -> Iterator[None]:
    """Temporarily cap the target partition size at ``task_bytes``, keeping any smaller session settings.

    Spark sizes tasks by compressed bytes, and narrow rows take twenty times that in a sort or a hash table. Shuffles
    start with many partitions that AQE coalesces up to this size, so more data means more tasks, not larger ones.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    )
    settings = {
        name: str(min(task_bytes, _parse_byte_size(spark.conf.get(name))))
        for name in size_keys
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with overridden(
        spark,
        {
            **settings,
            initial_partitions_key: str(max(num_partitions, SMALL_TASK_PARTITIONS)),
        },
    ):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on the items concurrently, so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64m``, ``256MB`` or ``1024``, into a number of bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) << 10 * ("kmgtp".index(size[-1]) + 1)
    )
