"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Data stored there outlives any executor, so a lost machine costs its running tasks and nothing more.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillworks.core.paths import hadoop_path, join_path
from tillworks.core.session import is_local_mode

# Directories to clean up for each active ``temporary_stages`` scope, outermost first.
_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It is required on a cluster; local mode defaults to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"tillworks-{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    outlast: bool = False,
    compression: str = "snappy",
) -> DataFrame:
    """Write ``rows`` to Parquet and read the files back, using the ``spark`` session if provided.

    This truncates lineage like ``checkpoint()``, and also gives downstream plans column pruning and accurate size
    statistics. With ``outlast``, the files survive cleanup of the innermost ``temporary_stages`` scope.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    if scopes := _active_scopes.get()[: -1 if outlast else None]:
        scopes[-1].append(path)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with table-level metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` registered with this scope."""
    cleanup_paths: list[str] = []
    token = _active_scopes.set((*_active_scopes.get(), cleanup_paths))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for path in cleanup_paths:
            fs, jvm_path = hadoop_path(spark, path)
            fs.delete(jvm_path, True)
