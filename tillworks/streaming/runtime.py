"""Helpers for reading tables as streams and starting streaming queries."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.core.paths import join_path
from tillworks.core.scratch import new_scratch_path, temporary_stages
from tillworks.core.session import is_local_mode, overridden

# Without a watermark, state outgrows the heap, so default to RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, folder: str, schema: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: str, *, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``batches`` micro-batches, for backfills.

    A directory with enough files is read in place. Otherwise, the data is first split into files in the shared scratch
    directory.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_stream(
        spark, path, schema, files_per_batch=math.ceil(len(df.inputFiles()) / batches)
    )


def start(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", join_path(folder, "checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the overrides are only needed until it has started.
    with _start_lock, overridden(spark, _get_state_settings(spark)):
        return writer.foreachBatch(process_batch).start()


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local_mode(spark):
        # State partitions are never coalesced, and in local mode having more partitions than cores only adds overhead.
        num_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
