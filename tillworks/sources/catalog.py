"""Read and publish catalog tables. Published tables are external, with their files at a caller-supplied location."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks.core.paths import absolute_path, exists, join_path, rename
from tillworks.sources.files import LOSSLESS_WRITE_OPTIONS, observe_row_count
from tillworks.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


def qualify_table_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name. ``database`` may include a catalog, as in ``lake.raw``."""
    return _quote_identifier(*database.split("."), table)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create ``database`` if it does not exist."""
    statement = (
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(*database.split('.'))}"
    )
    if location:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})
    else:
        spark.sql(statement)


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether the table exists in the catalog."""
    return spark.catalog.tableExists(qualify_table_name(database, table))


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(qualify_table_name(database, table))


def publish_table(
    df: DataFrame,
    path: str,
    database: str,
    table: str,
    *,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, str] | None = None,
) -> int:
    """Write ``df`` once, register it as a table at ``path`` and return the number of rows written.

    An overwrite goes to the table's standby directory, which is swapped with the live one only after the write
    completes. A failed write leaves the existing table intact; on success, the standby holds the previous version.

    ``mode="append"`` adds files without modifying existing ones. ``bucket_by`` is a bucket count and a column;
    tables with the same bucketing are joined on that column without a shuffle. Parquet is compressed with Zstandard
    unless the session configures a codec.
    """
    spark = df.sparkSession
    qualified_name = qualify_table_name(database, table)
    path = absolute_path(spark, path)
    is_registered = table_exists(spark, database, table)
    if mode.lower() == "ignore" and is_registered:
        return 0
    df, observation = observe_row_count(df.repartition(*bucket_by) if bucket_by else df)
    writer = df.write.options(
        partitionOverwriteMode="static",
        **LOSSLESS_WRITE_OPTIONS.get(file_format.lower(), {}),
    )
    if file_format.lower() == "parquet":
        writer = writer.option(
            "compression", spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        )
    if bucket_by:
        writer = writer.bucketBy(*bucket_by)

    if mode.lower() == "overwrite" and (is_registered or exists(spark, path)):
        staging_table = qualify_table_name(database, f"{table}_{uuid.uuid4().hex}")
        _complete_dir_swap(spark, path)
        writer.saveAsTable(
            staging_table,
            file_format,
            mode,
            list(partition_by) or None,
            path=get_standby_path(path),
        )
        if (
            is_registered
            and spark.catalog.getTable(qualified_name).tableType == "MANAGED"
        ):
            # Dropping a managed table deletes its directory, so drop it before the new files are moved there.
            spark.sql(f"DROP TABLE {qualified_name}")
        _swap_table_dirs(spark, path)
        spark.sql(
            f"ALTER TABLE {staging_table} SET LOCATION :path", args={"path": path}
        )
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {staging_table} SYNC PARTITIONS")
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {qualified_name}")
    else:
        writer.saveAsTable(
            qualified_name, file_format, mode, list(partition_by) or None, path=path
        )
    row_count = observation.get["rows"]
    log.info("Published %d rows as %s.%s at %s", row_count, database, table, path)
    return row_count


def get_standby_path(path: str) -> str:
    """Return the directory that holds the previous table version and stages the next one. Scans ignore it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return join_path(parent, "_standby", name)


def get_table_layout(spark: SparkSession, database: str, table: str) -> dict[str, Any]:
    """Return a table's storage layout as keyword arguments for ``publish_table``."""
    metadata = json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {qualify_table_name(database, table)} AS JSON"
        ).first()[0]
    )
    return {
        "path": metadata["location"],
        "file_format": metadata["provider"],
        "partition_by": metadata.get("partition_columns", ()),
        "bucket_by": (
            (metadata["num_buckets"], *metadata["bucket_columns"])
            if "num_buckets" in metadata
            else None
        ),
    }


def register_raw_tables(
    spark: SparkSession, data_dir: str, database: str, tables: Iterable[str]
) -> None:
    """Register each ``<data_dir>/<table>.parquet`` as ``<database>.<table>``, unless that table already exists."""
    for table in tables:
        path = absolute_path(spark, join_path(data_dir, f"{table}.parquet"))
        if not exists(spark, path):
            raise FileNotFoundError(path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualify_table_name(database, table)} ({SCHEMAS[table]}) USING parquet LOCATION :path",
            args={"path": path},
        )


def _swap_table_dirs(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        rename(spark, path, f"{get_standby_path(path)}.leaving")
    rename(spark, get_standby_path(path), path)
    _complete_dir_swap(spark, path)


def _complete_dir_swap(spark: SparkSession, path: str) -> None:
    """Move the previous version to the standby directory, or restore it if an interrupted swap left no ``path``."""
    if exists(spark, backup_path := f"{get_standby_path(path)}.leaving"):
        rename(
            spark, backup_path, get_standby_path(path) if exists(spark, path) else path
        )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
