"""Read and write directories of files in any format that Spark supports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.core.paths import exists

log = logging.getLogger(__name__)

Options = Mapping[str, str | bool | int]

DEFAULT_OPTIONS: dict[str, Options] = {"csv": {"header": True}}

# By default, Spark truncates timestamps to milliseconds, trims CSV fields and omits null JSON fields on write.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
LOSSLESS_WRITE_OPTIONS: dict[str, Options] = {
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}


def with_default_options(
    file_format: str, options: Options | None
) -> dict[str, str | bool | int]:
    """Override the format's defaults with ``options``. Keys are lowercased, as Spark options are case-insensitive."""
    option_maps = (DEFAULT_OPTIONS.get(file_format.lower(), {}), options or {})
    return {
        name.lower(): value
        for option_map in option_maps
        for name, value in option_map.items()
    }


def read_files(
    spark: SparkSession,
    path: str,
    *,
    file_format: str = "csv",
    schema: StructType | str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read a file or directory. CSV files are assumed to have a header unless overridden in ``options``."""
    return spark.read.load(
        path,
        format=file_format,
        schema=schema,
        **with_default_options(file_format, options),
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric to ``df``. After the first action, ``observation.get["rows"]`` needs no extra pass."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def write_files(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: Options | None = None,
) -> int:
    """Write ``df`` to a directory in one pass and return the number of rows written."""
    if mode.lower() == "ignore" and exists(df.sparkSession, path):
        return 0
    df, observation = observe_row_count(df)
    writer = df.write.options(**LOSSLESS_WRITE_OPTIONS.get(file_format.lower(), {}))
    writer.save(
        path,
        file_format,
        mode,
        list(partition_by) or None,
        **with_default_options(file_format, options),
    )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count
