"""Strict parsing of the CSV order files sent by outlets.

Spark's CSV reader accepts unescaped quotes and loosely formatted numbers, and drops a file's first line even if it is
not a header. The files are therefore read as text, and each line is validated against a strict regex built from the
declared schema before it is parsed and cast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from tillworks.sources.files import Options, with_default_options
from tillworks.sources.schemas import ORDERS

# The required format for each data type. Other types are treated as free text.
VALUE_PATTERNS = {
    IntegralType: "-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
    TimestampNTZType: "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def write_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Write ``raw_line`` values to a new directory as text, partitioned by ``file_name`` and sorted by ``line_id``.

    Each file becomes a directory of consecutive part files, so that a very large one is not written by a single task.
    """
    sorted_lines = lines.repartitionByRange(
        "file_name", "line_id"
    ).sortWithinPartitions("file_name", "line_id")
    sorted_lines.select("file_name", "raw_line").write.partitionBy("file_name").text(
        landing_dir
    )


def read_order_files(
    spark: SparkSession,
    landing_dir: str,
    *,
    schema: str = ORDERS,
    options: Options | None = None,
) -> DataFrame:
    """Parse each data line into ``file_name`` and either typed values or, if any field is malformed, ``bad_line``.

    ``options`` may set ``sep``, ``quote``, ``lineSep`` and ``header``. When ``header`` is enabled (the default),
    header lines are skipped wherever they appear. Empty lines are always skipped.
    """
    csv_options = {"sep": ",", "quote": '"', "linesep": "\n"} | with_default_options(
        "csv", options
    )
    sep = csv_options["sep"]
    quote = csv_options["quote"]
    fields = StructType.fromDDL(schema)
    lines_to_skip = (
        ["", sep.join(fields.names)]
        if str(csv_options["header"]).lower() == "true"
        else [""]
    )

    row_pattern = re.escape(sep).join(
        _field_pattern(field.dataType, sep, quote) for field in fields
    )
    string_schema = ", ".join(f"`{name}` string" for name in fields.names)
    parsed_fields = F.from_csv(
        "value", string_schema, {"sep": sep, "quote": quote, "escape": quote}
    )
    typed_values = {
        field.name: F.col("texts")[field.name].try_cast(field.dataType)
        for field in fields
    }
    is_valid = F.isnotnull("texts")
    for name, value in typed_values.items():
        is_valid &= F.col("texts")[name].isNull() | value.isNotNull()
    return (
        _read_lines(spark, landing_dir, csv_options["linesep"])
        .where(~F.col("value").isin(lines_to_skip))
        .withColumn(
            "texts", F.when(F.col("value").rlike(rf"\A{row_pattern}\z"), parsed_fields)
        )
        .withColumn("good", is_valid)
        .select(
            "file_name",
            *(
                F.when(F.col("good"), value).alias(name)
                for name, value in typed_values.items()
            ),
            F.when(~F.col("good"), F.col("value")).alias("bad_line"),
        )
    )


def _read_lines(spark: SparkSession, landing_dir: str, line_sep: str) -> DataFrame:
    """Read each line as ``value``, taking ``file_name`` from the partition column or else the file metadata."""
    if "file_name" not in spark.read.text(landing_dir).columns:
        return spark.read.text(landing_dir, lineSep=line_sep).withColumn(
            "file_name", F.col("_metadata.file_name")
        )
    # Declare the schema so that partition type inference does not turn a name such as 007 into a number.
    return (
        spark.read.schema("value string, file_name string")
        .text(landing_dir, lineSep=line_sep)
        .fillna("")
    )


def _field_pattern(data_type: DataType, sep: str, quote: str) -> str:
    sep, quote = re.escape(sep), re.escape(quote)
    for type_class, pattern in VALUE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return f"(?:{pattern}|{quote}(?:{pattern})?{quote})?"
    # Possessive quantifiers keep a very long field from overflowing the regex engine's stack.
    return f"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|[^{quote}{sep}]*+)"
