"""Helpers for building small test tables and comparing results."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.sources.schemas import SCHEMAS

RUN_DATE = date(2025, 6, 30)

at = datetime.fromisoformat


def make_frame(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing keys are null; dates, timestamps and decimals may be strings."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_shop(folder, **tables):
    """Write every shop table to a folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def append_parquet_file(folder, schema, *rows):
    """Add one Parquet file to a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over a folder of shop tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def rows_of(frame, *columns):
    """Collect the rows as sorted tuples, nulls last."""
    return in_order((frame.select(*columns) if columns else frame).collect())


def sorted_column_values(frame, column):
    """Collect one column's values in sorted order, nulls last."""
    return [value for (value,) in rows_of(frame, column)]


def in_order(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns
    assert_same_rows(frame.collect(), expected)


def data_file_mtimes(folder):
    """Map each data file under a folder to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def executed_plan(frame):
    """Return the physical plan as text, executing the query first so that it reflects AQE optimizations."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _to_arrow_table(schema, rows):
    struct_type = types.StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [_coerce_value(row, struct_type) for row in rows], to_arrow_schema(struct_type)
    )


def _coerce_value(value, data_type):
    match value, data_type:
        case None, _:
            return None
        case dict(), types.StructType():
            return {
                name: _coerce_value(item, data_type[name].dataType)
                for name, item in value.items()
            }
        case _, types.StructType():
            return _coerce_value(
                dict(zip(data_type.names, value, strict=True)), data_type
            )
        case _, types.ArrayType():
            return [_coerce_value(item, data_type.elementType) for item in value]
        case _, types.DecimalType():
            return Decimal(str(value))
        case str(), types.TimestampNTZType():
            return at(value)
        case str(), types.DateType():
            return date.fromisoformat(value)
    return value
