"""Join and union helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row_frame(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from the constant expressions in ``columns``."""
    return spark.range(1, numPartitions=1).select(*columns)


def merge_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that each have one row per key, leaving nulls where a summary lacks the key.

    A single aggregation replaces a chain of full outer joins. Key matching is null-safe.
    """
    unioned = union_by_name(summaries)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls in ``columns`` with zero, preserving their data types."""
    return df.fillna(0, subset=list(columns))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed join only if both inputs come directly from a shuffle and the next operator does not rely on
    the join's output partitioning. Aggregating ``right`` by the join key just before the join breaks the first
    condition, and aggregating by it afterwards breaks the second. Both are common here, so the key is recomputed at
    these two points to hide the partitioning from the planner. Spark still broadcasts a side that is small at runtime.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _forget_partitioning(
        left.join(_forget_partitioning(right, join_keys), join_keys, how), join_keys
    )


def _forget_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumns({key: F.greatest(key, key) for key in keys})
