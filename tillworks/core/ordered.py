"""Skew-tolerant running aggregates, lag values and medians.

A standard window sends all rows for a key to one task, which fails for a hot key such as an account with a third of
the table's rows. These functions range-partition by key and sort order into evenly sized blocks, so a hot key spans
many blocks. One window runs within each block, and a second window, over one summary row per key and block, computes
the prefix aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import materialize

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Aggregate],
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
    include_current: bool = True,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per key, sorted by ``order``.

    Each aggregate must give the same result when applied to partial results, as ``F.sum``, ``F.min`` and ``F.max``
    do. Rows that tie in ``order`` stay in one partition, so pre-aggregate large ties. Without ``keys``, the
    aggregates run over the whole table.
    """
    # Range boundaries are sampled, so materialize the partition assignment to keep both reads consistent.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_block")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                name: aggregate(name).over(prefix_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn("_inherited", F.count("*").over(prefix_window) > 0)
        .where("_inherited")
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc_nulls_last("_inherited"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        union_by_name([partitioned, prefix_aggregates])
        .withColumns(
            {
                name: aggregate(name).over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .where(F.isnull("_inherited"))
        .drop("_block", "_inherited")
    )


def with_previous(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``carry`` columns of the key's preceding row, or null if none.

    ``order`` must be unique within each key.
    """
    struct_df = df.withColumn("previous", F.struct(*order, *carry))
    return with_running_aggregates(
        struct_df, {"previous": F.max}, keys=keys, order=order, include_current=False
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of ``value_col`` per key. The column must not contain nulls.

    Avoids the built-in median, which holds all of a key's values in one task's memory.
    """
    keyed = df.select(F.struct(*keys).alias("_key"), value_col)
    frequencies = keyed.groupBy("_key", value_col).agg(
        F.count("*").alias("_equal"), F.count("*").alias("_at_most")
    )
    cumulative = with_running_aggregates(
        frequencies, {"_at_most": F.sum}, keys=["_key"], order=[value_col]
    )
    midpoint = F.col("count") / 2
    return (
        skew_join(cumulative, keyed.groupBy("_key").count(), "_key")
        .where(
            (F.col("_at_most") - F.col("_equal") <= midpoint)
            & (midpoint <= F.col("_at_most"))
        )
        .groupBy("_key", "count")
        .agg(F.avg(value_col).alias("median"))
        .select("_key.*", "count", "median")
    )
