"""Point-in-time customer aggregates without a range join.

An anchor is a row at whose timestamp the aggregates are evaluated. Joining each anchor to all earlier events is
quadratic for a high-volume account. Instead, each event becomes two deltas, one when it enters the lookback window
and one when it expires, and a running total over the customer's timeline gives the result for every anchor at once.
All timeline DataFrames have the columns ``customer_id`` and ``at``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.ordered import Aggregate, with_running_aggregates
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of, days


def to_timeline(df: DataFrame, time_column: str, *columns: Column | str) -> DataFrame:
    """Select ``customer_id``, ``time_column`` as ``at``, and ``columns``, dropping rows with a null customer or time."""
    return df.where(all_not_null("customer_id", time_column)).select(
        "customer_id", F.col(time_column).alias("at"), *columns
    )


def filter_to_lookback(
    events: DataFrame, anchors: DataFrame, lookback_days: int
) -> DataFrame:
    """Keep each customer's events from ``lookback_days`` before their first anchor through their last anchor."""
    bounds = anchors.groupBy("customer_id").agg(
        (F.min("at") - days(lookback_days)).alias("_from"), F.max("at").alias("_to")
    )
    in_range = skew_join(events, bounds, "customer_id").where(
        F.col("at").between(F.col("_from"), F.col("_to"))
    )
    return in_range.drop("_from", "_to")


def build_window_deltas(events: DataFrame, window_duration: Column) -> DataFrame:
    """Build deltas that add each event's metrics at its timestamp and subtract them ``window_duration`` later."""
    boundaries = F.array(
        F.struct(F.col("at").alias("edge"), F.lit(1).alias("sign")),
        F.struct(
            (F.col("at") + window_duration).alias("edge"), F.lit(-1).alias("sign")
        ),
    )
    metric_columns = events.drop("customer_id", "at").columns
    deltas = (
        F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name)).alias(name)
        for name in metric_columns
    )
    return events.select("*", F.inline(boundaries)).select(
        "customer_id", F.col("edge").alias("at"), *deltas
    )


def build_distinct_count_deltas(
    events: DataFrame, value_column: str, lookback_days: int, output_column: str
) -> DataFrame:
    """Build deltas for the rolling distinct count of non-null ``value_column`` values over ``lookback_days`` days.

    Windows of same-day occurrences overlap, so each value needs only one interval per day, clipped to start no
    earlier than the end of its previous interval. The deltas are returned in ``output_column``.
    """
    daily = (
        events.where(all_not_null(value_column))
        .groupBy("customer_id", value_column, day_of("at").alias("day"))
        .agg(
            F.min("at").alias("begins"),
            (F.max("at") + days(lookback_days)).alias("ends"),
        )
    )
    previous_end = F.lag("ends").over(
        Window.partitionBy("customer_id", value_column).orderBy("day")
    )
    intervals = daily.withColumn("begins", F.greatest("begins", previous_end))
    return intervals.select(
        "customer_id",
        F.stack(F.lit(2), "begins", F.lit(1), "ends", F.lit(-1)).alias(
            "at", output_column
        ),
    )


def aggregate_as_of(
    anchors: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, Aggregate],
    *,
    inclusive: bool,
) -> DataFrame:
    """Add ``aggregates`` over the customer's earlier events to each anchor row, or null if there are none.

    ``inclusive`` also includes events at the anchor's exact timestamp. ``F.sum`` over deltas gives trailing totals,
    and ``F.max`` over a struct whose first field is the timestamp gives an as-of join.
    """
    agg_exprs = (aggregate(name).alias(name) for name, aggregate in aggregates.items())
    per_timestamp = events.groupBy("customer_id", "at").agg(*agg_exprs)
    # The hash marks anchor rows and acts as a salt, so anchors with the same timestamp can span several blocks.
    timeline = union_by_name(
        [anchors.withColumn("_moment", F.hash(*anchors.columns)), per_timestamp]
    )
    tie_break = (
        F.asc_nulls_first("_moment") if inclusive else F.asc_nulls_last("_moment")
    )
    cumulative = with_running_aggregates(
        timeline, aggregates, keys=["customer_id"], order=["at", tie_break]
    )
    return cumulative.where(all_not_null("_moment")).drop("_moment")
