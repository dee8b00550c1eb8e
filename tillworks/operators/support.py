"""Support ticket deduplication and backlog metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import merge_summaries, fill_nulls_with_zero
from tillworks.core.ordered import exact_median
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of, explode_date_range, seconds_between

SECONDS_PER_HOUR = 3600


def deduplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Return one row per ticket, with the earliest ``opened_at`` and the latest ``resolved_at``.

    ``resolved_at`` is set to null if it precedes ``opened_at``. Category and description take their minimum values.
    """
    merged = (
        tickets.where(all_not_null("ticket_id", "opened_at"))
        .groupBy("ticket_id")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("resolved_at").alias("resolved_at"),
            F.min("issue.category").alias("category"),
            F.min("issue.description").alias("description"),
        )
    )
    return merged.withColumn(
        "resolved_at",
        F.when(F.col("resolved_at") >= F.col("opened_at"), F.col("resolved_at")),
    )


def ticket_backlog_daily(
    tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count opened, resolved and backlog tickets per category and day, with the median resolution time in hours."""
    deduplicated = materialize(
        deduplicate_tickets(tickets).select("category", "opened_at", "resolved_at")
    )
    keys = ["category", "report_day"]
    opened_counts = deduplicated.groupBy(
        "category", day_of("opened_at").alias("report_day")
    ).agg(F.count("*").alias("opened"))
    resolution_times = deduplicated.where(all_not_null("resolved_at")).select(
        "category",
        day_of("resolved_at").alias("report_day"),
        (seconds_between("opened_at", "resolved_at") / SECONDS_PER_HOUR).alias("hours"),
    )
    resolution_stats = exact_median(resolution_times, keys, "hours").toDF(
        *keys, "resolved", "median_hours"
    )
    date_spine = (
        deduplicated.select("category")
        .distinct()
        .withColumn("report_day", explode_date_range(start_date, end_date))
    )

    cumulative_window = Window.partitionBy("category").orderBy("report_day")
    return (
        fill_nulls_with_zero(
            merge_summaries(keys, date_spine, opened_counts, resolution_stats),
            "opened",
            "resolved",
        )
        .withColumn(
            "backlog",
            F.sum(F.col("opened") - F.col("resolved")).over(cumulative_window),
        )
        .where(F.col("report_day").between(start_date, end_date))
        .select(*keys, "opened", "resolved", "backlog", "median_hours")
    )
