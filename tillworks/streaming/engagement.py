"""Streaming aggregation of daily engagement per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.core.paths import join_path
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of
from tillworks.operators.engagement import (
    INTERACTION_METRICS,
    build_interaction_aggregates,
)
from tillworks.operators.marketing import deduplicate_interactions
from tillworks.sources.incremental import KeyedTable
from tillworks.streaming.runtime import start

DAILY_ENGAGEMENT = (
    "activity_day date, campaign_id string, emails_opened bigint, emails_clicked bigint, ad_views bigint, "
    "ad_clicks bigint, other_interactions bigint"
)


def daily_engagement(campaigns: DataFrame) -> DataFrame:
    """Count distinct interactions by type per day and campaign. ``campaigns`` may be streaming or static."""
    return (
        deduplicate_interactions(campaigns)
        .where(all_not_null("occurred_at"))
        .groupBy(day_of("occurred_at").alias("activity_day"), "campaign_id")
        .agg(*build_interaction_aggregates(), F.count("*").alias("interactions"))
        .withColumn(
            "other_interactions",
            F.col("interactions") - sum(map(F.col, INTERACTION_METRICS)),
        )
        .drop("interactions")
    )


def start_channel_engagement(
    campaigns: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Stream ``daily_engagement`` into a table. Each micro-batch upserts only the affected days and campaigns."""
    table = get_engagement_table(campaigns.sparkSession, folder)
    return start(
        daily_engagement(campaigns),
        folder,
        table.merge,
        output_mode="update",
        every=every,
    )


def get_engagement_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_channel_engagement``."""
    return KeyedTable(
        spark,
        join_path(folder, "engagement"),
        DAILY_ENGAGEMENT,
        ["activity_day", "campaign_id"],
    )
