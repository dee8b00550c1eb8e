"""Streaming fraud detection on logins and orders."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.core.joins import union_by_name
from tillworks.core.paths import join_path
from tillworks.core.scratch import materialize, materialize_observed
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of
from tillworks.functions.money import SPEND_TOTAL_TYPE
from tillworks.operators.cleaning import filter_by_customers
from tillworks.operators.fraud import DEFAULT_RULE, FraudRule
from tillworks.operators.fraud_history import (
    find_flag_candidates,
    find_first_flag_times,
    build_signal_events,
)
from tillworks.sources.incremental import DayIndexedTable, KeyedTable
from tillworks.streaming.runtime import start

BURSTS = "customer_id bigint, period_start timestamp_ntz, total_attempts bigint, failed_attempts bigint, unique_ips bigint"
EVENTS = (
    "customer_id bigint, at timestamp_ntz, ip_address string, total_attempts int, order_count int, "
    "total_spent decimal(14,4), day date, part int"
)
CUSTOMER_PARTS = 1024
ALERTS = (
    "customer_id bigint, flagged_at timestamp_ntz, unique_ips bigint, total_attempts bigint, order_count bigint, "
    f"total_spent {SPEND_TOTAL_TYPE}"
)


def login_bursts(
    logins: DataFrame,
    *,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    rule: FraudRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the sliding windows in which a customer meets the rule's login conditions. ``logins`` may be a stream.

    Streaming queries do not support distinct counts, and a set of IP addresses would grow without bound in one state
    row. Instead, IP addresses are deduplicated per customer and window, then counted like the login attempts.
    """
    valid_logins = logins.where(all_not_null("customer_id", "login_date"))
    window_start = F.window("login_date", window_duration, slide_duration)[
        "start"
    ].alias("period_start")
    attempts = valid_logins.dropDuplicates(["login_id"]).select(
        "customer_id", window_start, "login_id", "succeeded"
    )
    distinct_ips = (
        valid_logins.where(all_not_null("ip_address"))
        .select("customer_id", window_start, "ip_address")
        .dropDuplicates()
    )
    return (
        union_by_name([attempts, distinct_ips])
        .groupBy("customer_id", "period_start")
        .agg(
            F.count("login_id").alias("total_attempts"),
            F.count_if(~F.col("succeeded")).alias("failed_attempts"),
            F.count("ip_address").alias("unique_ips"),
        )
        .where(rule.logins_suspicious())
    )


def start_login_bursts(
    logins: DataFrame,
    folder: str,
    *,
    rule: FraudRule = DEFAULT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Stream ``login_bursts`` into a table. The counts never decrease, so bursts are upserted but never deleted."""
    table = get_login_bursts_table(logins.sparkSession, folder)
    return start(
        login_bursts(logins, rule=rule),
        folder,
        table.merge,
        output_mode="update",
        every=every,
    )


def get_login_bursts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_login_bursts``."""
    return KeyedTable(
        spark, join_path(folder, "bursts"), BURSTS, ["customer_id", "period_start"]
    )


def start_fraud_alerts(
    logins: DataFrame,
    orders: DataFrame,
    folder: str,
    *,
    since: date,
    rule: FraudRule = DEFAULT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per customer, recording when their activity from ``since`` onwards first met the rule.

    A late event can move that time earlier or later, or retract the alert, so the events are persisted in a table.
    Streaming state holds only each customer's running bounds and active days. A micro-batch re-evaluates a customer
    with new events if their bounds meet the rule and they have either no alert or a new event at or before its time.
    It reads only those customers' active days and hash buckets.
    """
    spark = logins.sparkSession
    history = DayIndexedTable(spark, join_path(folder, "events"), EVENTS)
    alerts = get_fraud_alerts_table(spark, folder)
    bucket = F.pmod(F.hash("customer_id"), CUSTOMER_PARTS)

    def process_batch(events_and_candidates: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_observed(
            events_and_candidates,
            partial(materialize, spark=spark),
            suspects=F.count("active_days"),
        )
        new_events = batch_df.where(F.isnull("active_days")).drop("active_days")
        history.write(
            new_events.withColumns({"day": day_of("at"), "part": bucket}),
            batch_id,
            "part",
        )
        if not metrics["suspects"]:
            return
        candidates = materialize(
            batch_df.where(all_not_null("active_days"))
            .select("customer_id", "active_days")
            .join(
                new_events.groupBy("customer_id").agg(F.min("at").alias("earliest")),
                "customer_id",
            )
            .join(alerts.read(before=batch_id), "customer_id", "left")
            .where(F.isnull("flagged_at") | (F.col("earliest") <= F.col("flagged_at")))
        )
        bucket_days = candidates.select(
            bucket.alias("part"), F.explode("active_days").alias("day")
        )
        buckets, days = bucket_days.agg(
            F.collect_set("part"), F.collect_set("day")
        ).first()
        candidate_events = filter_by_customers(
            history.on_days(days, through=batch_id).where(F.col("part").isin(buckets)),
            candidates,
        )
        updated_alerts = find_first_flag_times(materialize(candidate_events), rule=rule)
        alerts.merge(
            updated_alerts,
            batch_id,
            deletes=candidates.where(all_not_null("flagged_at")),
        )

    events = build_signal_events(logins, orders).where(F.col("at") >= since)
    return start(
        union_by_name([events, find_flag_candidates(events, rule=rule)]),
        folder,
        process_batch,
        output_mode="update",
        every=every,
    )


def get_fraud_alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_fraud_alerts``."""
    return KeyedTable(spark, join_path(folder, "alerts"), ALERTS, ["customer_id"])
