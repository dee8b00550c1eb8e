"""Tests for streaming job restarts, batch replay and late-arriving data. IP and email addresses are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.messy_shop import generate_messy_shop
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    at,
    append_parquet_file,
    rows_of,
    sorted_column_values,
    write_shop,
)
from tillworks import cli
from tillworks.queries import customers_sql, engagement_sql, quality_sql, streams_sql
from tillworks.queries.shop import table
from tillworks.sources import incremental
from tillworks.sources.schemas import CUSTOMERS, LOGINS, ORDERS, SCHEMAS, USAGE
from tillworks.streaming import engagement, fraud, orders, runtime, usage

SINCE = date(2025, 5, 31)

# Job name -> (module, source tables, start function, output reader, reference SQL).
JOBS = {
    "clean_orders": (
        orders,
        ["shop_orders"],
        lambda rows, folder, customers: orders.start_clean_orders(
            *rows, customers, folder, as_of=RUN_DATE
        ),
        lambda spark, folder: orders.get_clean_orders_table(spark, folder).read(),
        quality_sql.CLEAN_ORDERS,
    ),
    "order_cadence": (
        orders,
        ["shop_orders"],
        lambda rows, folder, _: orders.start_order_cadence(*rows, folder),
        lambda spark, folder: orders.read_order_cadence(spark, folder, as_of=RUN_DATE),
        customers_sql.FLAGGED_CADENCE,
    ),
    "login_bursts": (
        fraud,
        ["login_history"],
        lambda rows, folder, _: fraud.start_login_bursts(*rows, folder),
        lambda spark, folder: fraud.get_login_bursts_table(spark, folder).read(),
        streams_sql.LOGIN_BURSTS,
    ),
    "fraud_alerts": (
        fraud,
        ["login_history", "shop_orders"],
        lambda rows, folder, _: fraud.start_fraud_alerts(*rows, folder, since=SINCE),
        lambda spark, folder: fraud.get_fraud_alerts_table(spark, folder).read(),
        streams_sql.FRAUD_ALERTS,
    ),
    "channel_engagement": (
        engagement,
        ["campaign_responses"],
        lambda rows, folder, _: engagement.start_channel_engagement(*rows, folder),
        lambda spark, folder: engagement.get_engagement_table(spark, folder).read(),
        streams_sql.DAILY_ENGAGEMENT,
    ),
    "usage_sessions": (
        usage,
        ["usage_history"],
        lambda rows, folder, _: usage.start_usage_sessions(*rows, folder),
        lambda spark, folder: usage.get_sessions_table(spark, folder).read(),
        engagement_sql.USAGE_SESSIONS,
    ),
    "abandoned_carts": (
        usage,
        ["usage_history", "shop_orders"],
        lambda rows, folder, _: usage.start_abandoned_carts(*rows, folder),
        lambda spark, folder: usage.read_abandoned_carts(spark, folder, as_of=RUN_DATE),
        engagement_sql.ABANDONED_CARTS,
    ),
}


def start_then_stop_after_second_batch(rows, folder, store_batch, **options):
    """Start a query that fails after writing batch 1 but before checkpointing it, forcing a replay on restart."""

    def store_then_fail(batch_df, batch_id):
        store_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    return runtime.start(rows, folder, store_then_fail, **options)


@pytest.mark.parametrize("job", JOBS)
def test_job_resumes_from_checkpoint_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    module, source_tables, start_job, read_output, reference_sql = JOBS[job]
    rows_by_table = generate_messy_shop(seed=4)
    shop = write_shop(tmp_path / "shop", **rows_by_table)
    for name in source_tables:
        for part in range(3):
            append_parquet_file(
                tmp_path / name, SCHEMAS[name], *rows_by_table[name][part::3]
            )
    sources = [
        runtime.read_stream(
            spark, str(tmp_path / name), SCHEMAS[name], files_per_batch=1
        )
        for name in source_tables
    ]
    folder = str(tmp_path / "job")
    customers = table(spark, shop, "shop_customers")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(module, "start", start_then_stop_after_second_batch)
        start_job(sources, folder, customers).awaitTermination()
    resumed_query = start_job(sources, folder, customers)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    assert_matches_sql(read_output(spark, folder), shop, reference_sql)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def process_events(*events):
        append_parquet_file(
            tmp_path / "usage",
            USAGE,
            *((key, 1, f"2025-06-{time}", "Web", "view", 5) for key, time in events),
        )
        source = runtime.read_stream(spark, str(tmp_path / "usage"), USAGE)
        usage.start_usage_sessions(source, str(tmp_path / "job")).awaitTermination()
        sessions = usage.get_sessions_table(spark, str(tmp_path / "job")).read()
        return rows_of(sessions, "session_start", "action_count", "products_viewed")

    first_start = at("2025-06-01 23:30")
    second_start = at("2025-06-02 00:30")
    assert process_events((1, "01 23:30"), (2, "02 00:30")) == [
        (first_start, 1, 1),
        (second_start, 1, 1),
    ]
    assert process_events((3, "02 00:00"), (1, "01 23:30")) == [(first_start, 3, 1)]


def test_fraud_alert_is_retracted_only_by_refund_with_earlier_event_time(
    spark, tmp_path
):
    append_parquet_file(
        tmp_path / "logins",
        LOGINS,
        *((key, 1, "2025-06-01", f"192.0.2.{key}", None, True) for key in range(4)),
    )

    def process_order(order_date, amount):
        append_parquet_file(
            tmp_path / "orders", ORDERS, (1, 1, order_date, "New", amount)
        )
        login_stream = runtime.read_stream(spark, str(tmp_path / "logins"), LOGINS)
        order_stream = runtime.read_stream(spark, str(tmp_path / "orders"), ORDERS)
        fraud.start_fraud_alerts(
            login_stream, order_stream, str(tmp_path / "job"), since=SINCE
        ).awaitTermination()
        return rows_of(
            fraud.get_fraud_alerts_table(spark, str(tmp_path / "job")).read(),
            "flagged_at",
            "total_spent",
        )

    assert process_order("2025-06-10", 6000) == [(at("2025-06-10"), 6000)]
    assert process_order("2025-06-11", -6000) == [(at("2025-06-10"), 6000)]
    assert process_order("2025-06-09", -1000) == []


def test_clean_orders_stream_deduplicates_and_excludes_future_dated_orders(
    spark, tmp_path
):
    now = spark.range(1).select(F.localtimestamp()).first()[0]
    just_now = now - timedelta(seconds=5)
    tomorrow = now + timedelta(1)

    def process_orders(customer_id, rows, *options):
        append_parquet_file(
            tmp_path / "shop_customers.parquet",
            CUSTOMERS,
            {"customer_id": customer_id, "email": "a@shop.example"},
        )
        append_parquet_file(
            tmp_path / "shop_orders.parquet",
            ORDERS,
            *((*row, "New", 5) for row in rows),
        )
        cli.main(
            [
                "stream",
                "clean_orders",
                f"--data-dir={tmp_path}",
                f"--folder={tmp_path / 'job'}",
                *options,
            ]
        )
        return sorted_column_values(
            orders.get_clean_orders_table(spark, str(tmp_path / "job")).read(),
            "order_id",
        )

    assert process_orders(
        1, [(1, 1, "2020-01-01"), (2, 1, just_now)], "--run-date=2021-01-01"
    ) == [1]
    assert process_orders(
        2, [(2, 1, just_now), (3, 2, just_now), (4, 2, tomorrow)]
    ) == [1, 2, 3]
    assert process_orders(
        3, [(4, 2, tomorrow)], f"--run-date={now.date() + timedelta(2)}"
    ) == [1, 2, 3, 4]
    assert process_orders(
        4, [(3, 2, just_now)], f"--run-date={now.date() + timedelta(3)}"
    ) == [1, 2, 3, 4]


@pytest.mark.parametrize("job", ["fraud_alerts", "usage_sessions", "abandoned_carts"])
def test_small_batch_scan_size_stays_constant_as_history_grows(
    spark, tmp_path, monkeypatch, job
):
    _, source_tables, start_job, read_output, _ = JOBS[job]
    for batch in range(4):
        day, login_ids = at("2025-06-01 10:00") + timedelta(5 * batch), range(
            10 * batch, 10 * batch + 4
        )
        append_parquet_file(
            tmp_path / "login_history",
            LOGINS,
            *((key, batch, day, f"192.0.2.{key}", None, True) for key in login_ids),
        )
        append_parquet_file(
            tmp_path / "usage_history", USAGE, (batch, batch, day, "Web", "cart", 5)
        )
        append_parquet_file(
            tmp_path / "shop_orders",
            ORDERS,
            (batch, batch, day - timedelta(hours=1), "New", 6000),
        )
    scan_sizes = []
    original_on_days = incremental.DayIndexedTable.on_days

    def spy_on_days(history, days, *, through):
        df = original_on_days(history, days, through=through)
        folders = {file.rpartition("/")[0] for file in df.inputFiles()}
        scan_sizes.append((len(folders), spark.read.parquet(*folders).count()))
        return df

    sources = [
        runtime.read_stream(
            spark, str(tmp_path / name), SCHEMAS[name], files_per_batch=1
        )
        for name in source_tables
    ]
    with monkeypatch.context() as patch:
        patch.setattr(incremental.DayIndexedTable, "on_days", spy_on_days)
        patch.setattr(incremental, "child_names", None)
        start_job(sources, str(tmp_path / "job"), None).awaitTermination()
    assert scan_sizes == [(1, scan_sizes[0][1])] * 4
    assert read_output(spark, str(tmp_path / "job")).count() == 4


def test_replay_splits_input_into_batches_and_preserves_session_config(
    spark, sample, tmp_path
):
    batch_sizes = []
    source = runtime.replay(
        spark, f"{sample('sf0.001')}/shop_orders.parquet", ORDERS, batches=4
    )
    runtime.start(
        source, str(tmp_path), lambda rows, _: batch_sizes.append(rows.count())
    ).awaitTermination()
    assert (
        len(batch_sizes) == 4
        and sum(batch_sizes) == table(spark, sample("sf0.001"), "shop_orders").count()
    )
    assert all(spark.conf.get(name, None) is None for name in runtime.STATE_SETTINGS)
