"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, rows_of
from tillworks.core.joins import skew_join
from tillworks.operators.revenue import sales_rollup
from tillworks.queries import customers, engagement, fraud, sales, storage

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan(spark, sample, configure):
    configure(NO_BROADCAST)
    return lambda query: executed_plan(query(spark, sample("sf0.001")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(spark, configure, how):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS text"
    )
    joined_df = skew_join(facts, facts.groupBy("key").count(), "key", how)
    aggregated_df = joined_df.groupBy("key").agg(
        *map(F.max, joined_df.drop("key").columns)
    )
    assert "skew=true" in executed_plan(aggregated_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(customers.customer_spend)
    assert "GreaterThanOrEqual(order_date,2024-06-30T00:00)" in plan_text
    assert "status" not in plan_text


def test_nested_schema_pruning_reads_only_ticket_status(plan):
    assert "issue:struct<status:string>" in plan(engagement.engagement_profile)


def test_order_cadence_uses_one_shuffle_and_no_window(plan):
    plan_text = plan(customers.order_cadence)
    assert plan_text.count("Exchange") == 1 and "Window" not in plan_text


def test_top_customers_by_country_applies_group_limit_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan(customers.top_customers_by_country)
    )


def test_engagement_profiles_need_no_join(plan):
    assert "Join" not in plan(engagement.engagement_profile_chained)


@pytest.mark.parametrize(
    "query",
    [
        fraud.order_login_context,
        fraud.fraud_threshold_sweep,
        engagement.last_click_attribution,
        storage.order_status_history,
    ],
)
def test_timeline_queries_avoid_per_key_windows_and_range_joins(plan, query):
    plan_text = plan(query)
    windows = [line for line in plan_text.splitlines() if " Window [" in line]
    # Each window must run within a block, over block summaries, or over one row per day.
    assert windows and all(
        re.search(r"_block#\d+\], \[|\[(_block|day)#\d+ ASC", window)
        for window in windows
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)


def test_products_are_not_reshuffled_after_window(plan):
    downstream_plan = plan(sales.product_monthly_growth).partition(" Window [")[0]
    assert "Join" in downstream_plan and "hashpartitioning" not in downstream_plan


@pytest.mark.parametrize("query", [sales.top_spender_purchases, sales.top_spender_yoy])
def test_top_spender_reports_join_orders_and_items_once(plan, monkeypatch, query):
    materialized_plans = []
    materialize = sales.materialize
    monkeypatch.setattr(
        sales,
        "materialize",
        lambda df: materialized_plans.append(executed_plan(df)) or materialize(df),
    )
    assert "order_items" not in plan(query)
    assert [plan_text.count("order_items") for plan_text in materialized_plans] == [1]


def test_broadcast_hint_applies_only_to_top_spenders(plan):
    assert "Broadcast" not in plan(sales.product_monthly_growth)
    plan_text = plan(sales.top_spender_purchases)
    assert all(
        "customer_id" in line
        for line in plan_text.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_rollup_parallelism_scales_with_input_without_changing_session_config(
    spark, frame, configure
):
    configure(NO_BROADCAST)
    customers_df = frame("customer_id long, country string", (1, "Peru"))
    products_df = frame("product_id long, category string", (1, "Home"))
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    max_task_counts = []
    for row_count in (20_000, 120_000):
        lines_df = spark.range(row_count, numPartitions=2).selectExpr(
            "id DIV 2 AS order_id",
            "id % 5000 AS customer_id",
            "id % 70 AS product_id",
            "DATE '2024-05-01' AS order_date",
            "1.00 AS sales_amount",
        )
        sc.setLocalProperty("spark.jobGroup.id", f"rollup-{row_count}")
        totals = rows_of(
            sales_rollup(
                lines_df, customers_df, products_df, task_bytes=64 << 10
            ).where("detail_level = 0")
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert totals == [
            (0, None, None, None, row_count, row_count // 2, 5000, row_count)
        ]
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"rollup-{row_count}"))
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        max_task_counts.append(max(stage.numCompletedTasks for stage in stages))
    assert max_task_counts[1] > 2 * min(max_task_counts[0], 16)
    assert spark.conf.getAll == original_conf
