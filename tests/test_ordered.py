"""Tests that block-wise windows match native window functions and distribute a hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from tillworks.core.ordered import exact_median, with_running_aggregates, with_previous
from tillworks.operators.timeline import aggregate_as_of


@pytest.fixture(autouse=True)
def many_blocks(configure):
    """Disable partition coalescing so that small tables span multiple blocks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture
def rows(frame):
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "a", "b", None]
    values = [None, None, *range(-5, 20)]
    records = (
        (rng.choice(keys), position, rng.choice(values)) for position in range(300)
    )
    return frame("key string, position int, value int", *records)


@pytest.mark.parametrize("blocks", ["1", "7", "60"])
@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregates(rows, configure, blocks, aggregate):
    configure({"spark.sql.shuffle.partitions": blocks})
    expected_df = rows.withColumn(
        "value", aggregate("value").over(Window.partitionBy("key").orderBy("position"))
    )
    assert rows_of(
        with_running_aggregates(
            rows, {"value": aggregate}, keys=["key"], order=["position"]
        )
    ) == rows_of(expected_df)


def test_with_previous_matches_lag_across_blocks(rows):
    actual_df = with_previous(rows, keys=["key"], order=["position"], carry=["value"])
    lagged_value = F.lag("value").over(Window.partitionBy("key").orderBy("position"))
    assert rows_of(actual_df, "position", "previous.value") == rows_of(
        rows, "position", lagged_value
    )


def test_running_total_without_partition_keys(rows):
    order_by = [F.desc("key"), "position"]
    expected_df = rows.withColumn(
        "value", F.sum("value").over(Window.orderBy(*order_by))
    )
    assert rows_of(
        with_running_aggregates(rows, {"value": F.sum}, order=order_by)
    ) == rows_of(expected_df)


def test_median_is_exact_for_dispersed_clustered_and_tied_values(frame):
    rng = random.Random(1)
    samplers = (
        lambda: rng.expovariate(0.1),
        lambda: 100 + rng.random() / 10,
        lambda: float(rng.randrange(2)),
    )
    records = [
        (key or None, samplers[key % 3]())
        for key in range(40)
        for _ in range(key // 2 + 1)
    ]
    df = frame("key int, value double", *records)
    expected_df = df.groupBy("key").agg(F.count("*"), F.median("value"))
    assert_same_rows(
        exact_median(df, ["key"], "value").collect(), expected_df.collect()
    )


@pytest.mark.parametrize(("inclusive", "seen"), [(True, 20_000), (False, None)])
def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, inclusive, seen
):
    events_df = spark.range(20_000).selectExpr(
        "id", "1 AS customer_id", "TIMESTAMP_NTZ '2025-06-01' AS at"
    )
    as_of_df = aggregate_as_of(
        events_df,
        events_df.withColumn("events", F.lit(1)),
        {"events": F.sum},
        inclusive=inclusive,
    )
    partition_counts = (
        as_of_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "events")
        .count()
        .collect()
    )
    assert {row.events for row in partition_counts} == {seen}
    assert (
        sum(row["count"] for row in partition_counts)
        == 20_000
        > 4 * max(row["count"] for row in partition_counts)
    )
