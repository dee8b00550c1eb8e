"""Check that sketch estimates stay within their error bounds, including when the input exceeds sketch capacity."""

from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.messy_shop import generate_messy_shop
from tests.support import run_sql, write_shop
from tillworks.operators import sketches
from tillworks.queries import estimates


@pytest.fixture(scope="module", params=["sample", "messy"])
def shop(request, spark, sample, tmp_path_factory):
    if request.param == "sample":
        return sample("sf0.1")
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_shop(seed=5))


def test_approx_active_customers(spark, shop):
    _, rows = run_sql(
        shop,
        """
        SELECT happened::DATE, list(customer_id) FROM (
            SELECT customer_id, login_date AS happened FROM login_history
            UNION SELECT customer_id, used_at FROM usage_history UNION SELECT customer_id, order_date FROM shop_orders
        ) WHERE customer_id IS NOT NULL AND happened IS NOT NULL GROUP BY ALL
        """,
    )
    active_by_day = dict(rows)
    result = estimates.approx_active_customers(spark, shop).collect()
    assert sorted(row.activity_day for row in result) == sorted(active_by_day)
    for day, *estimated in result:
        expected = [
            len(
                set().union(
                    *(active_by_day.get(day - timedelta(lag), ()) for lag in range(n))
                )
            )
            for n in (1, 7, 30)
        ]
        assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_order_value_quantiles(spark, shop):
    _, rows = run_sql(
        shop,
        """
        SELECT coalesce(period, 'all'), list(total_amount)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS period FROM shop_orders)
        WHERE period IS NOT NULL AND total_amount > 0 GROUP BY ROLLUP (period)
        """,
    )
    amounts_by_period = dict(rows)
    result = estimates.approx_order_value_quantiles(spark, shop).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(amounts)) for period, amounts in amounts_by_period.items()
    )
    for row in result:
        for name, quantile in sketches.QUANTILES.items():
            min_rank = 1 + sum(
                amount < row[name] for amount in amounts_by_period[row.year_month]
            )
            max_rank = sum(
                amount <= row[name] for amount in amounts_by_period[row.year_month]
            )
            tolerance = 0.001 * row.order_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.order_rows
                <= max_rank + tolerance
            )


def test_heavy_hitter_ip_addresses(spark, shop):
    _, heavy_hitters = run_sql(
        shop,
        """
        SELECT ip_address, count(*), count(DISTINCT customer_id) FROM login_history
        WHERE NOT succeeded AND ip_address IS NOT NULL GROUP BY ip_address
        QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
        """,
    )
    expected = [
        (ip, failures, pytest.approx(customers, rel=0.05, abs=2))
        for ip, failures, customers in sorted(heavy_hitters)
    ]
    assert sorted(estimates.heavy_login_addresses(spark, shop).collect()) == expected


def test_approx_campaign_overlap(spark, shop):
    _, rows = run_sql(
        shop,
        """
        SELECT campaign_id, list(customer_id) FROM campaign_responses
        WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL AND len(interactions) > 0 GROUP BY ALL
        """,
    )
    audiences = {campaign: set(customers) for campaign, customers in rows}
    result = sorted(estimates.approx_campaign_overlap(spark, shop).collect())
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in result:
        union_size = len(audiences[a] | audiences[b])
        assert union_estimate == pytest.approx(union_size, rel=0.05, abs=2)
        assert intersection_estimate == pytest.approx(
            len(audiences[a] & audiences[b]), rel=0.05, abs=max(2, union_size / 100)
        )


def test_campaign_overlap_when_audiences_exceed_sketch_capacity(spark):
    interactions = F.expr(
        "array(struct(localtimestamp() AS occurred_at)) AS interactions"
    )
    audience_a, audience_b = (
        spark.range(start, start + 600_000).select(
            F.col("id").alias("customer_id"), F.lit(name).alias("campaign_id")
        )
        for name, start in (("A", 0), ("B", 400_000))
    )
    overlap = sketches.estimate_campaign_overlap(
        audience_a.union(audience_b).select("*", interactions)
    ).first()
    assert overlap[2:] == pytest.approx((1_000_000, 200_000), abs=10_000)


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark):
    event_time = F.expr("TIMESTAMP_NTZ '2025-06-01' + make_dt_interval(id DIV 100000)")
    activity = spark.range(500_000).select(
        F.col("id").alias("customer_id"),
        *(event_time.alias(name) for name in ("login_date", "used_at", "order_date")),
    )
    daily_sketches = sketches.build_daily_activity_sketches(
        activity, activity, activity
    )
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    three_day_estimate = sketches.estimate_active_customers(
        daily_sketches, date(2025, 6, 2), date(2025, 6, 4)
    )
    assert three_day_estimate.first()[0] == pytest.approx(300_000, rel=0.05)
