"""Tests for top customer rankings, the churn rule and segmentation. All customer data is synthetic."""

from datetime import date, timedelta

import pytest

from tests.support import RUN_DATE, rows_of, sorted_column_values
from tillworks.operators.churn import churn_risk, churn_rule_backtest, order_cadence
from tillworks.operators.customers import (
    aggregate_customer_spend,
    get_top_customers_by_country,
    top_customers_matching_country,
)
from tillworks.operators.segments import customer_segments, rfm_scores
from tillworks.sources.schemas import CUSTOMERS, ORDERS


def test_top_customers_accepts_minimal_schema_with_string_ids_and_dates(frame):
    orders = frame(
        "order_id string, customer_id string, order_date string, total_amount double",
        ("o1", "nobody", "2024-06-01", 100.0),
        ("o2", "ana", "2025-03-01", 150.0),
        ("o3", "bo", "2025-01-01", 2040.0),
    )
    customers = frame(
        "customer_id string, first_name string, last_name string, email string, country string",
        ("ana", "Ana", "Lee", "ana@shop.example", "United Isles"),
        ("bo", "Bo", None, "bo@shop.example", "United Isles"),
    )
    top_customers = get_top_customers_by_country(
        orders, customers, as_of=date(2025, 6, 1)
    )
    assert rows_of(
        top_customers, "spending_rank", "customer_id", "full_name", "total_spent"
    ) == [
        (1, "bo", None, 2040.0),
        (2, "ana", "Ana Lee", 150.0),
    ]


def test_lookback_window_starts_at_midnight_and_has_no_upper_bound(frame):
    timestamps = ["2024-06-29 23:59:59.999999", "2024-06-30 00:00", "2030-01-01", None]
    orders = frame(ORDERS, *((i, i, ts, "New", 1) for i, ts in enumerate(timestamps)))
    assert sorted_column_values(
        aggregate_customer_spend(orders, as_of=RUN_DATE), "customer_id"
    ) == [1, 2]


def test_run_date_defaults_to_today(frame):
    orders = frame(
        ORDERS,
        *(
            (age, age, str(date.today() - timedelta(age)), "New", 1)
            for age in (10, 400)
        ),
    )
    assert sorted_column_values(aggregate_customer_spend(orders), "customer_id") == [10]


def test_ranking_includes_ties_at_cutoff_and_null_country(frame):
    spend = {1: 30, 2: 20, 3: 20, 4: 10, 5: 1, 6: 1}
    countries = {
        1: "United Isles",
        2: "United Isles",
        3: "United Isles",
        4: "United Isles",
        5: None,
        6: "Unitedia",
    }
    orders = frame(
        ORDERS,
        *((key, key, "2025-06-01", "New", amount) for key, amount in spend.items()),
    )
    customers = frame(
        CUSTOMERS,
        *({"customer_id": key, "country": name} for key, name in countries.items()),
    )
    all_countries_df = get_top_customers_by_country(
        orders, customers, as_of=RUN_DATE, places=2
    )
    matching_country_df = top_customers_matching_country(
        orders, customers, as_of=RUN_DATE, places=2
    )
    assert rows_of(all_countries_df, "customer_id", "spending_rank") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (5, 1),
        (6, 1),
    ]
    assert rows_of(matching_country_df, "customer_id", "spending_rank") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


@pytest.mark.parametrize("date_type", ["string", "date"])
@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2024, 4, 30), [("brief", 111, 9.0)]),
        (date(2024, 5, 1), [("brief", 112, 9.0), ("monthly", 61, 30.0)]),
    ],
)
def test_churn_risk_requires_inactivity_to_exceed_twice_average_order_gap(
    frame, date_type, as_of, expected
):
    order_dates = {
        "monthly": ["2024-01-01", "2024-02-01", "2024-03-01"],
        "once": ["2024-01-01"],
        "brief": ["2024-01-01", "2024-01-10"],
    }
    rows = (
        (f"{name} {day}", name, day)
        for name, days in order_dates.items()
        for day in days
    )
    churn_df = churn_risk(
        frame(f"order_id string, customer_id string, order_date {date_type}", *rows),
        as_of=as_of,
    )
    assert (
        churn_df.select(
            "customer_id", "days_since_last_purchase", "avg_order_gap"
        ).collect()
        == expected
    )


def test_order_gaps_use_calendar_days_and_null_dates_only_affect_order_count(frame):
    orders = frame(
        ORDERS,
        (1, 1, "2025-06-29 01:00", "New", 1),
        (2, 1, "2025-06-29 23:00", "New", 1),
        (3, 1, None, "New", 1),
        (None, None, "2025-06-27 23:59", "New", 1),
        (4, None, "2025-06-28 00:00", "New", 1),
    )
    cadence = order_cadence(orders, as_of=RUN_DATE)
    assert rows_of(cadence, "customer_id", "total_orders", "avg_order_gap") == [
        (1, 3, 0.0),
        (None, 1, 1.0),
    ]
    assert sorted_column_values(churn_risk(orders, as_of=RUN_DATE), "customer_id") == [
        1
    ]


def test_backtest_requires_month_start_dates(frame):
    with pytest.raises(ValueError, match="first days"):
        churn_rule_backtest(frame(ORDERS), date(2024, 1, 15), date(2024, 3, 1))


def test_segments_require_both_line_count_and_spend_thresholds(frame):
    cases = [
        (4, "1000", "Occasional Buyer"),
        (5, "499.99", "Occasional Buyer"),
        (5, "500", "Regular Customer"),
        (9, "1000", "Regular Customer"),
        (10, "999.99", "Regular Customer"),
        (10, "1000", "High-Value Customer"),
        (10, None, "Occasional Buyer"),
    ]
    line_items = frame(
        "customer_id int, sales_amount decimal(21,2), order_date timestamp_ntz",
        *(
            (key, None if i else spend, None)
            for key, (count, spend, _) in enumerate(cases)
            for i in range(count)
        ),
    )
    expected = [(key, segment) for key, (_, _, segment) in enumerate(cases)]
    assert (
        rows_of(customer_segments(line_items), "customer_id", "customer_segment")
        == expected
    )


def test_rfm_scores_tie_equal_values_and_distinguish_close_values(frame):
    amounts = ["1000.0001", "1000.0001", "1000.0002", "1000.0003", "9000"]
    orders = frame(
        ORDERS,
        *(
            (key, key, f"2025-06-0{key + 1}", "New", amount)
            for key, amount in enumerate(amounts)
        ),
    )
    scores = rows_of(
        rfm_scores(orders, as_of=RUN_DATE),
        "recency_score",
        "frequency_score",
        "spend_score",
    )
    assert scores == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 4), (5, 1, 5)]
