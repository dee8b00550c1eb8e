"""Tests that models recover known signals from small datasets with edge cases. All text and addresses are synthetic."""

import math
import random
from datetime import date, timedelta

import pytest

from tests.messy_shop import generate_messy_shop
from tests.support import assert_same_rows, rows_of, write_shop
from tillworks.models.fraud import build_review_features
from tillworks.queries import predictions
from tillworks.queries.shop import tables

EDGE_CASE_ORDERS = [
    {},
    {},
    (None, None, "2025-01-01", "New", 5),
    (9001, 0, None, "New", 5),
]


def make_recurring_orders(customer, interval_days, end_date, amount=10):
    order_dates = (
        end_date - timedelta(interval_days * step)
        for step in range(700 // interval_days)
    )
    return [
        (customer * 10_000 + index, customer, str(day), "New", amount)
        for index, day in enumerate(order_dates)
    ]


def test_long_inactive_customers_are_predicted_to_churn(spark, tmp_path):
    last_order_dates = {
        customer: date(2024, 3, 1) if customer % 2 else date(2025, 6, 20)
        for customer in range(30)
    }
    orders = [
        row
        for customer, end_date in last_order_dates.items()
        for row in make_recurring_orders(customer, 20 + customer, end_date)
    ]
    result = predictions.churn_model(
        spark, write_shop(tmp_path, shop_orders=orders + EDGE_CASE_ORDERS)
    )
    outcomes = [
        (customer, lapsed, round(probability))
        for customer, lapsed, probability in rows_of(result)
    ]
    assert outcomes == [
        (customer, customer % 2 == 1, customer % 2) for customer in range(30)
    ]


def test_spend_forecast_extrapolates_constant_purchase_rate(spark, tmp_path):
    orders = [
        row
        for customer in range(6)
        for row in make_recurring_orders(
            customer, customer + 1, date(2025, 6, 29), amount=50 + 10 * customer
        )
    ]
    ignored_orders = [
        orders[200],
        (9002, 1, "2025-03-01", "New", 10**9),
        (9003, 2, "2025-03-01", "New", -500),
    ]
    result = predictions.customer_spend_forecast(
        spark,
        write_shop(tmp_path, shop_orders=orders + ignored_orders + EDGE_CASE_ORDERS),
    )
    expected = [90 / (customer + 1) * (50 + 10 * customer) for customer in range(6)]
    assert [row[-1] for row in rows_of(result)] == pytest.approx(expected, rel=0.1)


def test_clustering_recovers_five_customer_segments(spark, tmp_path):
    rng = random.Random(0)
    recency_days = [400, 3, 90, 20, 1]
    orders = [
        (
            customer * 100 + index,
            customer,
            str(date(2025, 6, 30) - timedelta(recency_days[segment])),
            "New",
            amount,
        )
        for customer, segment in ((customer, customer % 5) for customer in range(60))
        for index, amount in enumerate(rng.choices([19, 20, 21], k=3**segment))
    ]
    result = predictions.customer_clusters(
        spark, write_shop(tmp_path, shop_orders=orders + EDGE_CASE_ORDERS)
    )
    assert rows_of(result, "customer_id", "cluster_id") == [
        (customer, customer % 5) for customer in range(60)
    ]


def test_tickets_are_classified_by_description_only(spark, tmp_path):
    def make_ticket(ticket_id, opened_at, category, description):
        return (
            ticket_id,
            1,
            opened_at,
            {"category": category, "description": description},
            None,
        )

    train_date = "2025-01-01"
    holdout_date = "2025-05-01"
    tickets = [
        make_ticket("a", train_date, "Billing", "wrong invoice"),
        make_ticket("b", train_date, "Billing", "invoice twice"),
        make_ticket("c", train_date, "Delivery", "parcel lost"),
        make_ticket("mislabelled", holdout_date, "Unseen", "My PARCEL?"),
        make_ticket("long", holdout_date, None, ". " * 50_000 + "parcel"),
        make_ticket("unlabelled", train_date, None, "parcel"),
        make_ticket("unlabelled", holdout_date, None, None),
        make_ticket(None, holdout_date, None, "parcel"),
        ("wordless", 1, holdout_date, None, None),
    ]
    assert rows_of(
        predictions.ticket_category_model(
            spark, write_shop(tmp_path, support_tickets=tickets)
        )
    ) == [
        ("long", None, "Delivery"),
        ("mislabelled", "Unseen", "Delivery"),
        ("unlabelled", None, "Delivery"),
        ("wordless", None, "Billing"),
    ]


def test_fraud_features_match_reference_implementation(spark, tmp_path):
    shop_data = generate_messy_shop(seed=8)
    expected = []
    for review_id, customer, reviewed_at, _ in shop_data["fraud_reviews"]:
        logins, orders = (
            [
                row
                for row in shop_data[name]
                if row[1] == customer and row[2] and row[2] < reviewed_at
            ]
            for name in ("login_history", "shop_orders")
        )
        week_ago, month_ago = reviewed_at - timedelta(7), reviewed_at - timedelta(30)
        known_ips = {None, *(row[3] for row in logins if row[2] < month_ago)}
        raw_features = (
            sum(row[2] >= week_ago and row[5] is False for row in logins),
            len({row[3] for row in logins} - known_ips),
            sum(max(float(row[4] or 0), 0) for row in orders if row[2] >= month_ago),
        )
        expected.append((review_id, *map(math.log1p, raw_features)))
    inputs = tables(
        spark,
        write_shop(tmp_path, **shop_data),
        "fraud_reviews",
        "login_history",
        "shop_orders",
    )
    features = rows_of(
        build_review_features(*inputs),
        "review_id",
        "failures_7d",
        "new_addresses_30d",
        "spend_30d",
    )
    assert_same_rows(features, expected)
