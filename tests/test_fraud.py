"""Tests for the fraud rule and historical fraud signals. IP addresses use ranges reserved for documentation."""

from datetime import date, timedelta

from tests.support import RUN_DATE, rows_of, sorted_column_values
from tillworks.operators.fraud import (
    FraudRule,
    find_high_risk_customers,
    high_risk_orders,
    suspicious_logins,
)
from tillworks.operators.fraud_history import (
    find_flagged_periods,
    order_login_context,
    compute_signals_before_reviews,
)
from tillworks.sources.schemas import FRAUD_REVIEWS, LOGINS, ORDERS

STRING_LOGIN_SCHEMA = "customer_id string, login_date string, ip_address string"
STRING_ORDER_SCHEMA = (
    "customer_id string, order_date string, order_id string, total_amount double"
)


def make_ip_addresses(count):
    return [f"192.0.2.{i}" for i in range(count)]


def make_login_rows(day, **ips_by_customer):
    return [(name, day, ip) for name, ips in ips_by_customer.items() for ip in ips]


def order_rows(day, **amounts_by_customer):
    return [
        (name, day, "order", amount)
        for name, amounts in amounts_by_customer.items()
        for amount in amounts
    ]


def test_logins_are_suspicious_only_above_threshold(frame):
    rows = make_login_rows(
        "2025-06-20",
        three=[*make_ip_addresses(3), None],
        four=make_ip_addresses(4),
        ten=make_ip_addresses(1) * 10,
        eleven=[None] * 11,
    )
    assert rows_of(
        suspicious_logins(frame(STRING_LOGIN_SCHEMA, *rows), as_of=RUN_DATE)
    ) == [("eleven", 0, 11), ("four", 4, 4)]


def test_orders_are_high_risk_only_above_threshold(frame):
    orders = frame(
        STRING_ORDER_SCHEMA,
        *order_rows(
            "2025-06-20", at=[5000.0], over=[5000.01], five=[1.0] * 5, six=[None] * 6
        ),
    )
    assert sorted_column_values(
        high_risk_orders(orders, as_of=RUN_DATE), "customer_id"
    ) == ["over", "six"]
    custom_rule = FraudRule(spend_limit=4999, order_limit=6)
    assert sorted_column_values(
        high_risk_orders(orders, as_of=RUN_DATE, rule=custom_rule), "customer_id"
    ) == ["at", "over"]


def test_fraud_flag_requires_login_and_order_signals_and_non_null_customer_id(frame):
    day = str(date.today() - timedelta(10))
    logins = make_login_rows(
        day,
        both=make_ip_addresses(4),
        roaming=make_ip_addresses(4),
        lavish=make_ip_addresses(1),
    )
    orders = order_rows(
        day, both=[6000.0], roaming=[100.0], lavish=[6000.0], offline=[2000.0]
    )
    logins += [(None, day, ip) for ip in make_ip_addresses(4)]
    orders += [(None, day, "order", 6000.0)]
    assert rows_of(
        find_high_risk_customers(
            frame(STRING_LOGIN_SCHEMA, *logins), frame(STRING_ORDER_SCHEMA, *orders)
        )
    ) == [("both",)]


def test_flagged_period_ends_on_refund_or_when_activity_leaves_lookback_window(frame):
    days = ("2025-03-01", "2025-03-20")
    logins = frame(
        LOGINS,
        *((1, 1, day, ip, None, True) for day in days for ip in make_ip_addresses(4)),
    )
    orders = frame(
        ORDERS,
        (1, 1, "2025-03-05", "New", 6000),
        (2, 1, "2025-03-10", "New", -2000),
        (3, 1, "2025-03-12", "New", 2000),
    )
    assert rows_of(
        find_flagged_periods(logins, orders, date(2025, 3, 7), RUN_DATE)
    ) == [
        (1, date(2025, 3, 7), date(2025, 3, 9), 3),
        (1, date(2025, 3, 12), date(2025, 4, 4), 24),
    ]


def test_review_signals_use_exact_30_day_lookback(frame):
    timestamps = [
        "2025-05-01 11:59:59.999999",
        "2025-05-01 12:00",
        "2025-05-31 11:59:59.999999",
        "2025-05-31 12:00",
    ]
    logins = frame(
        LOGINS,
        *(
            (1, 1, ts, ip, None, True)
            for ts, ip in zip(timestamps, make_ip_addresses(4))
        ),
    )
    orders = frame(
        ORDERS, *((i, 1, ts, "New", 10**i) for i, ts in enumerate(timestamps))
    )
    reviews = frame(
        FRAUD_REVIEWS,
        (1, 1, "2025-05-31 12:00", True),
        (2, 2, "2025-05-31 12:00", False),
    )
    signals = compute_signals_before_reviews(reviews, logins, orders)
    assert rows_of(
        signals,
        "review_id",
        "unique_ips",
        "total_attempts",
        "order_count",
        "total_spent",
    ) == [
        (1, 2, 2, 2, 110),
        (2, 0, 0, 0, 0),
    ]


def test_order_matches_latest_successful_login_in_preceding_24_hours(frame):
    logins = frame(
        LOGINS,
        (1, 1, "2025-06-01 10:00", None, "phone", True),
        (2, 1, "2025-06-01 10:00", None, "laptop", True),
        (3, 1, "2025-06-01 10:00", None, "laptop", False),
        (3, 1, "2025-06-01 10:00", None, "laptop", False),
        (4, 1, "2025-06-05 10:00", None, "laptop", True),
    )
    timestamps = ["2025-06-02 10:00", "2025-06-02 10:00:00.000001", "2025-06-05 10:00"]
    orders = frame(ORDERS, *((i, 1, ts, "New", 1) for i, ts in enumerate(timestamps)))
    assert rows_of(
        order_login_context(orders, logins),
        "order_id",
        "login_id",
        "new_device",
        "failed_attempts",
    ) == [
        (0, 2, True, 1),
        (1, None, None, 0),
        (2, 4, False, 0),
    ]
