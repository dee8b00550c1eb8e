"""Tests for cleaning, quarantine and the data quality gate. All names and contact details are synthetic."""

from decimal import Decimal

import pytest

from tests.support import RUN_DATE, rows_of, sorted_column_values
from tillworks.functions.text import LENIENT_EMAIL_PATTERN
from tillworks.operators import cleaning
from tillworks.operators.quality import DataQualityError, enforce_quality
from tillworks.sources.schemas import CUSTOMERS, ORDERS


@pytest.fixture
def customers(frame):
    emails = {
        1: "a@b.c",
        2: "a@bcd",
        3: "a@b@c",
        4: "a@bc",
        5: None,
        6: "",
        None: "a@b.c",
    }
    return frame(
        CUSTOMERS,
        *({"customer_id": key, "email": email} for key, email in emails.items())
    )


def test_only_strict_email_pattern_requires_dot(customers):
    lenient_df = cleaning.clean_customers(
        customers, email_pattern=LENIENT_EMAIL_PATTERN
    )
    assert sorted_column_values(cleaning.clean_customers(customers), "customer_id") == [
        1
    ]
    assert sorted_column_values(lenient_df, "customer_id") == [1, 2, 3]


def test_rejected_customers_get_first_matching_reason(customers):
    assert rows_of(
        cleaning.get_rejected_customers(customers),
        "customer_id",
        "reason",
        "lenient_accepts",
    ) == [
        (2, "bad_email", True),
        (3, "bad_email", True),
        (4, "bad_email", False),
        (5, "missing_email", False),
        (6, "bad_email", False),
        (None, "missing_id", False),
    ]


def test_customers_are_deduplicated_after_normalization(frame):
    base = {
        "customer_id": 1,
        "first_name": "Ana",
        "email": "é@b.c",
        "phone": "99901",
        "zip_code": 42,
    }
    dirty = {**base, "first_name": " Ana ", "email": " É@B.C ", "phone": "(999) 0-1"}
    clean_df = cleaning.clean_customers(
        frame(CUSTOMERS, base, dirty, {**base, "first_name": "\tAna", "phone": "n/a"})
    )
    assert rows_of(clean_df, "first_name", "email", "phone", "zip_code") == [
        ("\tAna", "é@b.c", "", "42"),
        ("Ana", "é@b.c", "99901", "42"),
    ]


def test_amounts_are_validated_before_rounding(frame, customers):
    amounts = ["0", "-1", "0.004", "0.005", "1000000000", None]
    orders = frame(
        ORDERS,
        *((i, 1, "2025-01-01", "New", amount) for i, amount in enumerate(amounts))
    )
    assert rows_of(
        cleaning.clean_orders(orders, customers, as_of=RUN_DATE),
        "order_id",
        "total_amount",
    ) == [
        (2, Decimal("0.00")),
        (3, Decimal("0.01")),
        (4, None),
    ]


def test_every_order_is_either_valid_or_rejected(frame, customers):
    orders = frame(
        ORDERS,
        (1, 1, "2025-06-30 00:00", "New", 5),
        (2, 1, "2025-06-30 09:00", "New", 5),
        (3, 2, "2025-01-01", "New", 5),
        (4, 99, "2025-01-01", "New", 5),
        (5, 99, None, "New", None),
        (6, None, None, "New", 0),
        (None, None, None, "New", 0),
    )
    duplicated_df = customers.union(customers)
    valid_df = cleaning.clean_orders(
        orders, cleaning.filter_valid_customers(duplicated_df), as_of=RUN_DATE
    )
    assert sorted_column_values(valid_df, "order_id") == [1]
    assert rows_of(
        cleaning.get_rejected_orders(orders, duplicated_df, as_of=RUN_DATE),
        "order_id",
        "reason",
    ) == [
        (2, "bad_date"),
        (3, "rejected_customer"),
        (4, "unknown_customer"),
        (5, "bad_amount"),
        (6, "missing_customer_id"),
        (None, "missing_order_id"),
    ]


def test_quality_gate_returns_row_count_and_allows_duplicate_keys(frame):
    assert enforce_quality(frame("id int", (1,), (1,)), "things", "id") == 2
    assert enforce_quality(frame("id int", (None,)), "things") == 1


def test_quality_gate_error_reports_table_and_failed_check(frame):
    with pytest.raises(DataQualityError, match="things is empty"):
        enforce_quality(frame("id int"), "things", "id")
    with pytest.raises(DataQualityError, match="things has 2 rows with a null id"):
        enforce_quality(frame("id int", (None,), (None,), (1,)), "things", "id")
