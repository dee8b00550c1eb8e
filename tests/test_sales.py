"""Tests for the sales fact table and sales trend aggregations."""

from decimal import Decimal

from tests.support import at, rows_of, sorted_column_values
from tillworks.operators import trends
from tillworks.operators.sales import (
    LINE_TYPES,
    union_sales,
    conform_history,
    sales_lines,
)
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, SALES_ARCHIVE

LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())


def line(customer, month, amount, product=1, order=1):
    return (
        order,
        customer,
        f"{month}-15",
        product,
        1,
        None,
        amount,
        int(month[:4]),
        int(month[5:]),
    )


def test_unknown_products_drop_lines_and_duplicate_products_fan_out(frame):
    orders = frame(ORDERS, (1, 7, "2023-01-05", "Cancelled", 0))
    items = frame(ORDER_ITEMS, (1, 1, 2, "1.50"), (1, 9, 1, "5"), (2, 1, 1, "5"))
    live_sales = sales_lines(
        orders, items, frame(PRODUCTS, (1, "Mug", "Home"), (1, "Cup", "Home"))
    )
    archive = frame(SALES_ARCHIVE, (1, 7, "2023-01-05", 1, 2, 1.5, 3.0, 2023, 1))
    assert (
        rows_of(union_sales(live_sales, archive))
        == [(1, 7, at("2023-01-05"), 1, 2, Decimal("1.5"), 3, 2023, 1)] * 3
    )


def test_conform_history_casts_overflow_and_nan_to_null(frame):
    archive = frame(
        SALES_ARCHIVE,
        (2**40, 1, "2020-01-01", 1, 2**31, float("nan"), 1e19, 1999, 13),
        (2**41, 1, "2020-01-01", 1, 3, 1.005, -2.675, 2020, 1),
    )
    assert rows_of(
        conform_history(archive),
        "order_id",
        "quantity",
        "unit_price",
        "sales_amount",
        "order_month",
    ) == [
        (2**40, None, None, None, 13),
        (2**41, 3, Decimal("1.01"), Decimal("-2.68"), 1),
    ]


def test_conform_history_casts_string_columns(frame):
    string_schema = ", ".join(f"{name} string" for name in LINE_TYPES)
    archive = frame(
        string_schema, ("1", "x", "2020-01-02", "3", "1.5", "2.5", "5", "2020", "1")
    )
    assert rows_of(conform_history(archive)) == [
        (1, None, at("2020-01-02"), 3, None, Decimal("2.5"), 5, 2020, 1)
    ]


def test_top_spenders_break_ties_by_lowest_id_and_include_null_id(frame):
    sales = frame(
        LINE_SCHEMA,
        *(line(customer, "2024-01", 10) for customer in (6, 5, 4, 3, 2, None)),
    )
    monthly_sales = trends.aggregate_top_spender_monthly_sales(
        sales, frame(PRODUCTS, (1, "Mug", "Home"))
    )
    assert sorted_column_values(trends.get_top_spenders(sales), "customer_id") == [
        2,
        3,
        4,
        5,
        None,
    ]
    assert sorted_column_values(monthly_sales, "customer_id") == [2, 3, 4, 5]


def test_top_spender_purchases_group_by_product_id_and_sort_by_amount_descending(frame):
    sales = frame(
        LINE_SCHEMA, line(1, "2024-01", 10, product=1), line(1, "2024-01", 7, product=2)
    )
    products = frame(
        PRODUCTS, (1, "Mug", "Home"), (2, "Mug", "Home"), (2, "Mug", "Home")
    )
    purchases = trends.top_spender_purchases(
        trends.aggregate_top_spender_monthly_sales(sales, products)
    )
    assert purchases.collect() == [
        (1, "2024-01", 2, "Mug", "Home", 14),
        (1, "2024-01", 1, "Mug", "Home", 10),
    ]


def test_growth_uses_previous_month_with_sales_and_is_null_for_zero_baseline(frame):
    sales = frame(
        LINE_SCHEMA,
        line(1, "2022-11", 0),
        line(1, "2023-02", 10),
        line(1, "2024-05", 10),
        line(1, "2024-05", 5),
    )
    columns = (
        "order_year",
        "orders_per_month",
        "previous_month_spent",
        "spending_growth_pct",
        "avg_order_value",
    )
    assert rows_of(trends.customer_monthly_trend(sales), *columns) == [
        (2022, 1, None, None, 0),
        (2023, 1, 0, None, 10),
        (2024, 1, 10, 50, Decimal("7.5")),
    ]


def test_monthly_and_yearly_growth_are_rounded_at_different_steps(frame):
    sales = frame(
        LINE_SCHEMA, line(1, "2021-03", "1000000.00"), line(1, "2024-03", "1123449.60")
    )
    products = frame(PRODUCTS, (1, "Mug", "Home"))
    monthly = trends.product_monthly_growth(sales, products)
    yearly = trends.top_spender_yoy(
        trends.aggregate_top_spender_monthly_sales(sales, products)
    )
    assert sorted_column_values(monthly, "month_over_month_growth_pct") == [
        Decimal("12.34"),
        None,
    ]
    assert sorted_column_values(yearly, "yoy_growth_percent") == [
        Decimal("12.35"),
        None,
    ]


def test_peak_months_use_order_date_and_trends_use_year_month_columns(frame):
    sales = frame(
        LINE_SCHEMA,
        (1, 1, "2020-05-01", 1, 1, None, 5, 1999, 13),
        line(1, "2020-06", 9),
    )
    assert trends.peak_sales_months(sales).collect() == [("2020-06", 9), ("2020-05", 5)]
    assert rows_of(
        trends.customer_monthly_trend(sales), "order_year", "order_month"
    ) == [(1999, 13), (2020, 6)]


def test_retention_rate_uses_current_year_customers_as_denominator(frame):
    buyers = {
        "2020-01": [1, 2, None],
        "2021-01": [1, 3, 4, None],
        "2022-01": [2],
        "2023-01": [None],
    }
    sales = frame(
        LINE_SCHEMA,
        *(
            line(customer, month, 1)
            for month, customers in buyers.items()
            for customer in customers
        ),
    )
    assert trends.yearly_retention(sales).collect() == [
        (2020, 2, 0, 0),
        (2021, 3, 1, Decimal("33.33")),
        (2022, 1, 0, 0),
        (2023, 0, 0, None),
    ]
