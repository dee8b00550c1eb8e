"""Tests for merging order changes, refreshing monthly partitions and rolling over the archive."""

import pytest

from tests.messy_shop import generate_messy_shop
from tests.support import (
    assert_matches_sql,
    data_file_mtimes,
    rows_of,
    sorted_column_values,
    write_shop,
)
from tillworks.plans import maintenance
from tillworks.queries import storage_sql
from tillworks.queries.shop import table
from tillworks.sources.schemas import (
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ARCHIVE,
)


def make_change_row(
    sequence_number, order_id, operation, customer_id=None, order_date=None, amount=None
):
    return (
        sequence_number,
        order_id,
        f"2025-07-{sequence_number:02d}",
        operation,
        customer_id,
        order_date,
        "New",
        amount,
    )


def test_merge_handles_out_of_order_and_replayed_batches(spark, frame, tmp_path):
    shop_data = generate_messy_shop(seed=3)
    shop = write_shop(tmp_path / "shop", **shop_data)
    path = str(tmp_path / "orders")
    maintenance.OrdersTable(spark, path).publish(table(spark, shop, "shop_orders"))
    for batch_index in (2, 0, 2, 1, 0):
        reopened_table = maintenance.OrdersTable(spark, path, compact_every=2)
        reopened_table.merge(
            frame(ORDER_CHANGES, *shop_data["order_changes"][batch_index::3])
        )
    assert_matches_sql(reopened_table.read(), shop, storage_sql.ORDERS_AFTER_CHANGES)


def test_late_arriving_update_does_not_restore_deleted_order(spark, frame, tmp_path):
    orders = maintenance.OrdersTable(spark, str(tmp_path), compact_every=1)
    orders.publish(
        frame(ORDERS, (1, 1, "2025-06-01", "New", 5), (None, 1, "2025-06-01", "New", 5))
    )
    orders.merge(frame(ORDER_CHANGES, make_change_row(2, 1, "D")))
    orders.merge(frame(ORDER_CHANGES, make_change_row(1, 1, "U", 1, "2025-06-01", 6)))
    assert sorted_column_values(orders.read(), "order_id") == [None]
    orders.merge(frame(ORDER_CHANGES, make_change_row(3, 1, "I", 1, "2025-06-01", 7)))
    assert rows_of(orders.read(), "order_id", "total_amount") == [(1, 7), (None, 5)]


def test_refresh_rewrites_only_changed_partitions(spark, frame, tmp_path):
    path = str(tmp_path)
    orders = frame(
        ORDERS, *((month, 1, f"2025-0{month}-10", "New", 10) for month in (1, 2, 3, 4))
    )
    initial_changes = frame(
        ORDER_CHANGES,
        make_change_row(1, 2, "U", 2, "2025-03-01", 5),
        make_change_row(2, 4, "U", 1, "2025-04-11", 10),
    )
    maintenance.store_monthly_spend(orders, path)
    unchanged_mtimes = data_file_mtimes(
        tmp_path / "year_month=2025-01"
    ) | data_file_mtimes(tmp_path / "year_month=2025-04")

    assert maintenance.refresh_monthly_spend(orders, initial_changes, path) == [
        "2025-02",
        "2025-03",
    ]
    refreshed_mtimes = data_file_mtimes(tmp_path)
    assert unchanged_mtimes and unchanged_mtimes.items() < refreshed_mtimes.items()
    assert maintenance.refresh_monthly_spend(orders, initial_changes, path) == []
    assert data_file_mtimes(tmp_path) == refreshed_mtimes

    new_changes = frame(
        ORDER_CHANGES, make_change_row(3, 2, "U", None, "2025-05-01", None)
    )
    all_changes = initial_changes.union(new_changes)
    assert maintenance.refresh_monthly_spend(
        orders, all_changes, path, new_changes=new_changes
    ) == ["2025-03", "2025-05"]
    assert rows_of(maintenance.read_monthly_spend(spark, path)) == [
        (1, "2025-01", 1, 10),
        (1, "2025-03", 1, 10),
        (1, "2025-04", 1, 10),
        (None, "2025-05", 1, 0),
    ]


def test_archive_rollover_is_idempotent(spark, frame, tmp_path):
    order_dates = {1: "2023-12-31 23:59:59", 2: "2024-01-01", 3: "2023-05-01", 4: None}
    orders = frame(
        ORDERS,
        *(
            (order_id, 1, order_date, "New", 1)
            for order_id, order_date in order_dates.items()
        ),
    )
    items_and_products = (
        frame(ORDER_ITEMS, *((order_id, 1, 2, 5) for order_id in (1, 2, 4))),
        frame(PRODUCTS, (1, "Mug", "Home")),
    )
    archive = frame(
        SALES_ARCHIVE,
        *(
            (order_id, 1, "2022-01-01", 1, 1, 3.0, 3.0, None, 1)
            for order_id in (1, 9, None)
        ),
    )

    def run_rollover(orders, archive, run_dir):
        paths = {
            "archive_path": str(tmp_path / run_dir / "archive"),
            "orders_path": str(tmp_path / run_dir / "orders"),
        }
        assert maintenance.roll_over_archive(
            orders, *items_and_products, archive, closed_year=2023, **paths
        ) == (3, 3)
        return spark.read.parquet(paths["orders_path"]), maintenance.read_archive(
            spark, paths["archive_path"]
        )

    run_rollover(orders, archive, "first run")
    first_outputs = run_rollover(orders, archive, "first run")
    for live_df, archived_df in (
        first_outputs,
        run_rollover(*first_outputs, "second run"),
    ):
        assert sorted_column_values(live_df, "order_id") == [2, 3, 4]
        lines = rows_of(archived_df, "order_id", "order_year", "sales_amount")
        assert lines == [(1, 2023, 10), (9, None, 3), (None, None, 3)]
    with pytest.raises(ValueError, match="must not replace"):
        run_rollover(*first_outputs, "first run")
