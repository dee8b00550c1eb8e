"""Tests for reconciling tables between two runs and for limiting shuffle and output size."""

import re

from tests.support import data_file_mtimes, executed_plan, rows_of, sorted_column_values
from tillworks.operators.sales import sales_lines
from tillworks.plans import migration
from tillworks.queries.shop import Workspace
from tillworks.sources.catalog import publish_table
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

ROW_SCHEMA = "id int, first string, second string"


def test_comparison_detects_duplicate_null_and_column_boundary_differences(
    spark, frame, tmp_path
):
    common_rows = [(1, "a", None), (2, "a", "b"), (None, None, None)]
    legacy_df = frame(
        ROW_SCHEMA,
        *common_rows,
        (2, "a", "b"),
        (2, "a", "b"),
        (3, "a", None),
        (4, "ab", "c"),
        (None, "x", "y"),
    )
    default_df = frame(
        ROW_SCHEMA, *common_rows, (3, None, "a"), (4, "a", "bc"), (None, "X", "y")
    )
    assert migration._compared(
        legacy_df, default_df, ["id"], str(tmp_path / "some"), "parquet"
    ) == (8, 6, 5, 3)
    assert rows_of(
        spark.read.parquet(str(tmp_path / "some")), "id", "run", "copies"
    ) == [
        (2, "legacy", 2),
        *((key, run, 1) for key in (3, 4, None) for run in ("default", "legacy")),
    ]
    assert migration._compared(
        legacy_df, legacy_df, ["id"], str(tmp_path / "none"), "parquet"
    ) == (8, 8, 0, 0)


def test_full_comparison_is_limited_to_changed_keys(frame):
    matching_rows = [
        (key, "a", "b", copies) for key in range(100) for copies in (1, -1)
    ]
    signed_counts_df = frame(
        f"{ROW_SCHEMA}, copies int", *matching_rows, (7, "a", "c", 1)
    )
    assert sorted_column_values(
        migration._filter_changed_keys(signed_counts_df, ["id"]), "id"
    ) == [7, 7, 7]


def test_sales_amount_is_computed_after_joins(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders = frame(ORDERS, (1, 1, "2025-01-01", "New", 10))
    items = frame(ORDER_ITEMS, (1, 7, 2, 5))
    lines = sales_lines(orders, items, frame(PRODUCTS, (7, "Mug", "Home")))
    assert sorted_column_values(lines, "sales_amount") == [10]
    assert not re.search("Join.*sales_amount", executed_plan(lines), re.DOTALL)


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, configure, tmp_path
):
    with Workspace(spark) as workspace:
        database = workspace.database("codecs")
        publish_table(spark.range(3), str(tmp_path / "usual"), database, "usual")
        configure({"spark.sql.parquet.compression.codec": "snappy"})
        publish_table(spark.range(3), str(tmp_path / "named"), database, "named")
    codecs = {
        (file.parent.name, file.suffixes[-2]) for file in data_file_mtimes(tmp_path)
    }
    assert codecs == {("usual", ".zstd"), ("named", ".snappy")}
