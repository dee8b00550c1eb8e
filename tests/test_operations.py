"""Tests for job options, migration, erasure, model persistence and maintenance. All personal data is synthetic."""

import json

import pytest

from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    data_file_mtimes,
    rows_of,
    sorted_column_values,
    write_shop,
)
from tillworks import cli
from tillworks.operators.cleaning import get_rejected_orders
from tillworks.plans import maintenance, people
from tillworks.plans.migration import Databases, compare_migration
from tillworks.plans.scoring import MODELS
from tillworks.queries import jobs, storage_sql
from tillworks.queries.shop import Workspace
from tillworks.sources.catalog import publish_table, read_table
from tillworks.sources.legacy import LEGACY_REPORTS, LEGACY_TABLES
from tillworks.sources.schemas import CUSTOMERS, INPUT_TABLES, ORDERS


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses its JSON output."""

    def run_command(*args, **options):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def two_customers(tmp_path):
    """Write a shop dataset whose second customer passes only the lenient email rule."""
    return write_shop(
        tmp_path / "shop",
        shop_customers=[
            {"customer_id": 1, "email": "a@b.c"},
            {"customer_id": 2, "email": "a@bcd"},
        ],
        shop_orders=[(number, number, "2025-01-01", "New", 5) for number in (1, 2)],
        order_items=[(1, 7, 1, 5), (2, 7, 1, 5)],
        products=[(7, "Mug", "Home")],
    )


def test_prepare_tables_applies_email_rule_legacy_names_format_and_mode(
    spark, run, two_customers, tmp_path
):
    locations = {
        "data_dir": two_customers,
        "target_path": tmp_path,
        "input_db": "options_raw",
        "output_db": "options_out",
    }
    options = {"email_rule": "lenient", "format": "orc", "mode": "append"}
    for _ in range(2):
        counts = run("prepare_tables_job", "--legacy-names", **options, **locations)
    assert counts.keys() == {LEGACY_TABLES.get(name, name) for name in INPUT_TABLES}
    assert sorted_column_values(
        read_table(spark, "options_out", "orders"), "customer_id"
    ) == [1, 1, 2, 2]
    assert {
        file.suffix for file in data_file_mtimes(tmp_path / "prepare_tables_job")
    } == {".orc"}


def test_fraud_screening_job_applies_threshold_options(run, sample, tmp_path):
    locations = {
        "data_dir": sample("sf0.001"),
        "target_path": tmp_path,
        "input_db": "limits_raw",
        "output_db": "limits",
    }
    default_counts = run("fraud_screening_job", run_date=RUN_DATE, **locations)
    strict_counts = run(
        "fraud_screening_job",
        run_date=RUN_DATE,
        fraud_attempt_limit=0,
        fraud_spend_limit="0.5",
        **locations,
    )
    assert strict_counts["fraud_screening_job"] > default_counts["fraud_screening_job"]


def test_migration_publishes_legacy_and_default_outputs_with_differences(
    spark, two_customers, tmp_path
):
    workspace = Workspace(spark)
    legacy_dbs, default_dbs = (
        Databases(*map(workspace.database, Databases._fields)) for _ in range(2)
    )
    args = (
        str(tmp_path),
        workspace.raw_database(two_customers, *INPUT_TABLES),
        legacy_dbs,
        default_dbs,
        RUN_DATE,
    )
    differences = compare_migration(spark, *args)
    assert differences == compare_migration(spark, *args)
    assert (differences["orders"], differences["peak_sales_months"]) == (
        (2, 1, 1, 0),
        (1, 1, 1, 1),
    )
    reports = {
        table.name.removeprefix("sales_trends_job_")
        for table in spark.catalog.listTables(legacy_dbs.results)
    }
    assert reports == {*LEGACY_REPORTS.values(), "customer_segments"}
    unmatched_df = spark.read.parquet(
        str(tmp_path / "differences" / "peak_sales_months")
    )
    assert rows_of(unmatched_df, "run", "monthly_product_sales", "copies") == [
        ("default", 5, 1),
        ("legacy", 10, 1),
    ]


def test_interrupted_erasure_resumes_with_same_counts_and_purges_customer_ids(
    spark, frame, tmp_path, monkeypatch
):
    database = Workspace(spark).database("erasure")
    erasure_requests = frame("customer_id bigint", (7,), (7,), (None,), (99,))
    orders = frame(
        ORDERS, *((1, customer, None, "New", 5) for customer in (7, 7, 8, None))
    )
    for name in ("shop_orders", "visits", "visits"):
        publish_table(
            orders,
            str(tmp_path / name),
            database,
            name,
            partition_by=["status"] * (name == "visits"),
        )

    def publish_or_fail(df, *, table, **kwargs):
        if table == "visits":
            raise RuntimeError("stopped")
        return publish_table(df, table=table, **kwargs)

    args = (spark, database, erasure_requests, str(tmp_path / "journal"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(people, "publish_table", publish_or_fail)
        people.erase_customers(*args)
    assert people.erase_customers(*args) == {"shop_orders": (0, 2), "visits": (2, 0)}

    file_mtimes = data_file_mtimes(tmp_path)
    assert set(
        sorted_column_values(
            spark.read.schema("customer_id bigint").parquet(*map(str, file_mtimes)),
            "customer_id",
        )
    ) == {8, None}
    assert (
        sorted_column_values(read_table(spark, database, "shop_orders"), "total_amount")
        == [5] * 4
    )
    assert rows_of(read_table(spark, database, "visits"), "customer_id", "status") == [
        (8, "New"),
        (None, "New"),
    ]
    people.erase_customers(*args)
    assert all(
        data_file_mtimes(tmp_path / name).items() <= file_mtimes.items()
        for name in ("shop_orders", "visits")
    )


def test_erasure_handles_managed_table_with_legacy_column_name(spark, frame, tmp_path):
    database = Workspace(spark).database("erasure")
    frame("TicketID string, CustomerID bigint", ("a", 7), ("b", 8)).write.saveAsTable(
        f"{database}.customersupport"
    )
    erasure_counts = people.erase_customers(
        spark, database, frame("customer_id bigint", (7,)), str(tmp_path)
    )
    assert erasure_counts == {"customersupport": (1, 0)}
    assert read_table(spark, database, "customersupport").first().asDict() == {
        "TicketID": "b",
        "CustomerID": 8,
    }


def test_erasure_raises_when_customer_rows_remain(spark, frame, tmp_path, monkeypatch):
    database = Workspace(spark).database("erasure")
    erasure_requests = frame("customer_id bigint", (7,))
    publish_table(erasure_requests, str(tmp_path / "visits"), database, "visits")
    monkeypatch.setattr(people, "publish_table", lambda *_, **__: 0)
    with pytest.raises(people.ErasureError, match="visits"):
        people.erase_customers(
            spark, database, erasure_requests, str(tmp_path / "journal")
        )


@pytest.mark.parametrize("name", MODELS)
def test_saved_model_can_be_overwritten_and_used_for_scoring(
    run, sample, tmp_path, name
):
    options = {
        "data_dir": sample("sf0.01"),
        "model_path": tmp_path / "model",
        "run_date": RUN_DATE,
    }
    for _ in range(2):
        run("fit", name, **options)
    assert run("score", name, output=tmp_path / "scores", **options)[name] > 0


def test_maintenance_commands_use_persistent_directories(spark, run, sample, tmp_path):
    data_dir = sample("sf0.001")
    orders_path = str(tmp_path / "orders")
    spend_path = str(tmp_path / "spend")
    merges = [
        run("merge_order_changes", data_dir=data_dir, folder=orders_path)[
            "started_afresh"
        ]
        for _ in range(2)
    ]
    refreshes = [
        run("refresh_monthly_spend", data_dir=data_dir, folder=spend_path)[
            "months_rewritten"
        ]
        for _ in range(2)
    ]
    assert merges == [True, False] and refreshes[0] and not refreshes[1]
    assert_matches_sql(
        maintenance.OrdersTable(spark, orders_path).read(),
        data_dir,
        storage_sql.ORDERS_AFTER_CHANGES,
    )
    assert_matches_sql(
        maintenance.read_monthly_spend(spark, spend_path),
        data_dir,
        storage_sql.MONTHLY_SPEND,
    )

    outputs = {
        "archive_output": tmp_path / "archive",
        "orders_output": tmp_path / "live",
    }
    counts = run("roll_over_archive", data_dir=data_dir, closed_year=2023, **outputs)
    assert (
        counts["archived_lines"]
        == maintenance.read_archive(spark, str(tmp_path / "archive")).count()
    )
    outputs = {"output": tmp_path / "active", "sketch_path": tmp_path / "sketches"}
    day_count = run("report", "approx_active_customers", data_dir=data_dir, **outputs)[
        "approx_active_customers"
    ]
    assert spark.read.parquet(str(tmp_path / "sketches")).count() == day_count


def test_ingests_order_files_with_crlf_line_endings(run, tmp_path):
    (tmp_path / "landing").mkdir()
    header = b"order_id,customer_id,order_date,status,total_amount"
    (tmp_path / "landing" / "a.csv").write_bytes(header + b"\r\n1,2,,New,3\r\n")
    paths = {name: tmp_path / name for name in ("landing", "output", "quarantine")}
    assert run("ingest_order_files", "--crlf", **paths) == {"good": 1, "bad": 0}


def test_unparseable_date_is_quarantined_with_raw_value(frame):
    orders = frame(
        ORDERS.replace("timestamp_ntz", "string"),
        (1, 1, "soon", "New", 5),
        (2, 1, "2025-01-01", "New", 5),
    )
    rejected_df = get_rejected_orders(
        orders, frame(CUSTOMERS, {"customer_id": 1, "email": "a@b.c"}), as_of=RUN_DATE
    )
    assert rows_of(rejected_df, "order_date", "reason") == [("soon", "bad_date")]


def test_job_query_drops_temporary_databases(spark, sample):
    databases_before = spark.catalog.listDatabases()
    result = jobs.top_customers_job(spark, sample("sf0.001"))
    assert spark.catalog.listDatabases() == databases_before and result.count() > 0
