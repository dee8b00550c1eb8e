"""Tests for publishing jobs, audit logging and the nightly refresh. All names and contact details are synthetic."""

import json
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    rows_of,
    run_sql,
    write_shop,
)
from tillworks import cli
from tillworks.operators.quality import DataQualityError
from tillworks.plans import analyses, nightly, prepare
from tillworks.plans.job import JobConfig, audited
from tillworks.plans.quarantine import order_quarantine_job
from tillworks.queries import customers_sql, engagement_sql, jobs_sql, quality_sql
from tillworks.queries.jobs import job_audit_log
from tillworks.queries.shop import Workspace, run_and_read, table
from tillworks.sources.audit import read_audit_log
from tillworks.sources.catalog import publish_table, read_table
from tillworks.sources.schemas import INPUT_TABLES, ORDERS
from tillworks.streaming.orders import read_order_cadence


@pytest.fixture
def data_dir(sample):
    return sample("sf0.001")


def nightly_arguments(spark, data_dir):
    workspace = Workspace(spark)
    raw_db = workspace.raw_database(data_dir, *INPUT_TABLES)
    return (
        workspace.path("target"),
        raw_db,
        workspace.database("clean"),
        workspace.database("results"),
        RUN_DATE,
    )


def runs(spark, target_path):
    return Counter(rows_of(read_audit_log(spark, target_path), "job_name", "status"))


@pytest.mark.parametrize("name", ["", "..", "a/b", "audit_log", "_hidden"])
def test_job_config_rejects_unsafe_or_reserved_names(name):
    with pytest.raises(ValueError, match="cannot name a job"):
        JobConfig(name, "/target", "raw", "clean")


def test_prepare_job_is_idempotent_and_copies_match_source(spark, data_dir):
    config = Workspace(spark).job_config("prepare", data_dir, *INPUT_TABLES)
    counts = prepare.prepare_tables_job(spark, config)
    assert prepare.prepare_tables_job(spark, config) == counts
    assert {
        name: read_table(spark, config.output_db, name).count() for name in INPUT_TABLES
    } == counts
    for name in prepare.COPIED_TABLES:
        source_df, copied_df = table(spark, data_dir, name), read_table(
            spark, config.output_db, name
        )
        assert (
            copied_df.schema == source_df.schema and counts[name] == source_df.count()
        )
        assert copied_df.exceptAll(source_df).isEmpty()
        assert all(f"/prepare/{name}_clean/" in file for file in copied_df.inputFiles())


def test_raw_database_resolves_relative_path_and_raises_on_missing_input(
    spark, data_dir, tmp_path
):
    raw_db = Workspace(spark).raw_database(os.path.relpath(data_dir), "products")
    assert (
        read_table(spark, raw_db, "products").count()
        == table(spark, data_dir, "products").count()
    )
    with pytest.raises(FileNotFoundError):
        Workspace(spark).raw_database(str(tmp_path), "products")


def test_failure_is_logged_and_reraised_and_preserves_previous_output(spark, data_dir):
    config = Workspace(spark).job_config("churn", data_dir, "shop_orders")
    counts = analyses.churn_risk_job(spark, config)
    with pytest.raises(AnalysisException):
        analyses.churn_risk_job(spark, replace(config, input_db="no_such_database"))
    assert runs(spark, config.target_path) == {
        ("churn", "SUCCESS"): 1,
        ("churn", "FAILURE"): 1,
    }
    assert counts == {"churn": read_table(spark, config.output_db, "churn").count()}


def test_audit_log_records_row_counts_and_ordered_timestamps(spark, data_dir):
    expected_count = len(run_sql(data_dir, customers_sql.CHURN_RISK)[1])
    log = job_audit_log(spark, data_dir).orderBy("start_time").collect()
    outcomes = [(row.status, row.record_count) for row in log]
    assert outcomes == [
        ("SUCCESS", expected_count),
        ("FAILURE", 0),
        ("SUCCESS", expected_count),
    ]
    assert all(row.start_time <= row.end_time <= row.log_ts for row in log)


def test_chained_profile_job_publishes_legacy_layout(spark, data_dir):
    published_df = run_and_read(
        spark, data_dir, analyses.chained_profile_job, *INPUT_TABLES, run_date=RUN_DATE
    )
    assert_matches_sql(
        published_df, data_dir, engagement_sql.ENGAGEMENT_PROFILE_CHAINED
    )


def test_quarantine_job_returns_row_counts_by_reason(spark, data_dir):
    config = Workspace(spark).job_config(
        "rejected", data_dir, "shop_orders", "shop_customers"
    )
    _, expected = run_sql(
        data_dir,
        f"SELECT reason, count(*) FROM ({quality_sql.ORDER_QUARANTINE}) GROUP BY reason",
    )
    assert order_quarantine_job(spark, config) == dict(expected)


def test_restarted_refresh_skips_completed_jobs(spark, data_dir, monkeypatch):
    def failing_job(spark, config):
        raise RuntimeError("stopped")

    args = nightly_arguments(spark, data_dir)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(nightly.ANALYSIS_JOBS, "churn_risk_job", audited(failing_job))
        nightly.run_nightly_refresh(spark, *args)
    counts = nightly.run_nightly_refresh(spark, *args)

    expected_successes = {
        (job, "SUCCESS"): 1 for job in (nightly.PREPARATION_JOB, *nightly.ANALYSIS_JOBS)
    }
    assert runs(spark, args[0]) == {
        **expected_successes,
        ("churn_risk_job", "FAILURE"): 1,
    }
    table_sizes = [
        (job, name.removeprefix(f"{job}_"), count)
        for job in counts
        for name, count in counts[job].items()
    ]
    assert_same_rows(table_sizes, run_sql(data_dir, jobs_sql.NIGHTLY_TABLE_SIZES)[1])

    assert nightly.run_nightly_refresh(spark, *args) == counts
    assert runs(spark, args[0])[nightly.PREPARATION_JOB, "SUCCESS"] == 2


def test_refresh_fails_before_analysis_jobs_when_no_orders_are_valid(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        shop_customers=[{"customer_id": 1, "email": "a@b.c"}],
        shop_orders=[(1, 1, "2025-01-01", "New", 0)],
    )
    args = nightly_arguments(spark, shop_dir)
    with pytest.raises(DataQualityError, match="shop_orders"):
        nightly.run_nightly_refresh(spark, *args)
    assert runs(spark, args[0]) == {(nightly.PREPARATION_JOB, "FAILURE"): 1}


def test_jobs_support_legacy_table_and_column_names(spark, frame):
    legacy_tables = {
        "orders": frame(ORDERS, (1, 7, "2025-06-01", "New", 5)),
        "enterprisecampaigns": frame(
            "CustomerID bigint, CampaignID string, Engagement struct<Opens:int,Clicks:int>, "
            "Interactions array<struct<Action:string,Channel:string,InteractionID:string,Timestamp:string>>",
            (7, "C", (1, 1), [("Clicked", "Web", "i", "2025-06-01T10:00:00")]),
        ),
        "customersupport": frame(
            "TicketID string, CustomerID bigint, Timestamp string, Issue struct<Status:string>",
            ("T", 7, "2025-06-01", ("Open",)),
        ),
    }
    workspace = Workspace(spark)
    raw_db, clean_db, out_db = map(workspace.database, ("older", "clean", "results"))
    for name, df in legacy_tables.items():
        publish_table(df, workspace.path(name), raw_db, name)

    copy_config = JobConfig("copy", workspace.path("target"), raw_db, clean_db)
    counts = prepare.promote_tables(
        spark, copy_config, ["shop_orders", "campaign_responses", "support_tickets"]
    )
    analyses.engagement_profile_job(
        spark,
        JobConfig("profile", workspace.path("target"), clean_db, out_db, RUN_DATE),
    )
    assert counts == dict.fromkeys(legacy_tables, 1)
    assert rows_of(read_table(spark, out_db, "profile")) == [
        (7, 0, 0, 1, 0, 1, 5, 1, 1, 0)
    ]


def test_cli_runs_job(spark, data_dir, tmp_path, capsys):
    options = {
        "--target-path": tmp_path,
        "--input-db": "cli_raw",
        "--output-db": "cli_out",
        "--data-dir": data_dir,
    }
    options |= {"--job-name": "lapsed", "--run-date": RUN_DATE}
    cli.main(
        ["churn_risk_job", *(f"{name}={value}" for name, value in options.items())]
    )
    assert json.loads(capsys.readouterr().out) == {
        "lapsed": len(run_sql(data_dir, customers_sql.CHURN_RISK)[1])
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["audit_log", "lapsed"]


def test_cli_writes_and_lists_reports(spark, data_dir, tmp_path, capsys):
    cli.main(
        [
            "report",
            "quality_gate",
            f"--data-dir={data_dir}",
            f"--output={tmp_path / 'gate'}",
            "--format=csv",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"quality_gate": 9}
    cli.main(["list"])
    assert "quality_gate: " in capsys.readouterr().out


def test_cli_ingests_order_files(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "north.csv").write_text("1;2;;New;3\nnot an order\n")
    path_args = (
        f"--{name}={tmp_path / name}" for name in ("landing", "output", "quarantine")
    )
    cli.main(["ingest_order_files", "--sep=;", *path_args])
    assert json.loads(capsys.readouterr().out) == {"good": 1, "bad": 1}


def test_cli_stream_processes_new_files_incrementally(spark, tmp_path):
    for day in ("2025-06-01", "2025-06-05"):
        append_parquet_file(
            tmp_path / "shop_orders.parquet", ORDERS, (1, 7, day, "New", 5)
        )
        cli.main(
            [
                "stream",
                "order_cadence",
                f"--data-dir={tmp_path}",
                f"--folder={tmp_path / 'job'}",
            ]
        )
    assert rows_of(
        read_order_cadence(spark, str(tmp_path / "job")),
        "total_orders",
        "avg_order_gap",
    ) == [(2, 4.0)]
