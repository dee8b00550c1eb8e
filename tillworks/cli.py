"""Command-line interface for batch jobs, table maintenance, streaming jobs, model training and scoring, and reports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillworks.core.paths import exists, join_path
from tillworks.core.scratch import temporary_stages
from tillworks.core.session import build_session
from tillworks.functions.text import EMAIL_PATTERN, LENIENT_EMAIL_PATTERN
from tillworks.operators.fraud import FraudRule
from tillworks.plans import maintenance
from tillworks.plans.analyses import chained_profile_job
from tillworks.plans.exchange import ingest_order_files
from tillworks.plans.job import JobConfig
from tillworks.plans.migration import Databases, compare_migration
from tillworks.plans.nightly import ANALYSIS_JOBS, PREPARATION_JOB, run_nightly_refresh
from tillworks.plans.people import customer_master_job, erase_customers
from tillworks.plans.prepare import prepare_tables_job
from tillworks.plans.quarantine import customer_quarantine_job, order_quarantine_job
from tillworks.plans.scoring import MODELS, save_model
from tillworks.queries.index import discover_queries
from tillworks.queries.shop import table, tables
from tillworks.sources.catalog import create_database, register_raw_tables
from tillworks.sources.files import write_files
from tillworks.sources.schemas import INPUT_TABLES, SCHEMAS
from tillworks.streaming.engagement import start_channel_engagement
from tillworks.streaming.fraud import start_fraud_alerts, start_login_bursts
from tillworks.streaming.orders import start_clean_orders, start_order_cadence
from tillworks.streaming.runtime import read_stream
from tillworks.streaming.usage import start_abandoned_carts, start_usage_sessions

JOBS = {
    PREPARATION_JOB: prepare_tables_job,
    **ANALYSIS_JOBS,
    "chained_profile_job": chained_profile_job,
    "customer_master_job": customer_master_job,
    "customer_quarantine_job": customer_quarantine_job,
    "order_quarantine_job": order_quarantine_job,
}

# Maps each streaming job to its start function and its streaming source tables.
STREAMS = {
    "clean_orders": (start_clean_orders, ["shop_orders"]),
    "order_cadence": (start_order_cadence, ["shop_orders"]),
    "login_bursts": (start_login_bursts, ["login_history"]),
    "fraud_alerts": (start_fraud_alerts, ["login_history", "shop_orders"]),
    "channel_engagement": (start_channel_engagement, ["campaign_responses"]),
    "usage_sessions": (start_usage_sessions, ["usage_history"]),
    "abandoned_carts": (start_abandoned_carts, ["usage_history", "shop_orders"]),
}

EMAIL_RULES = {"strict": EMAIL_PATTERN, "lenient": LENIENT_EMAIL_PATTERN}
WRITE_MODES = ("errorifexists", "overwrite", "append", "ignore")
REPORT_OPTIONS = ("run_date", "model_path", "sketch_path")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON. Exceptions propagate, so failures exit with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_docstring_summary(query)}")
        return
    if args.command == "report":
        for option in (
            _report_options(args).keys()
            - inspect.signature(discover_queries()[args.name]).parameters.keys()
        ):
            parser.error(f"{args.name} does not take a {option.replace('_', ' ')}")
    if args.command == "stream" and args.name == "fraud_alerts" and not args.since:
        parser.error("fraud_alerts needs --since")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session(f"tillworks {args.command}")
    with temporary_stages(spark):
        print(json.dumps(args.run(spark, args)))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> dict:
    _register_input_tables(spark, args.data_dir, args.input_db)
    config_args = (
        args.job_name or args.command,
        args.target_path,
        args.input_db,
        args.output_db,
    )
    return JOBS[args.command](
        spark, JobConfig(*config_args, args.run_date, **_job_options(args))
    )


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> dict:
    _register_input_tables(spark, args.data_dir, args.raw_db)
    databases = (args.raw_db, args.clean_db, args.result_db)
    return run_nightly_refresh(
        spark, args.target_path, *databases, args.run_date, **_job_options(args)
    )


def _run_migration(spark: SparkSession, args: argparse.Namespace) -> dict:
    _register_input_tables(spark, args.data_dir, args.input_db)
    databases = map(Databases._make, (args.legacy_dbs, args.default_dbs))
    options = _storage_options(args)
    differences = compare_migration(
        spark, args.target_path, args.input_db, *databases, args.run_date, **options
    )
    return {name: counts._asdict() for name, counts in differences.items()}


def _run_erasure(spark: SparkSession, args: argparse.Namespace) -> dict:
    erasure_counts = erase_customers(
        spark, args.database, spark.table(args.ids_table), args.journal
    )
    return {name: counts._asdict() for name, counts in erasure_counts.items()}


def _run_order_merge(spark: SparkSession, args: argparse.Namespace) -> dict:
    orders_table = maintenance.OrdersTable(spark, args.folder)
    if is_new := not orders_table.is_published():
        orders_table.publish(table(spark, args.data_dir, "shop_orders"))
    orders_table.merge(table(spark, args.data_dir, "order_changes"))
    return {"started_afresh": is_new}


def _run_spend_refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    orders, changes = tables(spark, args.data_dir, "shop_orders", "order_changes")
    if not exists(spark, join_path(args.folder, "_SUCCESS")):
        maintenance.store_monthly_spend(orders, args.folder)
    return {
        "months_rewritten": maintenance.refresh_monthly_spend(
            orders, changes, args.folder
        )
    }


def _run_rollover(spark: SparkSession, args: argparse.Namespace) -> dict:
    inputs = tables(
        spark, args.data_dir, "shop_orders", "order_items", "products", "sales_archive"
    )
    outputs = {"archive_path": args.archive_output, "orders_path": args.orders_output}
    return maintenance.roll_over_archive(
        *inputs, closed_year=args.closed_year, **outputs
    )._asdict()


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> dict:
    model = MODELS[args.name]
    save_model(
        model.fit(tables(spark, args.data_dir, *model.inputs), args.run_date),
        args.model_path,
    )
    return {"saved": args.model_path}


def _run_scoring(spark: SparkSession, args: argparse.Namespace) -> dict:
    model = MODELS[args.name]
    pipeline_model = PipelineModel.load(args.model_path)
    scores = model.score(
        pipeline_model, tables(spark, args.data_dir, *model.inputs), args.run_date
    )
    return {args.name: write_files(scores, args.output, **_storage_options(args))}


def _run_report(spark: SparkSession, args: argparse.Namespace) -> dict:
    report = discover_queries()[args.name](
        spark, args.data_dir, **_report_options(args)
    )
    return {args.name: write_files(report, args.output, **_storage_options(args))}


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    options = {"sep": args.sep, "lineSep": "\r\n" if args.crlf else "\n"}
    return ingest_order_files(
        spark, args.landing, args.output, args.quarantine, options=options
    )._asdict()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    start_query, names = STREAMS[args.name]
    paths = {name: join_path(args.data_dir, f"{name}.parquet") for name in names}
    sources = [
        read_stream(
            spark, paths[name], SCHEMAS[name], files_per_batch=args.files_per_batch
        )
        for name in names
    ]
    options = {"folder": args.folder, "every": args.every}
    if args.name == "clean_orders":
        options |= {
            "customers": lambda: table(spark, args.data_dir, "shop_customers"),
            "as_of": args.run_date,
        }
    if args.name == "fraud_alerts":
        options["since"] = args.since
    query = start_query(*sources, **options)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress.batchId}


def _register_input_tables(
    spark: SparkSession, data_dir: str | None, database: str
) -> None:
    if data_dir:
        create_database(spark, database)
        available_tables = [
            name
            for name in INPUT_TABLES
            if exists(spark, join_path(data_dir, f"{name}.parquet"))
        ]
        register_raw_tables(spark, data_dir, database, available_tables)


def _storage_options(args: argparse.Namespace) -> dict:
    return {"file_format": args.format, "mode": args.mode}


def _job_options(args: argparse.Namespace) -> dict:
    return _storage_options(args) | {
        "legacy_names": args.legacy_names,
        "email_pattern": EMAIL_RULES[args.email_rule],
        "places_per_country": args.places_per_country,
        "gap_factor": args.gap_factor,
        "fraud_rule": FraudRule(
            *(getattr(args, f"fraud_{field.name}") for field in fields(FraudRule))
        ),
    }


def _report_options(args: argparse.Namespace) -> dict:
    return {name: value for name in REPORT_OPTIONS if (value := getattr(args, name))}


def _docstring_summary(function: object) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    date_opts, publish_opts, rule_opts, read_opts, write_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )

    def add_command(
        name: str, handler: Callable, summary: str, parents: list, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=summary)
        for option in required:
            subparser.add_argument(option, required=True)
        subparser.set_defaults(run=handler)
        return subparser

    date_opts.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    read_opts.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds <table>.parquet for each table",
    )
    write_opts.add_argument("--output", required=True)
    publish_opts.add_argument(
        "--target-path",
        required=True,
        help="folder under which tables and the audit log go",
    )
    publish_opts.add_argument(
        "--data-dir",
        help="first register this folder's <table>.parquet files as the input",
    )
    for parent_parser, mode in (
        (write_opts, "errorifexists"),
        (publish_opts, "overwrite"),
    ):
        parent_parser.add_argument("--format", default="parquet")
        parent_parser.add_argument("--mode", default=mode, choices=WRITE_MODES)
    rule_opts.add_argument(
        "--legacy-names",
        action="store_true",
        help="publish tables under their older names",
    )
    rule_opts.add_argument(
        "--email-rule",
        default="strict",
        choices=EMAIL_RULES,
        help="lenient does not insist on a dot",
    )
    rule_opts.add_argument(
        "--places-per-country", type=int, default=JobConfig.places_per_country
    )
    rule_opts.add_argument(
        "--gap-factor",
        type=float,
        default=JobConfig.gap_factor,
        help="usual gaps until churn",
    )
    for field in fields(FraudRule):
        arg_type = Decimal if field.name == "spend_limit" else int
        rule_opts.add_argument(
            f"--fraud-{field.name.replace('_', '-')}",
            type=arg_type,
            default=field.default,
        )

    for name, job in JOBS.items():
        subparser = add_command(
            name,
            _run_job,
            _docstring_summary(job),
            [date_opts, publish_opts, rule_opts],
            "--input-db",
            "--output-db",
        )
        subparser.add_argument(
            "--job-name",
            help="names the output folder and tables; default: the command",
        )
    db_flags = ("--raw-db", "--clean-db", "--result-db")
    add_command(
        "nightly_refresh_job",
        _run_nightly,
        "Prepare, check and analyse.",
        [date_opts, publish_opts, rule_opts],
        *db_flags,
    )
    summary = _docstring_summary(compare_migration)
    subparser = add_command(
        "migration_comparison_job",
        _run_migration,
        summary,
        [date_opts, publish_opts],
        "--input-db",
    )
    for option in ("--legacy-dbs", "--default-dbs"):
        subparser.add_argument(
            option, required=True, nargs=2, metavar=("CLEAN", "RESULTS")
        )
    required = ("--database", "--ids-table", "--journal")
    add_command(
        "customer_erasure_job",
        _run_erasure,
        _docstring_summary(erase_customers),
        [],
        *required,
    )

    add_command(
        "merge_order_changes",
        _run_order_merge,
        "Merge changes into the stored orders.",
        [read_opts],
        "--folder",
    )
    add_command(
        "refresh_monthly_spend",
        _run_spend_refresh,
        "Rewrite the months that changed.",
        [read_opts],
        "--folder",
    )
    required = ("--archive-output", "--orders-output")
    subparser = add_command(
        "roll_over_archive",
        _run_rollover,
        "Move a closed year into the archive.",
        [read_opts],
        *required,
    )
    subparser.add_argument("--closed-year", type=int, required=True)
    required = ("--landing", "--output", "--quarantine")
    subparser = add_command(
        "ingest_order_files",
        _run_ingest,
        _docstring_summary(ingest_order_files),
        [],
        *required,
    )
    subparser.add_argument("--sep", default=",")
    subparser.add_argument(
        "--crlf",
        action="store_true",
        help="lines end in a carriage return and a line feed",
    )

    subparser = add_command(
        "stream",
        _run_stream,
        "Bring a streaming job up to date with the files that landed.",
        [read_opts],
    )
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its checkpoint and its tables",
    )
    subparser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="for fraud_alerts: the first day that counts",
    )
    subparser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="for clean_orders: hold later orders; default: now",
    )

    for subparser in (
        add_command(
            "fit",
            _run_fit,
            "Fit a model and save it.",
            [date_opts, read_opts],
            "--model-path",
        ),
        add_command(
            "score",
            _run_scoring,
            "Score with a saved model.",
            [date_opts, read_opts, write_opts],
            "--model-path",
        ),
    ):
        subparser.add_argument("name", choices=MODELS)

    subparser = add_command(
        "report",
        _run_report,
        "Write the result of one query to a folder.",
        [read_opts, write_opts],
    )
    subparser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name shown by the list command",
    )
    subparser.add_argument("--run-date", type=date.fromisoformat)
    subparser.add_argument(
        "--model-path", help="where a report that fits a model saves it"
    )
    subparser.add_argument(
        "--sketch-path", help="where approx_active_customers keeps its daily sketches"
    )

    subparsers.add_parser(
        "list", help="List the queries that the report command can run."
    )
    return parser
