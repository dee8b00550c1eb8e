"""Tests for file I/O, catalog tables, scratch storage and incremental tables."""

import sys
import zipfile
from datetime import UTC, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    at,
    data_file_mtimes,
    executed_plan,
    rows_of,
    sorted_column_values,
)
from tillworks.core.paths import exists
from tillworks.core.scratch import materialize, get_checkpoint_dir, temporary_stages
from tillworks.core.session import run_concurrently
from tillworks.core.shipping import ship_package
from tillworks.plans.exchange import (
    export_tickets,
    ingest_order_files,
    read_ticket_export,
)
from tillworks.queries.shop import Workspace
from tillworks.sources.audit import append_audit, read_audit_log
from tillworks.sources.catalog import (
    publish_table,
    read_table,
    get_standby_path,
    get_table_layout,
)
from tillworks.sources.files import read_files, write_files
from tillworks.sources.incremental import KeyedTable
from tillworks.sources.order_files import read_order_files
from tillworks.sources.schemas import SUPPORT_TICKETS

ID_VALUE_SCHEMA = "id int, value string"
HEADER = "order_id,customer_id,order_date,status,total_amount"


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_file_round_trip(spark, frame, tmp_path, file_format):
    schema = "id bigint, text string, time timestamp_ntz, amount decimal(14,4)"
    df = frame(
        schema,
        (2**40, ' é, "x" ', "2025-03-09 02:30:00.000001", "1.2345"),
        (1, None, None, None),
    )
    assert write_files(df, str(tmp_path), file_format=file_format) == 2
    assert rows_of(
        read_files(spark, str(tmp_path), file_format=file_format, schema=schema)
    ) == rows_of(df)


def test_header_default_applies_unless_overridden(spark, tmp_path):
    (tmp_path / "things.csv").write_text("id;value\n1;a\n")
    assert read_files(spark, str(tmp_path), options={"sep": ";"}).first().asDict() == {
        "id": "1",
        "value": "a",
    }
    assert (
        read_files(spark, str(tmp_path), options={"sep": ";", "HEADER": False}).count()
        == 2
    )


@pytest.mark.parametrize(
    ("mode", "written", "stored"),
    [("overwrite", 1, [2]), ("append", 1, [1, 2]), ("ignore", 0, [1])],
)
def test_write_modes(spark, frame, tmp_path, mode, written, stored):
    files_path = str(tmp_path / "files")
    table_args = (str(tmp_path / "table"), Workspace(spark).database("modes"), "things")
    first_df = frame(ID_VALUE_SCHEMA, (1, "a"))
    second_df = frame(ID_VALUE_SCHEMA, (2, "b"))
    assert (
        write_files(first_df, files_path) == publish_table(first_df, *table_args) == 1
    )
    assert (
        write_files(second_df, files_path, mode=mode)
        == publish_table(second_df, *table_args, mode=mode)
        == written
    )
    assert (
        sorted_column_values(spark.read.parquet(files_path), "id")
        == sorted_column_values(read_table(spark, *table_args[1:]), "id")
        == stored
    )


def test_append_to_partitioned_table_preserves_existing_files(spark, frame, tmp_path):
    table_args = (str(tmp_path), Workspace(spark).database("parts"), "things")
    publish_table(frame(ID_VALUE_SCHEMA, (1, "a")), *table_args, partition_by=["value"])
    mtimes_before = data_file_mtimes(tmp_path)
    publish_table(
        frame(ID_VALUE_SCHEMA, (2, "a"), (3, "b")),
        *table_args,
        partition_by=["value"],
        mode="append",
    )
    assert mtimes_before.items() < data_file_mtimes(tmp_path).items()
    assert rows_of(read_table(spark, *table_args[1:])) == [(1, "a"), (2, "a"), (3, "b")]


@pytest.mark.parametrize(
    "layout",
    [{}, {"partition_by": ["value"]}, {"bucket_by": (2, "id")}, {"file_format": "orc"}],
)
def test_overwrite_preserves_table_on_failure_and_evaluates_once_on_success(
    spark, frame, tmp_path, layout
):
    path = str(tmp_path / "things")
    table_id = (Workspace(spark).database("editions"), "things")
    publish_table(frame(ID_VALUE_SCHEMA, (1, "a")), path, *table_id, **layout)
    with pytest.raises(PySparkException, match="broken"):
        failing_df = (
            frame(ID_VALUE_SCHEMA, (2, "b"))
            .repartition(2)
            .withColumn("id", F.raise_error("broken").cast("int"))
        )
        publish_table(failing_df, path, *table_id, **layout)
    assert rows_of(read_table(spark, *table_id)) == [(1, "a")]

    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "int")
    for version in (3, 4):
        df = frame(ID_VALUE_SCHEMA, (version, f"v{version}")).withColumn(
            "id", counting_udf("id")
        )
        assert publish_table(df, path, *table_id, **layout) == 1
    path_dfs = (
        spark.read.load(folder, layout.get("file_format"))
        for folder in (path, get_standby_path(path))
    )
    assert [rows_of(read_table(spark, *table_id)), *map(rows_of, path_dfs)] == [
        [(4, "v4")],
        [(4, "v4")],
        [(3, "v3")],
    ]
    assert call_count.value == 2 and all(
        get_table_layout(spark, *table_id)[key] == value
        for key, value in layout.items()
    )
    assert [table.name for table in spark.catalog.listTables(table_id[0])] == ["things"]


def test_concurrent_audit_appends_lose_no_rows_without_locking(spark, tmp_path):
    now = datetime.now(UTC)
    run_concurrently(
        spark,
        lambda run: append_audit(spark, str(tmp_path), "job", "SUCCESS", run, now, now),
        range(24),
    )
    assert sorted_column_values(
        read_audit_log(spark, str(tmp_path)), "record_count"
    ) == list(range(24))
    assert not any(path.is_dir() for path in (tmp_path / "audit_log").iterdir())


def test_identically_bucketed_tables_join_without_shuffle(spark, frame, tmp_path):
    database = Workspace(spark).database("buckets")
    for name in ("one", "other"):
        publish_table(
            frame(ID_VALUE_SCHEMA, (1, name), (2, name)),
            str(tmp_path / name),
            database,
            name,
            bucket_by=(2, "id"),
        )
    joined_df = read_table(spark, database, "one").join(
        read_table(spark, database, "other").hint("merge"), "id"
    )
    assert joined_df.count() == 2 and "Exchange" not in executed_plan(joined_df)


def test_ticket_export_is_idempotent_and_lossless(spark, frame, tmp_path):
    # Synthetic ticket text covering escaping, whitespace and Unicode edge cases.
    issue = ("Open", "", None, ' "q" \\ \r\n\t🙂 ')
    tickets = frame(
        SUPPORT_TICKETS, ("T", 1, "2025-01-01 00:00:00.000001", issue, None), {}
    )
    assert [export_tickets(tickets, str(tmp_path)) for _ in range(2)] == [2, 2]
    assert rows_of(read_ticket_export(spark, str(tmp_path))) == [
        ("T", 1, at("2025-01-01 00:00:00.000001"), issue, None, "Open"),
        (None,) * 6,
    ]


def test_order_ingestion_loads_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic CSV lines; the invalid ones are deliberately malformed.
    long_status = 'a""' * 20_000
    valid_lines = [
        '1,2,2025-06-01 10:00:00,"Held, ""gift""",1.00005',
        ",,,,",
        f'3,,,"{long_status}",',
    ]
    invalid_lines = [
        "1,2,2025-02-30 10:00:00,New,1",
        '1,2,,Ne"w,1',
        "1, 2,,New,1",
        "1,2,,New,1e3",
        "1,2,,New",
        "1,2,,New,1,x",
    ]
    landing_dir, output_dir, quarantine_dir = (
        tmp_path / name for name in ("landing", "loaded", "quarantine")
    )
    landing_dir.mkdir()
    (landing_dir / "north.csv").write_text(
        "\n".join([HEADER, *invalid_lines, "", HEADER])
    )
    (landing_dir / "headless.csv").write_text("\n".join(valid_lines))

    assert ingest_order_files(
        spark, str(landing_dir), str(output_dir), str(quarantine_dir)
    ) == (3, 6)
    assert rows_of(spark.read.parquet(str(quarantine_dir))) == [
        ("north.csv", line) for line in sorted(invalid_lines)
    ]
    assert rows_of(spark.read.parquet(str(output_dir))) == [
        (
            "headless.csv",
            1,
            2,
            at("2025-06-01 10:00"),
            'Held, "gift"',
            Decimal("1.0001"),
        ),
        ("headless.csv", 3, None, None, 'a"' * 20_000, None),
        ("headless.csv", None, None, None, None, None),
    ]


def test_order_file_header_is_skipped_with_custom_delimiters(spark, tmp_path):
    (tmp_path / "south.csv").write_bytes(
        f"{HEADER.replace(',', ';')}\r\n1;2;;a,b;3\r\n".encode()
    )
    parsed_df = read_order_files(
        spark, str(tmp_path), options={"sep": ";", "lineSep": "\r\n"}
    )
    assert rows_of(parsed_df, "order_id", "status", "bad_line") == [(1, "a,b", None)]


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file
        for file in materialize(frame(ID_VALUE_SCHEMA, (1, "a"))).inputFiles()
    )


def test_temporary_stages_deletes_only_files_created_in_scope(spark, frame):
    outer_df = materialize(frame(ID_VALUE_SCHEMA, (1, "a")))
    with temporary_stages(spark):
        temp_files = materialize(outer_df).inputFiles()
    assert temp_files and not any(exists(spark, file) for file in temp_files)
    assert rows_of(outer_df) == [(1, "a")]


def test_materialize_can_defer_cleanup_to_parent_scope(spark, frame):
    with temporary_stages(spark):
        with temporary_stages(spark):
            files = materialize(
                frame(ID_VALUE_SCHEMA, (1, "a")), outlast=True
            ).inputFiles()
        assert all(exists(spark, file) for file in files)
    assert files and not any(exists(spark, file) for file in files)


def test_package_is_shipped_to_executors_once(spark):
    def check_archives(_):
        archives = {entry for entry in sys.path if "tillworks-code-" in entry}
        return [
            zipfile.Path(entry, "tillworks/core/graph.py").exists()
            for entry in archives
        ]

    for _ in range(2):
        ship_package(spark)
    assert spark.range(1).select(F.udf(check_archives, "array<boolean>")("id")).first()[
        0
    ] == [True]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_keyed_table_returns_latest_rows_per_key(spark, frame, tmp_path, compact_every):
    table = KeyedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"], compact_every=compact_every
    )
    assert rows_of(table.read()) == []
    table.start_with(
        frame(
            ID_VALUE_SCHEMA,
            (1, "a"),
            (1, "b"),
            (2, "a"),
            (2, "a"),
            (3, "a"),
            (None, "a"),
        )
    )
    table.merge(
        frame(ID_VALUE_SCHEMA, (1, "c"), (None, "c")),
        1,
        deletes=frame(ID_VALUE_SCHEMA, (3, None)),
    )
    for _attempt in range(2):
        table.merge(
            frame(ID_VALUE_SCHEMA, (1, "d")),
            2,
            deletes=frame(ID_VALUE_SCHEMA, (1, None)),
        )
    assert rows_of(table.read()) == [(1, "d"), (2, "a"), (2, "a"), (None, "c")]
    assert rows_of(table.read(before=2)) == [(1, "c"), (2, "a"), (2, "a"), (None, "c")]
    assert table.next_batch() == 3


def test_keyed_table_ignores_uncommitted_batch(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.merge(frame(ID_VALUE_SCHEMA, (1, "a")), 0)
    writer_without_marker = frame(ID_VALUE_SCHEMA, (1, "b")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(str(tmp_path / "changes" / "batch=1"))
    assert rows_of(table.read()) == [(1, "a")]
    assert table.next_batch() == 1
