"""Person-level jobs: customer master records and personal data erasure."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.core.paths import exists, join_path, read_text_file, write_text_file
from tillworks.core.scratch import materialize, materialize_observed, temporary_stages
from tillworks.core.session import run_concurrently
from tillworks.functions.conditions import all_not_null
from tillworks.operators.cleaning import (
    filter_valid_customers,
    clean_customers,
    clean_orders,
)
from tillworks.operators.identity import resolve_identities
from tillworks.operators.master_data import build_master_records
from tillworks.plans.job import (
    JobConfig,
    RowCounts,
    audited,
    publish_parts,
    read_inputs,
)
from tillworks.sources.catalog import (
    publish_table,
    read_table,
    get_standby_path,
    get_table_layout,
)
from tillworks.sources.files import write_files

log = logging.getLogger(__name__)

# Erasure must not change sales totals, so these tables keep their rows and only have the customer ID set to null.
UNLINKED_TABLES = (
    "shop_orders",
    "sales_archive",
    "order_changes",
    "orders",
    "historical_customer_sales",
)


class ErasureError(RuntimeError):
    """Raised when a table still contains a customer who should have been erased."""


class Erased(NamedTuple):
    """Counts of a table's deleted rows and unlinked rows (customer ID set to null)."""

    rows_deleted: int
    rows_unlinked: int


@audited
def customer_master_job(spark: SparkSession, config: JobConfig) -> RowCounts:
    """Publish one master record per person and an account-to-person mapping.

    The two tables are named ``<job name>_records`` and ``<job name>_accounts``.
    """
    customers, orders = read_inputs(spark, config, "shop_customers", "shop_orders")
    identities = materialize(resolve_identities(customers))
    valid_customers = filter_valid_customers(
        customers, email_pattern=config.email_pattern
    )
    cleaned_customers = clean_customers(customers, email_pattern=config.email_pattern)
    records = build_master_records(
        identities,
        cleaned_customers,
        clean_orders(orders, valid_customers, as_of=config.run_date),
    )
    return publish_parts(
        spark,
        config,
        {"records": records, "accounts": identities.select("customer_id", "person_id")},
    )


def erase_customers(
    spark: SparkSession,
    database: str,
    customers: DataFrame,
    journal: str,
    *,
    unlinked: Sequence[str] = UNLINKED_TABLES,
) -> dict[str, Erased]:
    """Erase the given customers from every table in ``database`` with a ``customer_id`` or ``customerid`` column.

    Matching rows are deleted, or have their ID set to null in the ``unlinked`` tables, and each table's previous
    version is truncated. Rewritten tables are verified, and ``ErasureError`` is raised if an ID remains.

    Before a table is rewritten, its affected row count is saved in the ``journal`` directory, keyed by a digest of the
    IDs. An interrupted run is therefore safe to retry: it does not rewrite finished tables and reports the same counts.
    """
    id_columns = {
        table.name: column
        for table in spark.catalog.listTables(database)
        if table.tableType in ("EXTERNAL", "MANAGED")
        for column in read_table(spark, database, table.name).columns
        if column.lower() in ("customer_id", "customerid")
    }
    with temporary_stages(spark):
        ids = (
            customers.where(all_not_null("customer_id"))
            .select("customer_id", F.lit(True).alias("_listed"))
            .distinct()
        )
        erasure_ids, metrics = materialize_observed(
            ids, digest=F.hex(F.bit_xor(F.xxhash64("customer_id"))), size=F.count("*")
        )

        def count_matching_rows(table: str) -> int:
            customer_ids = read_table(spark, database, table).select(
                F.col(id_columns[table]).alias("customer_id")
            )
            return skew_join(
                customer_ids, erasure_ids, "customer_id", "left_semi"
            ).count()

        def erase_from_table(table: str) -> Erased:
            entry_path = join_path(
                journal, f"{metrics['size']}-{metrics['digest']}", f"{database}.{table}"
            )
            df = read_table(spark, database, table)
            layout = get_table_layout(spark, database, table)
            if count := count_matching_rows(table):
                write_text_file(spark, entry_path, str(count))
                retained_rows = _erase_customer_data(
                    df, id_columns[table], erasure_ids, keep_rows=table in unlinked
                )
                publish_table(retained_rows, database=database, table=table, **layout)
                if remaining_count := count_matching_rows(table):
                    raise ErasureError(
                        f"{remaining_count} rows of {database}.{table} still belong to erased customers."
                    )
            if exists(spark, standby_path := get_standby_path(layout["path"])):
                write_files(
                    df.limit(0), standby_path, file_format=layout["file_format"]
                )
            count = int(read_text_file(spark, entry_path) or 0)
            log.info(
                "Erased the customer from %d rows of %s.%s", count, database, table
            )
            return Erased(0, count) if table in unlinked else Erased(count, 0)

        return run_concurrently(spark, erase_from_table, id_columns)


def _erase_customer_data(
    df: DataFrame, id_column: str, erasure_ids: DataFrame, *, keep_rows: bool
) -> DataFrame:
    joined = skew_join(df, erasure_ids.toDF(id_column, "_listed"), id_column, "left")
    is_unmatched = F.isnull("_listed")
    retained_rows = (
        joined.withColumn(id_column, F.when(is_unmatched, F.col(id_column)))
        if keep_rows
        else joined.where(is_unmatched)
    )
    return retained_rows.select(*df.columns)
