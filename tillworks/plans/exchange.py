"""File-based ingestion of outlet orders and export of support tickets and customers."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.operators.cleaning import clean_customers
from tillworks.operators.engagement import flatten_tickets
from tillworks.sources.files import Options, read_files, write_files
from tillworks.sources.order_files import read_order_files
from tillworks.sources.schemas import CLEAN_CUSTOMERS, SUPPORT_TICKETS

log = logging.getLogger(__name__)

TICKET_EXPORT_SCHEMA = f"{SUPPORT_TICKETS}, status string"

# Addresses can contain newlines and quotes, and an empty phone number must stay distinct from null.
CUSTOMER_CSV = {"multiLine": True, "escape": '"', "nullValue": "\\N", "lineSep": "\n"}


class IngestCounts(NamedTuple):
    """Counts of loaded and quarantined records."""

    good: int
    bad: int


def ingest_order_files(
    spark: SparkSession,
    landing: str,
    orders_path: str,
    quarantine_path: str,
    *,
    options: Options | None = None,
) -> IngestCounts:
    """Load valid records from a landing directory into Parquet and quarantine malformed ones with their file name."""
    records = materialize(read_order_files(spark, landing, options=options))
    counts = IngestCounts(
        good=write_files(
            records.where(F.isnull("bad_line")).drop("bad_line"), orders_path
        ),
        bad=write_files(
            records.where(all_not_null("bad_line")).select("file_name", "bad_line"),
            quarantine_path,
        ),
    )
    log.info(
        "Loaded %d lines from %s and set %d aside", counts.good, landing, counts.bad
    )
    return counts


def export_tickets(
    tickets: DataFrame, path: str, *, file_format: str = "json", mode: str = "overwrite"
) -> int:
    """Write tickets with their nested fields and a top-level status column, and return the row count."""
    return write_files(
        flatten_tickets(tickets), path, file_format=file_format, mode=mode
    )


def read_ticket_export(
    spark: SparkSession, path: str, *, file_format: str = "json"
) -> DataFrame:
    """Read the files written by ``export_tickets``."""
    return read_files(spark, path, file_format=file_format, schema=TICKET_EXPORT_SCHEMA)


def export_customers(
    customers: DataFrame, path: str, *, mode: str = "overwrite"
) -> int:
    """Clean customers, write them as CSV with a header, and return the row count."""
    return write_files(
        clean_customers(customers),
        path,
        file_format="csv",
        mode=mode,
        options=CUSTOMER_CSV,
    )


def read_customer_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the files written by ``export_customers``."""
    return read_files(spark, path, schema=CLEAN_CUSTOMERS, options=CUSTOMER_CSV)
