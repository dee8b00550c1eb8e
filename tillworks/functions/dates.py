"""Run dates, lookback windows and calendar keys. Timestamps are naive, so the session time zone never shifts them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MINUTES_PER_DAY = 24 * 60


def resolve_run_date(as_of: date | None) -> Column:
    """Return ``as_of`` as a date column, defaulting to the current date."""
    return F.current_date() if as_of is None else F.lit(as_of)


def parse_time(df: DataFrame, column: str) -> Column:
    """Parse ``column`` as an ISO timestamp if it is a string, as when read from CSV. Invalid values become null."""
    is_string = isinstance(df.select(column).schema[0].dataType, StringType)
    return F.col(column).try_cast("timestamp_ntz") if is_string else F.col(column)


def with_parsed_time(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with the result of ``parse_time``."""
    return df.withColumn(column, parse_time(df, column))


def filter_recent_days(
    df: DataFrame, column: str, lookback_days: int, as_of: date | None
) -> DataFrame:
    """Keep rows with a timestamp at or after midnight ``lookback_days`` days before the run date.

    There is no upper bound: ``as_of`` only replaces the current date and does not exclude future-dated rows. The
    timestamp column is compared directly to allow predicate pushdown.
    """
    return with_parsed_time(df, column).where(
        F.col(column) >= F.date_sub(resolve_run_date(as_of), lookback_days)
    )


def days(num_days: int) -> Column:
    """Return an interval of whole days. Adding it to a date preserves the date type."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)").cast("double")


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, for use as a compact grouping key."""
    return F.trunc(day_of(timestamp), "month")


def month_label(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(month, "yyyy-MM")


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def time_slot(timestamp: Column | str, minutes: int) -> Column:
    """Return a timestamp's bucket index since the epoch. The bucket size, ``minutes``, must divide a day evenly."""
    if MINUTES_PER_DAY % minutes:
        raise ValueError(f"A day cannot be cut into slots of {minutes} minutes.")
    day_start_minutes = F.unix_date(day_of(timestamp)).cast("bigint") * MINUTES_PER_DAY
    return F.floor(
        (day_start_minutes + F.hour(timestamp) * 60 + F.minute(timestamp)) / minutes
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
