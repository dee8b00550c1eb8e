"""Helpers for building point-in-time training examples for multiple cutoff dates in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.conditions import all_not_null


def get_earlier_cutoffs(cutoff: date, horizon_days: int, periods: int) -> list[date]:
    """Return the start dates of the last ``periods`` consecutive horizons that end by ``cutoff``."""
    return [cutoff - timedelta(horizon_days * step) for step in range(1, periods + 1)]


def expand_by_cutoff(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Replicate rows with a customer and timestamp per ``cutoff``, adding ``age`` in days (1 the day before, 0 on it)."""
    return (
        df.where(all_not_null("customer_id", time_col))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", time_col))
    )


def is_before_cutoff() -> Column:
    """Return whether a row is dated before its cutoff."""
    return F.col("age") > 0


def is_in_lookback(days: int) -> Column:
    """Return whether a row falls within the ``days`` before its cutoff."""
    return F.col("age").between(1, days)


def is_in_horizon(days: int) -> Column:
    """Return whether a row falls within the ``days`` starting on its cutoff date."""
    return F.col("age").between(1 - days, 0)
