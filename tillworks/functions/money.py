"""Monetary types and growth rates. Amounts use decimal types, so sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
LINE_AMOUNT_TYPE = "decimal(21,2)"
SALES_TOTAL_TYPE = "decimal(31,2)"
SPEND_TOTAL_TYPE = "decimal(24,4)"

# The smallest amount that overflows PRICE_TYPE. Models exclude orders at or above this limit.
AMOUNT_SANITY_LIMIT = 100_000_000


def line_amount() -> Column:
    """Return quantity multiplied by unit price."""
    return F.col("quantity") * F.col("unit_price")


def growth_pct(current: str, previous: str) -> Column:
    """Return the percentage change, rounded to six decimals and then two, or null if ``previous`` is null or zero."""
    return F.round(
        F.round(F.try_divide((F.col(current) - F.col(previous)) * 100, previous), 6), 2
    )


def growth_pct_from_ratio(current: str, previous: str) -> Column:
    """Like ``growth_pct``, but round the ratio to six decimals before scaling. Results can differ in the last digit."""
    return F.round(
        F.round(F.try_divide(F.col(current) - F.col(previous), previous), 6) * 100, 2
    )
