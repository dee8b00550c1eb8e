"""Row predicates and rule-based labelling."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (F.isnotnull(column) for column in columns))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise``. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(otherwise),
    )
