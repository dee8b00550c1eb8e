"""Validation and normalization of contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plausible email has exactly one @ and a dot in the domain. The legacy lenient pattern leaves the dot unescaped.
EMAIL_PATTERN = "[^@]+@[^@]+[.][^@]+"
LENIENT_EMAIL_PATTERN = "[^@]+@[^@]+.[^@]+"


def is_plausible_email(email_col: str, pattern: str = EMAIL_PATTERN) -> Column:
    """Return whether the untrimmed email fully matches ``pattern``, or null if the email is null."""
    return F.col(email_col).rlike(rf"\A(?:{pattern})\z")


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]", "")
