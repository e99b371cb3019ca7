"""Email and phone checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_is_plausible(email: str | Column) -> Column:
    """True when the text contains '@' anywhere; NULL for NULL input."""
    return F.contains(_as_col(email), F.lit("@"))


def normalized_email(email: str | Column) -> Column:
    """Lower-cased email with surrounding spaces removed."""
    return F.trim(F.lower(_as_col(email)))


def digit_count(text: str | Column) -> Column:
    """Number of ASCII digits in the text."""
    return F.length(F.regexp_replace(_as_col(text), r"[^0-9]", ""))


def phone_is_valid(phone: str | Column, digits: int = 12) -> Column:
    """True when the phone holds exactly ``digits`` ASCII digits, ignoring all
    other characters; NULL for NULL input."""
    return digit_count(phone) == F.lit(digits)
