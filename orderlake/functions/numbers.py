"""Ratios and rounding used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` as a double rounded half-up; NULL when ``den`` is 0 or NULL."""
    return F.round(F.try_divide(_as_col(num), _as_col(den)), places)


def percent(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``(num / den) * 100`` rounded half-up; the division comes first."""
    return F.round(F.try_divide(_as_col(num), _as_col(den)) * F.lit(100), places)


def count_where(flag: str | Column) -> Column:
    """Rows where ``flag`` is true; NULL over no rows (a plain conditional sum)."""
    return F.sum(F.when(_as_col(flag), F.lit(1)).otherwise(F.lit(0)))
