"""Label normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(text: str | Column, trim: bool = False) -> Column:
    """Lower-case, then upper-case the first character and each character after
    a space (U+0020). With ``trim``, spaces (only) are removed from both ends
    first; tabs and hyphens never start a word."""
    s = _as_col(text)
    return F.initcap(F.trim(s) if trim else s)


def normalize_label_expr(text: str | Column, trim: bool, missing: str = "Unknown") -> Column:
    """Title-cased label, or ``missing`` when NULL."""
    return F.coalesce(title_case(text, trim), F.lit(missing))


def is_blank(text: str | Column) -> Column:
    """Non-NULL text that is empty or only spaces, tabs, CR or LF."""
    s = _as_col(text)
    return s.isNotNull() & s.rlike(r"^[ \t\r\n]*$")
