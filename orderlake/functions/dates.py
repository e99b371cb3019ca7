"""Date parsing with explicit, ASCII-only shapes.

Each format is tried only when the whole text has its exact shape (two-digit day
and month, and a year of four digits, or of more behind a sign), and Spark's parser
then checks that the date exists. The lenient form accepts ``y``, ``y-[m]m`` or
``y-[m]m-[d]d`` (a full date may be followed by a space or ``T`` and any text), where
the year has four to seven digits and perhaps a sign. Surrounding white space is
ignored there; a missing month or day is 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried, in order, for order dates: ISO, day-first, month-first, year-first.
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd")

# A year as the parser reads ``yyyy``: more than four digits need a sign.
YEAR = r"(?:[0-9]{4}|-[0-9]{4,6}|\+[0-9]{5,6})"

# Text shape each supported pattern must have before it is parsed.
FORMAT_SHAPES = {
    "yyyy-MM-dd": rf"^{YEAR}-[0-9]{{2}}-[0-9]{{2}}$",
    "dd/MM/yyyy": rf"^[0-9]{{2}}/[0-9]{{2}}/{YEAR}$",
    "MM/dd/yyyy": rf"^[0-9]{{2}}/[0-9]{{2}}/{YEAR}$",
    "yyyy/MM/dd": rf"^{YEAR}/[0-9]{{2}}/[0-9]{{2}}$",
    "dd-MM-yyyy": rf"^[0-9]{{2}}-[0-9]{{2}}-{YEAR}$",
    "dd.MM.yyyy": rf"^[0-9]{{2}}\.[0-9]{{2}}\.{YEAR}$",
    "yyyyMMdd": r"^[0-9]{8}$",
}

STRICT_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LENIENT_SHAPE = r"(?s)^\s*[+-]?[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*$"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with_format(text: str | Column, fmt: str) -> Column:
    """The date in ``text`` when it has exactly the shape of ``fmt``, else NULL."""
    s = _as_col(text)
    if fmt not in FORMAT_SHAPES:
        raise ValueError(f"unsupported date format {fmt!r}; known: {sorted(FORMAT_SHAPES)}")
    return F.when(s.rlike(FORMAT_SHAPES[fmt]), F.try_to_date(s, fmt))


def parse_lenient(text: str | Column) -> Column:
    """Spark's default text-to-date reading."""
    s = _as_col(text)
    return F.when(s.rlike(LENIENT_SHAPE), F.try_to_date(s))


def parse_mixed_date(
    text: str | Column,
    formats: Sequence[str] = ORDER_DATE_FORMATS,
    lenient: bool = True,
) -> Column:
    """First successful parse among ``formats`` (then the lenient form), else NULL."""
    attempts = [parse_with_format(text, f) for f in formats]
    if lenient:
        attempts.append(parse_lenient(text))
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def strict_iso_date(text: str | Column) -> Column:
    """A date only when the whole text is ``yyyy-MM-dd``, all digits, and the day exists."""
    s = _as_col(text)
    return F.when(s.rlike(STRICT_ISO_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def date_format_class(
    text: str | Column, formats: Sequence[str] = ORDER_DATE_FORMATS
) -> Column:
    """Name of the first format that parses the text: a pattern, 'lenient',
    'unparsed' for other text, or 'null' for NULL."""
    s = _as_col(text)
    expr = F.when(s.isNull(), F.lit("null"))
    for fmt in formats:
        expr = expr.when(parse_with_format(s, fmt).isNotNull(), F.lit(fmt))
    return expr.when(parse_lenient(s).isNotNull(), F.lit("lenient")).otherwise(F.lit("unparsed"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_as_col(ts)) / F.lit(micros_per_day)).cast("int")
    )


def year_month(d: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_as_col(d), "yyyy-MM")
