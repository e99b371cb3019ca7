"""Date parsing rules, including forms that only Spark's own parser would accept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions.dates import date_format_class, parse_mixed_date, strict_iso_date, utc_date

CASES = [
    ("2025-03-04", dt.date(2025, 3, 4)),
    ("04/03/2025", dt.date(2025, 3, 4)),
    ("13/04/2025", dt.date(2025, 4, 13)),
    ("04/13/2025", dt.date(2025, 4, 13)),
    ("2025/02/15", dt.date(2025, 2, 15)),
    ("4/3/2025", None),
    ("2025", dt.date(2025, 1, 1)),
    ("2025-07", dt.date(2025, 7, 1)),
    ("2025-3-4", dt.date(2025, 3, 4)),
    (" 2025-03-04 ", dt.date(2025, 3, 4)),
    ("\t2025-03-04", dt.date(2025, 3, 4)),
    ("2025-03-04T10:22:00", dt.date(2025, 3, 4)),
    ("2025-03-04 later", dt.date(2025, 3, 4)),
    ("2025T1", None),
    ("2025-03 x", None),
    ("+2025-03-04", dt.date(2025, 3, 4)),
    ("0002025-3-4", dt.date(2025, 3, 4)),
    ("2025-02-30", None),
    ("31/31/2025", None),
    ("04.03.2025", None),
    ("١٢/٠٣/٢٠٢٥", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_mixed_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_mixed_date("s")).collect()[0][0] == expected


def test_strict_iso_rejects_other_forms(spark):
    df = spark.createDataFrame([(v,) for v in ["2025-03-04", " 2025-03-04", "2025-3-4", "04/03/2025", "2025-02-29"]], "s string")
    got = [r[0] for r in df.select(strict_iso_date("s")).collect()]
    assert got == [dt.date(2025, 3, 4), None, None, None, None]


def test_format_classes(spark):
    values = ["2025-03-04", "04/03/2025", "04/13/2025", "2025/03/04", "2025-3-4", "soon", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(date_format_class("s")).collect()]
    assert got == ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd", "lenient", "unparsed", "null"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = df.select(utc_date(F.col("t"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = df.select(utc_date(F.col("t"))).collect()[0][0]
    assert local == utc


YEARS = {
    "12025-03-04": "+12025-03-04",
    "+12025-03-04": "+12025-03-04",
    "+12025/03/04": "+12025-03-04",
    "04/03/-2025": "-2025-03-04",
    "-2025": "-2025-01-01",
    "-2025-7": "-2025-07-01",
    "0012025": "+12025-01-01",
    "1234567-1-2 at noon": "+1234567-01-02",
    "12345678": None,
    "12025/03/04": None,
    "+2025/03/04": None,
    "++2025": None,
}


def test_years_with_a_sign_or_more_digits(spark):
    frame = spark.createDataFrame([(t,) for t in YEARS], "t string")
    got = {r.t: r.d for r in frame.select("t", parse_mixed_date("t").cast("string").alias("d")).collect()}
    assert got == YEARS
    assert frame.where(strict_iso_date("t").isNotNull()).count() == 0
