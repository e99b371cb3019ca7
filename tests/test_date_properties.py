"""Mixed-format order dates against a brute-force Python parser of the same
rules, over generated date-like text (without year 0, which Python dates cannot
hold; later years than they hold are checked by a year of the same calendar)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions.dates import parse_mixed_date

STRICT = (
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2})", "ymd"),
    (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "dmy"),
    (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "mdy"),
    (r"([0-9]{4})/([0-9]{2})/([0-9]{2})", "ymd"),
)
LENIENT = r"[ \t\n\r\f\v]*([0-9]{4,7})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?[ \t\n\r\f\v]*"


LAST_DAY = 2**31 - 1  # days since 1970 that a date column can hold
CYCLE = 146_097  # days of 400 years, after which the calendar repeats


def real_date(y, m, d):
    """The date as Spark writes it, if it exists."""
    cycles = max(0, (int(y) - 2000) // 400)
    try:
        day = dt.date(int(y) - 400 * cycles, int(m), int(d))
    except ValueError:
        return None
    if day.toordinal() - dt.date(1970, 1, 1).toordinal() + CYCLE * cycles > LAST_DAY:
        return None
    return f"{'+' if int(y) > 9999 else ''}{int(y):04d}-{day:%m-%d}"


def brute_force(text):
    if text is None:
        return None
    for pattern, order in STRICT:
        m = re.fullmatch(pattern, text)
        if m:
            parts = dict(zip(order, m.groups()))
            found = real_date(parts["y"], parts["m"], parts["d"])
            if found:
                return found
    m = re.fullmatch(LENIENT, text, flags=re.DOTALL)
    if m:
        year, month, day = m.groups()
        return real_date(year, month or 1, day or 1)
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
year = st.one_of(st.integers(1000, 2999).map(str), st.text(alphabet="0123456789", min_size=1, max_size=5))
two = st.one_of(st.integers(0, 32).map(lambda v: f"{v:02d}"), digits)
sep = st.sampled_from(["-", "/", ".", ""])
space = st.sampled_from(["", " ", "  ", "\t", "\n"])
tail = st.sampled_from(["", " 10:00", "T10:22:00", "T", " x", "x", "Z", ":"])


@st.composite
def date_text(draw):
    a, b, c = draw(year), draw(two), draw(two)
    shape = draw(st.sampled_from(["ymd", "dmy", "ym", "y", "free"]))
    if shape == "ymd":
        body = f"{a}{draw(sep)}{b}{draw(sep)}{c}"
    elif shape == "dmy":
        body = f"{b}{draw(sep)}{c}{draw(sep)}{a}"
    elif shape == "ym":
        body = f"{a}{draw(sep)}{b}"
    elif shape == "y":
        body = a
    else:
        body = draw(st.text(alphabet="0123456789-/ T:", max_size=12))
    return f"{draw(space)}{body}{draw(tail)}{draw(space)}"


# Many texts per example, so each example costs one Spark job.
BATCHED = [HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large]
TEXTS = st.one_of(date_text().filter(lambda t: "0000" not in t), st.none())


def test_years_of_more_than_four_digits(spark):
    texts = ["253600", "25360-2-29", "25361-2-29", "5881580-07-11", "5881580-07-12", "9999999", "12345678"]
    parsed = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_mixed_date("s").cast("string")).collect()
    assert [r[0] for r in parsed] == [brute_force(t) for t in texts]
    assert [r[0] for r in parsed][:4] == ["+253600-01-01", "+25360-02-29", None, "+5881580-07-11"]


@settings(max_examples=4, deadline=None, suppress_health_check=BATCHED)
@given(st.lists(TEXTS, min_size=200, max_size=400))
def test_parse_mixed_date_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    parsed = df.select("i", parse_mixed_date("s").cast("string").alias("d"))
    got = {r["i"]: r["d"] for r in parsed.collect()}
    want = {i: brute_force(t) for i, t in enumerate(texts)}
    bad = [(texts[i], got[i], want[i]) for i in want if got[i] != want[i]]
    assert not bad, bad[:5]
