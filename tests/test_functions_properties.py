"""Column functions against plain-Python versions of their rules, on generated text."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldbook.functions.dates import parse_compact_date
from fieldbook.functions.values import decimal_value, is_whole_number_or_null, whole_number_int

SPACE = " \t\n\r\f\x0b"
DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
WHOLE = re.compile(r"-?[0-9]+")

# Pieces that make near-misses likely: digits, signs, dots, junk and white space.
TOKENS = st.sampled_from(
    ["0", "7", "12", "-", "+", ".", " ", "\t", "\n", "e", "d", "NaN", "n/a", "T", "O", "1O2", "99999999999", "2147483648"]
)
TEXTS = st.one_of(st.none(), st.lists(TOKENS, max_size=5).map("".join), st.text(max_size=6))

CHECKS = settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _decimal(text):
    if text is None:
        return None
    core = text.strip(SPACE)
    return float(core) if DECIMAL.fullmatch(core) else None


def _whole(text):
    if text is None or not WHOLE.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _day(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


@CHECKS
@given(st.lists(TEXTS, min_size=1, max_size=25))
def test_decimal_value(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(decimal_value("v")).collect()]
    assert got == [_decimal(t) for t in texts]


def test_whole_numbers_are_read_like_other_decimals(spark):
    """A cast to a whole number takes control characters and drops the sign of zero; reading a value does neither."""
    texts = ["0", "-0", "+5", "007", " 12 ", "-31", "\x015", "5\x00", "9007199254740993", "9223372036854775808", "12.", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(decimal_value("v")).collect()]
    assert [repr(v) for v in got] == [repr(_decimal(t)) for t in texts]


@CHECKS
@given(st.lists(TEXTS, min_size=1, max_size=25))
def test_whole_number(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(whole_number_int("v"), is_whole_number_or_null("v")).collect()
    assert [r[0] for r in rows] == [_whole(t) for t in texts]
    assert [r[1] for r in rows] == [t is None or _whole(t) is not None for t in texts]


DAYS = st.one_of(
    st.none(),
    st.dates(min_value=datetime.date(1000, 1, 1), max_value=datetime.date(9999, 12, 31)).map(
        lambda d: d.strftime("%Y%m%d")
    ),
    st.tuples(st.integers(1000, 9999), st.integers(0, 19), st.integers(0, 39)).map(
        lambda t: f"{t[0]:04d}{t[1]:02d}{t[2]:02d}"
    ),
    st.lists(TOKENS, max_size=4).map("".join),
)


@CHECKS
@given(st.lists(DAYS, min_size=1, max_size=25))
def test_compact_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_compact_date("d")).collect()]
    assert got == [_day(t) for t in texts]


def test_compact_dates_every_month_and_day_text(spark):
    years = ["0001", "1582", "1900", "2000", "2016", "2017", "2100", "9999"]
    texts = [f"{y}{m:02d}{d:02d}" for y in years for m in range(100) for d in range(100)]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = {r.d: r.p for r in df.select("d", parse_compact_date("d").alias("p")).collect()}
    assert got == {t: _day(t) for t in texts}
