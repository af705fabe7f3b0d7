"""Field rules against a plain-Python statement of them, on generated text.

Each generated example is a batch of lines evaluated by Spark in one job,
so the number of Spark jobs stays small."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewlens.functions import fields as fx

# Characters that matter to the rules: separators, padding (including
# controls and U+00A0), quotes, signs, ASCII and Arabic-Indic digits, letters.
ALPHABET = [",", " ", "\t", "\x00", "\x1f", "\u00a0", '"', "+", "-", ".", "e", "x", "a", "Z",
            "0", "1", "2", "7", "9", "\u0663", ":", "\r"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=150)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_model(s: str) -> list[str]:
    """Java's String.split(","): every comma splits, trailing empties go."""
    parts = s.split(",")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim_model(s: str) -> str:
    """Java's String.trim(): strip U+0000 to U+0020 at both ends."""
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def duration_model(s: str):
    """Optional sign then ASCII digits, within the signed 32-bit range."""
    body = s[1:] if s[:1] in "+-" else s
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(s)
    return value if -(2**31) <= value < 2**31 else None


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", expr).collect())]


@SETTINGS
@given(values=LINES)
def test_split_matches_java_split(spark, values):
    assert _eval(spark, values, fx.split_fields(F.col("v"))) == [split_model(v) for v in values]


@SETTINGS
@given(values=LINES)
def test_trim_matches_java_trim(spark, values):
    assert _eval(spark, values, fx.trim_controls(F.col("v"))) == [trim_model(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(
    st.text(alphabet=["+", "-", "0", "1", "9", "\u0663", " ", "."], max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.integers(min_value=0, max_value=2**31).map(lambda n: "+" + "0" * 5 + str(n)),
), min_size=1, max_size=150))
def test_duration_matches_rule(spark, values):
    assert _eval(spark, values, fx.parse_duration(F.col("v"))) == [duration_model(v) for v in values]


@SETTINGS
@given(values=st.lists(st.tuples(
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.sampled_from(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y/%m/%d %H:%M:%S"]),
), min_size=1, max_size=100))
def test_timestamp_only_in_exact_form(spark, values):
    texts = [t.strftime(f) for t, f in values]
    expected = [t.replace(microsecond=0) if f == "%Y-%m-%d %H:%M:%S" else None for t, f in values]
    assert _eval(spark, texts, fx.parse_timestamp(F.col("v"))) == expected


def test_impossible_dates_are_null(spark):
    texts = ["2026-02-29 00:00:00", "2024-02-29 00:00:00", "2026-04-31 10:00:00", "2026-01-01 24:00:00",
             "2026-01-01 23:60:00", "2026-01-01 23:59:60", "2026-13-01 00:00:00"]
    got = _eval(spark, texts, fx.parse_timestamp(F.col("v")))
    assert got == [None, dt.datetime(2024, 2, 29), None, None, None, None, None]
