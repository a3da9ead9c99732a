"""Column functions on small rows built here, odd rows included."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.functions import (
    calendar_columns,
    parse_decimal,
    parse_int,
    parse_long,
)
from reelhouse.plans.warehouse import dim_movies


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_int_accepts_padded_signed_integer_text_only(spark):
    values = ["7", " 7 ", "007", "+5", "-1", "3.5", "123.0", "x", "", None, "99999999999", "\t8"]
    assert _one(spark, values, parse_int("x")) == [7, 7, 7, 5, -1, None, None, None, None, None, None, 8]


def test_parse_long_rejects_fractions_and_letters(spark):
    values = ["1700000000", "1700000000000", "1700000000.0", "x", "", None, " 42"]
    assert _one(spark, values, parse_long("x")) == [1700000000, 1700000000000, None, None, None, None, 42]


def test_parse_decimal(spark):
    values = ["4", "6.0", "-1", " 3.5", "n/a", "4,5", "", None, ".5", "4."]
    assert _one(spark, values, parse_decimal("x")) == [4.0, 6.0, -1.0, 3.5, None, None, None, None, 0.5, 4.0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" +-0123456789.x", max_size=8), min_size=1, max_size=20))
def test_parse_int_matches_python_rule(spark, texts):
    def rule(t):
        s = t.strip(" ")
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isdigit():
            return None
        v = int(s)
        return v if -(2**31) <= v < 2**31 else None

    assert _one(spark, texts, parse_int("x")) == [rule(t) for t in texts]


def test_dim_movies_has_22_columns_and_keeps_rows(spark):
    movies = spark.createDataFrame(
        [("1", "Toy Story (1995)", "Adventure|Animation|Children|Comedy|Fantasy"), ("1", "Toy Story (1995)", None),
         ("movieId", "title", "genres")],
        "movieId string, title string, genres string",
    )
    out = dim_movies(movies)
    assert len(out.columns) == 22 and len(set(out.columns)) == 22
    rows = out.collect()
    assert len(rows) == 3
    assert rows[0]["year"] == 1995 and rows[0]["isFantasy"] and not rows[0]["isDrama"]


def _cal(spark, epochs, tz="UTC", compat=False):
    df = spark.createDataFrame([(e,) for e in epochs], "ts bigint")
    cols = calendar_columns("ts", tz=tz, compat=compat)
    return df.select(*[c.alias(k) for k, c in cols.items()]).collect()


def test_calendar_parts_of_leap_day_and_dst(spark):
    (r,) = _cal(spark, [1709164800])
    assert (r["year"], r["month"], r["dayOfMonth"], r["dayOfWeek"], r["minute"]) == (2024, 2, 29, 5, 0)
    (c,) = _cal(spark, [1709164800], compat=True)
    assert c["dayOfWeek"] == "5" and c["minitue"] == 0
    a, b = _cal(spark, [1710053999, 1710054000], tz="America/New_York")
    assert (a["hour"], a["minute"]) == (1, 59) and (b["hour"], b["minute"]) == (3, 0)


def test_calendar_out_of_range_is_null(spark):
    rows = _cal(spark, [10**15, -(10**15), 253402300799])
    assert rows[0]["year"] is None and rows[1]["year"] is None and rows[2]["year"] == 9999


def test_calendar_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = _cal(spark, [1598006340, 0], tz="Asia/Kolkata")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _cal(spark, [1598006340, 0], tz="Asia/Kolkata")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert la == utc
