"""Rounding agrees with Python's round on the exact double, in a real session."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions.numeric import round2, round_half_even, utc_date

cents = st.integers(min_value=-10**8, max_value=10**8).map(lambda c: c / 100)
ratios = st.sampled_from([1.5, 2.5, 3.0, 5.0, 0.37])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(cents, cents, ratios), min_size=200, max_size=400))
def test_round2_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "entry double, delta double, reward double")
    out = df.select("entry", "delta", "reward", round2(F.col("entry") + F.col("delta") * F.col("reward")).alias("r"))
    for r in out.collect():
        assert r.r == round(r.entry + r.delta * r.reward, 2)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=100, max_size=300))
def test_qty_rounding_matches_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs] + [(0.5,), (1.5,), (2.5,), (-2.5,)], "x double")
    for r in df.select("x", round_half_even(F.col("x")).alias("q")).collect():
        assert r.q == round(r.x)


def test_half_cent_ties(spark):
    values = [i / 1000 for i in range(-5005, 5005, 10)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round2(F.col("x")).alias("r")).collect():
        assert r.r == round(r.x, 2)


def test_utc_date_independent_of_session_zone(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2031, 3, 3, 23, 30),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = df.select(utc_date(F.col("ts")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2031, 3, 3)
