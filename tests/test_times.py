"""Strict parsing of check-in time text."""

from __future__ import annotations

import datetime as dt

from venuescope.functions.times import parse_utc_time

CASES = [
    ("2012-01-01 10:00:00", dt.datetime(2012, 1, 1, 10, 0, 0)),
    ("2012-01-01 10:00:00.5", dt.datetime(2012, 1, 1, 10, 0, 0, 500000)),
    ("2013-06-04 10:41:09.773077", dt.datetime(2013, 6, 4, 10, 41, 9, 773077)),
    ("  2012-01-01 10:00:00  ", dt.datetime(2012, 1, 1, 10, 0, 0)),
    ("\t2012-01-01 10:00:00\r\n", dt.datetime(2012, 1, 1, 10, 0, 0)),
    ("1970-01-01\n", dt.datetime(1970, 1, 1)),
    ("1970-01-01", dt.datetime(1970, 1, 1)),
    ("2011-02-30 10:00:00", None),
    ("2012-13-45 25:61:00", None),
    ("0000-00-00 00:00:00", None),
    ("0000-01-01", None),
    ("2012-01-01 24:00:00", None),
    ("2012-01-01 10:00:60", None),
    ("2012-01-01 10:00:00.1234567", None),
    ("12/31/2011 11:59 PM", None),
    ("", None), ("N/A", None), ("NaN", None), ("null", None), ("--", None), ("yesterday", None),
    ("ERR device offline " * 20, None),  # made-up error text for the test
    (None, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "s string")
    got = [r[0] for r in df.select(parse_utc_time("s")).collect()]
    assert got == [want for _, want in CASES]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2012-01-01 10:00:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.selectExpr("s").select(parse_utc_time("s").alias("t")).selectExpr("unix_micros(t)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2012, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
