"""Positions within groups against a direct sort, including a group that dominates the table."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuescope.operators.ordering import descending_bucket, position_within


def _expected(rows, desc=False):
    """Positions by a plain sort: ascending with NULLs first, or descending with NULLs last."""
    groups = {}
    for g, v, i in rows:
        groups.setdefault(g, []).append((v, i))
    out = {}
    for items in groups.values():
        if desc:
            ordered = sorted(items, key=lambda t: (t[0] is None, -(t[0] or 0.0), t[1]))
        else:
            ordered = sorted(items, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
        for pos, (_, i) in enumerate(ordered, start=1):
            out[i] = pos
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=300))
def test_ascending_positions(spark, data):
    rows = [(g, v, i) for i, (g, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "g bigint, v bigint, i bigint")
    got = position_within(df, ["g"], [F.col("v").asc_nulls_first(), F.col("i").asc()], "pos",
                          bucket=F.floor(F.col("v") / F.lit(7)), size_name="n").collect()
    assert {r["i"]: r["pos"] for r in got} == _expected(rows)
    sizes = {}
    for g, _, _ in rows:
        sizes[g] = sizes.get(g, 0) + 1
    assert all(r["n"] == sizes[r["g"]] for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
                min_size=1, max_size=300))
def test_descending_positions_with_nulls_last(spark, data):
    rows = [(g, v, i) for i, (g, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "g bigint, v double, i bigint")
    got = position_within(df, ["g"], [F.col("v").desc_nulls_last(), F.col("i").asc()], "pos",
                          bucket=descending_bucket("v", 0.5)).collect()
    assert {r["i"]: r["pos"] for r in got} == _expected(rows, desc=True)


def test_one_group_holding_most_rows(spark):
    n = 20000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 50).cast("long").alias("g"),
        ((F.col("id") * 7919) % 100000).alias("v"), F.col("id").alias("i"))
    got = position_within(df, ["g"], [F.col("v").asc(), F.col("i").asc()], "pos",
                          bucket=F.floor(F.col("v") / F.lit(1000)))
    w = got.where("g = 1")
    stats = w.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    bad = w.alias("a").join(w.alias("b"), (F.col("a.pos") + 1 == F.col("b.pos"))).where(
        (F.col("a.v") > F.col("b.v")) | ((F.col("a.v") == F.col("b.v")) & (F.col("a.i") > F.col("b.i"))))
    assert bad.count() == 0
