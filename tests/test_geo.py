"""Geohash cells and prefix distances against known vectors and a bisection encoder."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuescope.functions import geo

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisect_geohash(lat: float, lon: float, chars: int) -> str:
    """Geohash by interval halving; a point on an edge goes to the upper half."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(chars * 5):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    return "".join(ALPHABET[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, len(bits), 5))


KNOWN = [
    (42.2077950049541, -83.3562970161438, "dps8p5ty1x20"),
    (32.8140177, -96.9488945, "9vg49vegx028"),
    (57.64911, 10.40744, "u4pruydqqvj8"),
    (42.6, -5.6, "ezs42e44yx96"),
    (0.0, 0.0, "s00000000000"),
    (90.0, 180.0, "zzzzzzzzzzzz"),
    (-90.0, -180.0, "000000000000"),
]


def test_known_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in KNOWN], "lat double, lon double")
    got = [r[0] for r in df.select(geo.geohash("lat", "lon", 12)).collect()]
    assert got == [g for _, _, g in KNOWN]
    got4 = [r[0] for r in df.select(geo.geohash("lat", "lon", 4)).collect()]
    assert got4 == [g[:4] for _, _, g in KNOWN]


def test_missing_coordinates_give_null(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("nan")), (None, None)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    out = df.select(geo.geohash("lat", "lon", 4).alias("g"),
                    geo.approx_distance_km("lat", "lon", F.lit(1.0), F.lit(1.0)).alias("d"),
                    geo.approx_distance_km(F.lit(1.0), F.lit(1.0), "lat", "lon").alias("d2")).collect()
    assert all(r["g"] is None and r["d"] is None and r["d2"] is None for r in out)


def test_distance_table(spark):
    df = spark.createDataFrame([(42.2077950049541, -83.3562970161438, 32.8140177, -96.9488945),
                                (42.6, -5.6, 42.6, -5.6)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.approx_distance_km("a", "b", "c", "d")).collect()]
    assert got == [20000.0, 0.0006]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=200, max_size=200))
def test_cells_match_bisection(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r[0] for r in df.select(geo.geohash("lat", "lon", 12)).collect()]
    assert got == [bisect_geohash(a, b, 12) for a, b in points]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.floats(-60, 60), st.floats(-170, 170), st.floats(-0.5, 0.5),
                          st.floats(-0.5, 0.5)), min_size=200, max_size=200))
def test_distance_follows_common_prefix_and_is_symmetric(spark, rows):
    pts = [(a, b, a + da, b + db) for a, b, da, db in rows]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    out = df.select(geo.approx_distance_km("a", "b", "c", "d").alias("x"),
                    geo.approx_distance_km("c", "d", "a", "b").alias("y")).collect()
    for (a, b, c, d), r in zip(pts, out):
        g1, g2 = bisect_geohash(a, b, 12), bisect_geohash(c, d, 12)
        p = 0
        while p < 10 and g1[p] == g2[p]:
            p += 1
        assert math.isclose(r["x"], geo.PREFIX_DISTANCE_KM[p]) and r["x"] == r["y"]


def test_sql_functions_agree_with_columns(spark):
    geo.register_sql_functions(spark)
    df = spark.createDataFrame([(a, b) for a, b, _ in KNOWN] + [(None, 1.0)], "lat double, lon double")
    df.createOrReplaceTempView("geo_points")
    sql = spark.sql("SELECT encode_geohash(lat, lon) AS g, approx_dist(lat, lon, 42.6, -5.6) AS d "
                    "FROM geo_points").collect()
    cols = df.select(geo.geohash("lat", "lon", 4).alias("g"),
                     geo.approx_distance_km("lat", "lon", F.lit(42.6), F.lit(-5.6)).alias("d")).collect()
    assert [tuple(r) for r in sql] == [tuple(r) for r in cols]


def test_cells_are_built_of_few_columns(spark, monkeypatch):
    """Tables of constants reach Spark as one text; a column for each value would take the driver seconds."""
    made, lit = [], F.lit
    monkeypatch.setattr(F, "lit", lambda value: made.append(value) or lit(value))
    geo.geohash("lat", "lon", 4)
    assert len(made) < 50
