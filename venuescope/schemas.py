"""Declared schemas of the five source tables.

Sources are read with these schemas instead of inferring them, and ``rating``
is conformed from bigint to double on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

VENUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CHECKINS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("created_at", T.StringType()),
])

RATINGS_STORED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("rating", T.LongType()),
])

SOCIALGRAPH = T.StructType([
    T.StructField("first_user_id", T.LongType()),
    T.StructField("second_user_id", T.LongType()),
])

SOURCES = {
    "users": USERS,
    "venues": VENUES,
    "checkins": CHECKINS,
    "ratings": RATINGS_STORED,
    "socialgraph": SOCIALGRAPH,
}

SOURCE_NAMES = tuple(SOURCES)

# Column used to split a parallel read of each source into ranges.
SPLIT_COLUMNS = {
    "users": "id",
    "venues": "id",
    "checkins": "id",
    "ratings": "user_id",
    "socialgraph": "first_user_id",
}
