"""Pair-level tables: mean ratings, visits and the rating matrix.

The flat user-venue summary is the centre of the scorers: one row per visited
(user, venue) pair with the latest visit, the visit count and the pair rating.
All of these are partial aggregates, so a hot user or venue is combined on the
map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import geohash
from venuescope.functions.times import parse_utc_time


def pair_ratings(ratings: DataFrame) -> DataFrame:
    """One mean rating per (user_id, venue_id); repeats and re-ratings each count, 0 is a value.

    ``avg`` ignores NULL ratings and is NULL when a pair has only NULLs.
    """
    return ratings.groupBy("user_id", "venue_id").agg(F.avg("rating").alias("rating"))


def profile_users(users: DataFrame, checkins: DataFrame) -> DataFrame:
    """Known users with at least one check-in: id, u_latitude, u_longitude, total_chk.

    The check-in count is aggregated before the join, so the join sees one row
    per user on both sides.
    """
    counts = (checkins.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("total_chk")))
    u = users.select(F.col("id"), F.col("latitude").alias("u_latitude"),
                     F.col("longitude").alias("u_longitude"))
    return u.join(counts, u["id"] == counts["user_id"], "inner").select(
        "id", "u_latitude", "u_longitude", "total_chk")


def visits(checkins: DataFrame, with_last: bool = False) -> DataFrame:
    """Visited (user, venue) pairs with non-NULL ids: user_id, venue_id, visits[, last_visit]."""
    c = checkins.where(F.col("user_id").isNotNull() & F.col("venue_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("visits")]
    if with_last:
        aggs.append(F.max(parse_utc_time("created_at")).alias("last_visit"))
    return c.groupBy("user_id", "venue_id").agg(*aggs)


def user_venue_summary(users: DataFrame, checkins: DataFrame, ratings: DataFrame) -> DataFrame:
    """One record per (profile user, non-NULL venue): last_visit, rating, visits.

    Venues absent from ``venues`` are kept; users must be known.
    """
    v = visits(checkins, with_last=True)
    known = users.select(F.col("id").alias("user_id"))
    v = v.join(known, "user_id", "left_semi")
    pr = pair_ratings(ratings)
    return v.join(pr, ["user_id", "venue_id"], "left").select(
        "user_id", "venue_id", "last_visit", "rating", "visits")


def interactions(checkins: DataFrame, venues: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rating matrix: one row per distinct visited (user_id, venue_id), NULL ids included.

    Columns: user_id, venue_id, v_gh4, total_venue_chk, rating. Ratings of pairs
    without a check-in do not appear; a NULL id gives a NULL rating.
    """
    pairs = checkins.groupBy("user_id", "venue_id").agg(
        F.count(F.lit(1)).alias("total_venue_chk"))
    cells = venues.select(F.col("id").alias("_v_id"),
                          geohash("latitude", "longitude", 4).alias("v_gh4"))
    with_cell = pairs.join(cells, pairs["venue_id"] == cells["_v_id"], "left").drop("_v_id")
    pr = pair_ratings(ratings)
    return with_cell.join(pr, ["user_id", "venue_id"], "left").select(
        "user_id", "venue_id", "v_gh4", "total_venue_chk", "rating")


def rated_interactions(checkins: DataFrame, venues: DataFrame, ratings: DataFrame) -> DataFrame:
    """Interactions with non-NULL user_id, venue_id and rating: the model's input rows."""
    return interactions(checkins, venues, ratings).where(
        F.col("user_id").isNotNull() & F.col("venue_id").isNotNull() & F.col("rating").isNotNull())
