"""Check-in level operators: conforming, enrichment and per-user counters.

Every function here returns one row per input check-in; re-delivered rows are
separate check-ins and nothing is dropped or multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.geo import approx_distance_km, geohash
from venuescope.functions.times import parse_utc_time
from venuescope.operators.ordering import PAGE_ROWS, busy_keys, day_bucket, of_busy, of_others, position_within, spread
from venuescope.operators.ratings import pair_ratings

ENRICHED_COLUMNS = [
    "id", "user_id", "venue_id", "latitude", "longitude", "c_latitude", "c_longitude",
    "dst", "v_gh4", "created_at", "total_chk", "checkin_seq", "total_venue_chk",
]


def conform_checkins(checkins: DataFrame) -> DataFrame:
    """Parse ``created_at`` to a UTC timestamp and rename the reported position.

    Output: id, user_id, venue_id, c_latitude, c_longitude, created_at.
    """
    return checkins.select(
        "id", "user_id", "venue_id",
        F.col("latitude").alias("c_latitude"),
        F.col("longitude").alias("c_longitude"),
        parse_utc_time("created_at").alias("created_at"),
    )


def checkins_with_venue(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Attach the venue position to every check-in; unknown venues get NULL.

    The venue side is reduced to its three columns before the left join, so the
    join can be planned as a broadcast when venues is small and as a shuffle
    join otherwise.
    """
    v = venues.select(
        F.col("id").alias("_v_id"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
    )
    c = checkins.select(
        "id", "user_id", "venue_id",
        F.col("latitude").alias("c_latitude"),
        F.col("longitude").alias("c_longitude"),
        *[c for c in checkins.columns if c not in ("id", "user_id", "venue_id", "latitude", "longitude")],
    )
    joined = c.join(v, c["venue_id"] == v["_v_id"], "left").drop("_v_id")
    return joined


def checkins_with_rating(checkins: DataFrame, ratings: DataFrame) -> DataFrame:
    """Attach the mean rating of the check-in's (user, venue) pair; NULL if unrated.

    Ratings are averaged per pair before the join, so repeated ratings never
    multiply check-in rows.
    """
    pr = pair_ratings(ratings)
    c = checkins.select("id", "user_id", "venue_id")
    return c.join(pr, ["user_id", "venue_id"], "left").select("id", "user_id", "venue_id", "rating")


def user_checkin_total(checkins: DataFrame) -> DataFrame:
    """Put each user's all-time check-in count on every check-in (NULL users form one group)."""
    totals = checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_chk"))
    return _join_null_safe(checkins.select("id", "user_id"), totals, ["user_id"])


def user_venue_total(checkins: DataFrame) -> DataFrame:
    """Put the all-time count of the (user, venue) pair on each check-in, NULL matching NULL."""
    totals = checkins.groupBy("user_id", "venue_id").agg(F.count(F.lit(1)).alias("total_venue_chk"))
    return _join_null_safe(checkins.select("id", "user_id", "venue_id"), totals, ["user_id", "venue_id"])


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL equals NULL; ``right`` is unique on the keys."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"_r_{k}" for k in keys])


def checkin_sequence(checkins: DataFrame) -> DataFrame:
    """Number each user's check-ins from 1 by parsed time (NULL first), then id.

    Output: id, user_id, created_at, checkin_seq.
    """
    conformed = checkins.select("id", "user_id", parse_utc_time("created_at").alias("created_at"))
    return sequence_by_time(conformed)


def sequence_by_time(df: DataFrame, size_name: str | None = None) -> DataFrame:
    """Add ``checkin_seq``: position in the user's timeline by time (NULL first), then id.

    Rows are numbered per (user, day) and offset by the user's earlier days, so
    one busy account is spread over one task per day of activity.
    """
    return position_within(
        df, ["user_id"], [F.col("created_at").asc_nulls_first(), F.col("id").asc()],
        "checkin_seq", bucket=day_bucket("created_at"), size_name=size_name)


def checkin_offset(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Approximate km between each check-in's venue and the position the device reported."""
    j = checkins_with_venue(checkins, venues)
    return j.select(
        "id", "venue_id",
        approx_distance_km("latitude", "longitude", "c_latitude", "c_longitude").alias("dst"),
    )


def enrich_rows(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Row-level enrichment: venue position and cell, offset distance and parsed time.

    Needs no per-user state, so it runs unchanged on a stream of check-ins
    joined to a static venues table.
    """
    base = checkins_with_venue(conform_checkins_keep_position(checkins), venues)
    return base.select(
        "id", "user_id", "venue_id", "latitude", "longitude", "c_latitude", "c_longitude",
        approx_distance_km("latitude", "longitude", "c_latitude", "c_longitude").alias("dst"),
        geohash("latitude", "longitude", 4).alias("v_gh4"),
        "created_at",
    )


def enriched_checkins(checkins: DataFrame, venues: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The enriched check-in table (``checkins_agg``).

    Venue position and cell, offset distance, parsed time, the user's total
    count, the position in the user's timeline and the (user, venue) count.
    Only users with more than ``page_rows`` check-ins are spread over tasks.
    """
    busy = busy_keys([checkins.select("user_id")], page_rows)
    return (short_timelines(of_others(checkins, "user_id", busy), venues, rows=checkins.count())
            .unionByName(long_timelines(of_busy(checkins, "user_id", busy), venues)))


def long_timelines(checkins: DataFrame, venues: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """The rows of ``enriched_checkins`` for users with any number of check-ins.

    The timeline position is numbered per (user, day), so the automated
    account's check-ins spread over many tasks; the pair count is a partial
    aggregate joined back on the pair. With ``ratings``, the pair's mean ``rating``
    comes with its count (NULL if unrated or an id is NULL).
    """
    timeline = sequence_by_time(conform_checkins_keep_position(checkins), size_name="total_chk")
    base = checkins_with_venue(timeline, venues)
    base = base.select(
        "id", "user_id", "venue_id", "latitude", "longitude", "c_latitude", "c_longitude",
        approx_distance_km("latitude", "longitude", "c_latitude", "c_longitude").alias("dst"),
        geohash("latitude", "longitude", 4).alias("v_gh4"),
        "created_at", "total_chk", "checkin_seq",
    )
    pair_totals = checkins.groupBy("user_id", "venue_id").agg(
        F.count(F.lit(1)).alias("total_venue_chk"))
    if ratings is None:
        return _join_null_safe(base, pair_totals, ["user_id", "venue_id"]).select(*ENRICHED_COLUMNS)
    pair_totals = pair_totals.join(pair_ratings(ratings), ["user_id", "venue_id"], "left")
    return _join_null_safe(base, pair_totals, ["user_id", "venue_id"]).select(*ENRICHED_COLUMNS, "rating")


def short_timelines(checkins: DataFrame, venues: DataFrame, ratings: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """The rows of ``enriched_checkins``, with ``rating`` if there are ratings, for users who have few of either.

    Both are sent to the task of their user once, where everything is counted
    and ordered. The result stays there, so it can be grouped by user without another shuffle.
    ``rows``, about the number of check-ins and ratings, tells over how many tasks to spread them.
    """
    visits = checkins_with_venue(conform_checkins_keep_position(checkins), venues).withColumn("_visit", F.lit(True))
    events, rating = visits, []
    if ratings is not None:
        events, rating = events.unionByName(ratings.select("user_id", "venue_id", "rating"), allowMissingColumns=True), ["rating"]
    user, pair = Window.partitionBy("user_id"), Window.partitionBy("user_id", "venue_id")
    known = F.col("user_id").isNotNull() & F.col("venue_id").isNotNull()
    return (spread(events, "user_id", rows=rows)
            .withColumns({"total_venue_chk": F.count("_visit").over(pair), **{c: F.when(known, F.avg(c).over(pair)) for c in rating}})
            .where("_visit")
            .withColumns({"total_chk": F.count(F.lit(1)).over(user),
                          "checkin_seq": F.row_number().over(user.orderBy(F.col("created_at").asc_nulls_first(), F.col("id")))})
            .withColumns({"dst": approx_distance_km("latitude", "longitude", "c_latitude", "c_longitude"),
                          "v_gh4": geohash("latitude", "longitude", 4)})
            .select(*ENRICHED_COLUMNS, *rating))


def conform_checkins_keep_position(checkins: DataFrame) -> DataFrame:
    """Parse the time but keep the reported position under its source names."""
    return checkins.select(
        "id", "user_id", "venue_id", "latitude", "longitude",
        parse_utc_time("created_at").alias("created_at"),
    )
