"""Where people go: moves between venues, and popular places for users without a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.geo import geohash
from venuescope.functions.times import parse_utc_time
from venuescope.operators.checkins import sequence_by_time
from venuescope.operators.ordering import PAGE_ROWS, busy_keys, of_busy, of_others, position_within, rank_within, with_previous
from venuescope.storage import stored

#: Venues suggested to a new user.
SUGGESTED = 10

#: Next venues of one venue that a task may rank at once.
RANKED_AT_ONCE = 100_000


def venue_transitions(checkins: DataFrame, page_rows: int = PAGE_ROWS, ranked_at_once: int = RANKED_AT_ONCE) -> DataFrame:
    """Moves from each venue to the next one that the same user checked in at.

    Re-delivered check-ins count once, and those without a user, a venue or a valid
    time are left out before the order is taken. Two check-ins in a row at one venue are no move.
    Returns ``from_venue_id``, ``to_venue_id``, ``moves``, ``movers`` (distinct users), ``share`` of all moves from the
    venue, and ``rank`` among them by moves, ties to the smaller id.

    Users with more than ``page_rows`` check-ins, and venues with more than ``ranked_at_once`` next
    venues, are spread over tasks; each of the others is dealt with in a single one.
    """
    # Counted by user first, so that a busy pair of venues meets its users already summed up.
    by_user = (_steps(checkins, page_rows).where("from_venue_id != venue_id")
               .groupBy("from_venue_id", F.col("venue_id").alias("to_venue_id"), "user_id").agg(F.count(F.lit(1)).alias("moves")))
    # Stored, as several steps read them.
    pairs = stored(by_user.groupBy("from_venue_id", "to_venue_id").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("movers")), "moves")
    busy = busy_keys([pairs.select("from_venue_id")], ranked_at_once)
    few, many = of_others(pairs, "from_venue_id", busy), of_busy(pairs, "from_venue_id", busy)
    venue, order = Window.partitionBy("from_venue_id"), [F.desc("moves"), F.asc("to_venue_id")]
    few = few.withColumns({"share": F.col("moves") / F.sum("moves").over(venue), "rank": F.row_number().over(venue.orderBy(*order))})
    totals = many.groupBy("from_venue_id").agg(F.sum("moves").alias("all_moves"))
    many = many.join(totals, "from_venue_id").withColumn("share", F.col("moves") / F.col("all_moves")).drop("all_moves")
    # Most pairs of a busy venue have few moves, so equal ones are split by id.
    bucket = F.struct(-F.col("moves"), F.floor(F.col("to_venue_id") / 10_000))
    return few.unionByName(position_within(many, ["from_venue_id"], order, "rank", bucket=bucket))


def _steps(checkins: DataFrame, page_rows: int) -> DataFrame:
    """``user_id`` and ``venue_id`` of each usable check-in, and ``from_venue_id``, the user's venue before."""
    known = checkins.where("user_id IS NOT NULL AND venue_id IS NOT NULL")
    busy = busy_keys([known.select("user_id")], page_rows)

    def timed(rows: DataFrame) -> DataFrame:
        return rows.select("id", "user_id", "venue_id", parse_utc_time("created_at").alias("created_at")).where("created_at IS NOT NULL")

    # Copies of a check-in follow each other at the same venue, so they add no move.
    before = F.lag("venue_id").over(Window.partitionBy("user_id").orderBy("created_at", "id"))
    short = timed(of_others(known, "user_id", busy)).withColumn("from_venue_id", before)
    long = sequence_by_time(timed(of_busy(known, "user_id", busy).dropDuplicates(["id"])))
    long = with_previous(long, "user_id", "checkin_seq", {"from_venue_id": "venue_id"})
    columns = ["user_id", "venue_id", "from_venue_id"]
    return short.select(*columns).unionByName(long.select(*columns))


def new_user_recommendations(users: DataFrame, venues: DataFrame, checkins: DataFrame, n: int = SUGGESTED) -> DataFrame:
    """The ``n`` most visited venues in the home cell of every user who has never checked in.

    Returns ``user_id``, ``venue_id``, ``gh4`` (the cell), ``visitors`` (distinct users who checked in there) and
    ``rank``; ties go to the smaller venue_id. Users without a home, or without a visited venue in its
    cell, get no rows. Venues are ranked once for each cell, so a crowded cell costs no more than its users' results.
    """
    visits = checkins.where("user_id IS NOT NULL AND venue_id IS NOT NULL").select("user_id", "venue_id").distinct()
    visitors = visits.groupBy("venue_id").agg(F.count(F.lit(1)).alias("visitors"))
    cells = venues.select(F.col("id").alias("venue_id"), geohash("latitude", "longitude", 4).alias("gh4")).where("gh4 IS NOT NULL")
    best = rank_within(cells.join(visitors, "venue_id"), ["gh4"], [F.desc("visitors"), F.asc("venue_id")], limit=n)
    seen = checkins.select("user_id").where("user_id IS NOT NULL").distinct()
    new = (users.select(F.col("id").alias("user_id"), geohash("latitude", "longitude", 4).alias("gh4"))
           .join(seen, "user_id", "left_anti"))
    return new.join(best, "gh4").select("user_id", "venue_id", "gh4", "visitors", "rank")
