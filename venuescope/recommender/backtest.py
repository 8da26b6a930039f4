"""How often the answers given on past check-ins name the venue each user went to next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.times import parse_utc_time
from venuescope.operators import scoring
from venuescope.operators.ranking import in_cohort

CUTOFF = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
METHODS = ("friend_venues", "next_place")


def next_venues(users: DataFrame, history: DataFrame, later: DataFrame) -> DataFrame:
    """``user_id`` and ``target``: the first later venue of every known user who has a history."""
    first = (later.where("venue_id IS NOT NULL").groupBy("user_id")
             .agg(F.min(F.struct("at", "id", "venue_id"))["venue_id"].alias("target")))
    return in_cohort(first, users.withColumnRenamed("id", "user_id")).join(history.select("user_id"), "user_id", "left_semi")


def backtest(users: DataFrame, checkins: DataFrame, ratings: DataFrame, socialgraph: DataFrame,
             cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Score both recommenders on the check-ins before ``cutoff`` against those after it.

    One row per method: ``users`` with a history and a next venue, those
    ``answered`` at all, those whose next venue is ``listed`` or in the
    ``top10``, and the mean reciprocal rank ``mrr`` over all of them. Check-ins
    without a valid time take no part; ratings have no time, so all count. Only
    the tested users are scored.
    """
    timed = checkins.withColumn("at", parse_utc_time("created_at")).where("at IS NOT NULL")
    history, later = timed.where(F.col("at") < F.lit(cutoff)), timed.where(F.col("at") >= F.lit(cutoff))
    targets = next_venues(users, history, later)
    past = history.drop("at")
    friends = scoring.friend_recommendations(users, past, ratings, in_cohort(socialgraph, targets, "first_user_id"))
    places = scoring.next_place(in_cohort(users, targets, "id"), in_cohort(past, targets), ratings, as_of=cutoff)

    answers = friends.withColumn("method", F.lit(METHODS[0])).unionByName(places.withColumn("method", F.lit(METHODS[1])))
    found = (answers.join(targets, "user_id").groupBy("method", "user_id")
             .agg(F.min(F.when(F.col("venue_id") == F.col("target"), F.col("rank"))).alias("place"), F.lit(True).alias("any")))
    methods = F.explode(F.array(*map(F.lit, METHODS)))
    figures = (targets.select("user_id", methods.alias("method")).join(found, ["method", "user_id"], "left").groupBy("method")
               .agg(F.count(F.lit(1)).alias("users"), F.count("any").alias("answered"), F.count("place").alias("listed"),
                    F.count_if(F.col("place") <= 10).alias("top10"), F.avg(F.coalesce(1 / F.col("place"), F.lit(0.0))).alias("mrr")))
    both = users.sparkSession.createDataFrame([(m,) for m in METHODS], "method string")
    return both.join(figures, "method", "left").select(
        "method", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("users", "answered", "listed", "top10")], "mrr")
