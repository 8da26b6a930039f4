"""Keeping stored answers current: after a delivery, only the users it affects are scored again.

A new check-in changes the answers of its user and of everyone who lists that
user as a friend. Nobody else's answers can differ, so theirs are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators import scoring
from venuescope.operators.ranking import in_cohort
from venuescope.sources.snapshots import read_dataset, write_dataset
from venuescope.sources.tables import Sources
from venuescope.storage import checkpoint_root


def score_users(s: Sources, only: DataFrame | None = None, as_of=scoring.DEFAULT_AS_OF) -> DataFrame:
    """Friend venues, next places and closeness in one table: result, user_id, item_id, score, rank.

    ``only`` (a frame with ``user_id``) restricts whose answers are computed.
    """
    edges, users, checkins = s.socialgraph, s.users, s.checkins
    if only is not None:
        edges, users, checkins = in_cohort(edges, only, "first_user_id"), in_cohort(users, only, "id"), in_cohort(checkins, only)
    results = {
        "friend_venues": scoring.friend_recommendations(s.users, s.checkins, s.ratings, edges),
        "next_place": scoring.next_place(users, checkins, s.ratings, as_of),
        "closeness": scoring.friend_closeness(s.users, s.checkins, s.ratings, edges).withColumnRenamed("friend_id", "venue_id"),
    }
    parts = [df.select(F.lit(name).alias("result"), "user_id", F.col("venue_id").alias("item_id"), "score", "rank")
             for name, df in results.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def affected_users(s: Sources, delivered: DataFrame) -> DataFrame:
    """``user_id`` of the profile users with a delivered check-in, and of those who list one of them."""
    profiles = scoring.profile_ids(s.users, s.checkins).withColumnRenamed("pid", "user_id")
    changed = in_cohort(profiles, delivered)
    listing = in_cohort(s.socialgraph, changed, "second_user_id").select(F.col("first_user_id").alias("user_id"))
    return changed.unionByName(in_cohort(listing, profiles)).distinct()


def refresh_answers(s: Sources, delivered: DataFrame, path: str, as_of=scoring.DEFAULT_AS_OF) -> DataFrame:
    """Bring the answers stored at ``path`` up to date; return the rows of the affected users.

    ``s`` holds all check-ins, those of ``delivered`` included. The new answers
    become a new version of the dataset once they are complete, so a stop
    part-way changes nothing, and running the refresh again gives the same answers.
    """
    spark = delivered.sparkSession
    checkpoint_root(spark)
    affected = affected_users(s, delivered).checkpoint()
    others = read_dataset(spark, path).join(affected, "user_id", "left_anti")
    write_dataset(others.unionByName(score_users(s, affected, as_of)), path)
    return in_cohort(read_dataset(spark, path), affected).select("result", "user_id", "item_id", "score", "rank")
