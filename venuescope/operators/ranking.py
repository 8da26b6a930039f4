"""Orderings, cohorts and pages over profile users and scores.

The global ordering numbers users within groups of equal activity, and adds the
number of more active users from a count per activity. Cohorts and
pages of a fixed size are top-k queries, which Spark runs as a per-partition
top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.operators.ordering import position_within, rank_within
from venuescope.operators.ratings import profile_users, rated_interactions
from venuescope.operators.scoring import share_of_user_max

COHORT_SIZE = 10


def normalize_scores(checkins: DataFrame, venues: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each rated visited pair with ``relative`` = rating / the user's largest rating."""
    rows = rated_interactions(checkins, venues, ratings).select("user_id", "venue_id", "rating")
    return share_of_user_max(rows, "rating", "relative").select(
        "user_id", "venue_id", "rating", "relative")


def activity(users: DataFrame, checkins: DataFrame) -> DataFrame:
    """Profile users with their check-in count: user_id, total_chk."""
    return profile_users(users, checkins).select(F.col("id").alias("user_id"), "total_chk")


def _activity_order() -> list:
    return [F.col("total_chk").desc(), F.col("user_id").asc()]


def profiles_by_activity(users: DataFrame, checkins: DataFrame) -> DataFrame:
    """All profile users numbered by check-in count descending, then id: user_id, total_chk, position."""
    rows = activity(users, checkins)
    # Users of equal activity are numbered by ranges of 65,536 ids, then moved behind all more active ones.
    equal = position_within(rows, ["total_chk"], [F.col("user_id").asc()], "_place",
                            bucket=F.floor(F.col("user_id") / F.lit(65536)))
    more_active = Window.orderBy(F.col("total_chk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("total_chk").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col("total_chk").alias("_total"), F.coalesce(F.sum("_n").over(more_active), F.lit(0)).alias("_before")))
    return equal.join(before, F.col("total_chk").eqNullSafe(F.col("_total"))).select(
        "user_id", "total_chk", (F.col("_before") + F.col("_place")).cast("int").alias("position"))


def _numbered_top(df: DataFrame, order, n: int, skip: int = 0, name: str = "position") -> DataFrame:
    """Rows ``skip + 1`` to ``skip + n`` of ``df`` in ``order``, numbered from ``skip + 1``."""
    top = df.orderBy(*order).limit(skip + n)
    w = Window.orderBy(*order)
    numbered = top.withColumn(name, F.row_number().over(w))
    return numbered.where(F.col(name) > F.lit(skip))


def top_active_users(users: DataFrame, checkins: DataFrame, k: int = COHORT_SIZE) -> DataFrame:
    """The k most active profile users: user_id, total_chk, position."""
    return _numbered_top(activity(users, checkins), _activity_order(), k)


def result_page(users: DataFrame, checkins: DataFrame, page_size: int = 10, offset: int = 10) -> DataFrame:
    """Profile users ``offset + 1`` to ``offset + page_size`` in activity order."""
    return _numbered_top(activity(users, checkins), _activity_order(), page_size, skip=offset)


def friend_counts(users: DataFrame, checkins: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Profile users with the number of distinct listed friends (NULL if they list nobody)."""
    p = profile_users(users, checkins).select(F.col("id").alias("user_id"))
    friends = (socialgraph.select("first_user_id", "second_user_id").distinct()
               .groupBy("first_user_id").agg(F.count("second_user_id").cast("int").alias("friend_count")))
    return p.join(friends, p["user_id"] == friends["first_user_id"], "left").select("user_id", "friend_count")


def top_connected_users(users: DataFrame, checkins: DataFrame, socialgraph: DataFrame,
                        k: int = COHORT_SIZE) -> DataFrame:
    """The k profile users listing the most distinct friends, NULL counts last."""
    order = [F.col("friend_count").desc_nulls_last(), F.col("user_id").asc()]
    return _numbered_top(friend_counts(users, checkins, socialgraph), order, k)


def rank_per_user(users: DataFrame, checkins: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Each profile user's k best-rated visited venues: user_id, venue_id, rating, rank."""
    from venuescope.operators.scoring import profile_pair_stats

    rated = profile_pair_stats(users, checkins, ratings).where(F.col("rating").isNotNull())
    ranked = rank_within(rated.select("user_id", "venue_id", "rating"), ["user_id"],
                         [F.col("rating").desc(), F.col("venue_id").asc()], "rank", limit=k)
    return ranked.select("user_id", "venue_id", "rating", "rank")


def in_cohort(df: DataFrame, cohort: DataFrame, col: str = "user_id") -> DataFrame:
    """Restrict ``df`` to the users of a cohort frame with a ``user_id`` column."""
    return df.join(cohort.select(F.col("user_id").alias(col)), col, "left_semi")
