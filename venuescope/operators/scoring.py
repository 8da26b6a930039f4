"""The per-user scorers: friends' venues, next place and friend closeness.

Each scorer is a join-and-aggregate over the flat user-venue summary and the
edge list, for every user at once. Repeated edges are first collapsed to a
weight, so the fan-out of a join is edges times venues per friend, never edges
times check-ins. Scores are ranked within each user by ``position_within``,
which does not route a whole user through one task.

Score comparisons and ranking use values rounded to ``SCORE_DECIMALS`` places,
so rounding noise in a mean cannot flip a branch or swap two equal scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.times import floor_days_between
from venuescope.operators.ordering import descending_bucket, position_within, rank_within, spread
from venuescope.operators.ratings import pair_ratings, profile_users, visits

SCORE_DECIMALS = 9

# Days over which a visit's weight decays by a factor of e.
DECAY_DAYS = 3000.0

DEFAULT_AS_OF = _dt.datetime(2024, 2, 1, 12, 0, 0, tzinfo=_dt.timezone.utc)


def _rounded(c) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, SCORE_DECIMALS)


def profile_ids(users: DataFrame, checkins: DataFrame) -> DataFrame:
    """Ids of profile users (known users with a check-in) as a one-column frame ``pid``."""
    return profile_users(users, checkins).select(F.col("id").alias("pid"))


def profile_pair_stats(users: DataFrame, checkins: DataFrame, ratings: DataFrame,
                       with_last: bool = False) -> DataFrame:
    """Visited pairs of profile users: user_id, venue_id, visits, rating[, last_visit]."""
    v = visits(checkins, with_last=with_last)
    v = v.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return v.join(pair_ratings(ratings), ["user_id", "venue_id"], "left")


def weighted_profile_edges(users: DataFrame, checkins: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Edges between profile users with repeats collapsed to a weight.

    Columns: user_id (lister), friend_id, weight (number of socialgraph rows).
    Self-loops stay.
    """
    pids = profile_ids(users, checkins)
    e = (socialgraph.where(F.col("second_user_id").isNotNull())
         .groupBy("first_user_id", "second_user_id").agg(F.count(F.lit(1)).alias("weight")))
    e = e.join(pids.withColumnRenamed("pid", "first_user_id"), "first_user_id", "left_semi")
    e = e.join(pids.withColumnRenamed("pid", "second_user_id"), "second_user_id", "left_semi")
    return e.select(F.col("first_user_id").alias("user_id"),
                    F.col("second_user_id").alias("friend_id"), "weight")


def _friend_side(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("user_id").alias("friend_id"), "venue_id",
                        F.col("visits").alias("f_visits"), F.col("rating").alias("f_rating"))


def friend_venue_stats(users: DataFrame, checkins: DataFrame, ratings: DataFrame,
                       socialgraph: DataFrame) -> DataFrame:
    """Per (user, venue) reached through edges: friends' mean rating, summed visits, edge terms.

    Each socialgraph row to a profile friend who visited the venue is one term.
    """
    edges = weighted_profile_edges(users, checkins, socialgraph)
    fs = _friend_side(profile_pair_stats(users, checkins, ratings))
    # Few friends share a venue, so adding up before the rows are moved would only cost memory.
    j = spread(edges.join(fs, "friend_id"), "user_id", "venue_id")
    w = F.col("weight")
    rated_w = F.when(F.col("f_rating").isNotNull(), w)
    return j.groupBy("user_id", "venue_id").agg(
        (F.sum(w * F.col("f_rating")) / F.sum(rated_w)).alias("friend_rating"),
        F.sum(w * F.col("f_visits")).alias("friend_visits"),
        F.sum(w).alias("friend_edges"),
    )


def friend_recommendations(users: DataFrame, checkins: DataFrame, ratings: DataFrame,
                           socialgraph: DataFrame, top: int | None = None) -> DataFrame:
    """Friend-suggested venues for every profile user, blended with the user's own rating.

    f is the mean of r(g, v) over socialgraph rows to profile friends g who rated
    v. score is f when the user has no own rating of v, r + f when r >= f, and
    (r + f) / 2 otherwise. Columns: user_id, venue_id, score, rank.
    """
    pairs = profile_pair_stats(users, checkins, ratings)
    edges = weighted_profile_edges(users, checkins, socialgraph)
    return score_friend_venues(pairs, edges, top)


def score_friend_venues(pairs: DataFrame, edges: DataFrame, top: int | None = None) -> DataFrame:
    """The friend-venue scorer over prepared inputs.

    ``pairs``: profile users' visited pairs (user_id, venue_id, rating);
    ``edges``: profile-to-profile edges (user_id, friend_id, weight).
    """
    fs = _friend_side(pairs).where(F.col("f_rating").isNotNull())
    contrib = spread(edges.join(fs, "friend_id"), "user_id", "venue_id").groupBy("user_id", "venue_id").agg(
        (F.sum(F.col("weight") * F.col("f_rating")) / F.sum("weight")).alias("f"))
    own = pairs.select("user_id", "venue_id", F.col("rating").alias("own"))
    scored = contrib.join(own, ["user_id", "venue_id"], "left")
    return _rank_friend_scores(scored, top)


def _rank_friend_scores(scored: DataFrame, top: int | None) -> DataFrame:
    own, f = F.col("own"), F.col("f")
    score = (F.when(own.isNull(), f)
             .when(_rounded(own) >= _rounded(f), own + f)
             .otherwise((own + f) / F.lit(2.0)))
    s = scored.select("user_id", "venue_id", score.alias("score"))
    ranked = rank_within(s, ["user_id"], [_rounded("score").desc(), F.col("venue_id").asc()],
                         "rank", limit=top, bucket=descending_bucket(_rounded("score"), 0.01))
    return ranked.select("user_id", "venue_id", "score", "rank")


def shared_venues(users: DataFrame, checkins: DataFrame, ratings: DataFrame,
                  socialgraph: DataFrame) -> DataFrame:
    """Venues both a user and a listed friend visited, with both ratings and the friend's visits."""
    pairs = profile_pair_stats(users, checkins, ratings)
    edges = weighted_profile_edges(users, checkins, socialgraph)
    return shared_pairs(pairs, edges)


def shared_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Join distinct edges to the friend's and the user's visited pairs on the venue."""
    fs = _friend_side(pairs)
    us = pairs.select("user_id", "venue_id", F.col("rating").alias("user_rating"))
    j = edges.select("user_id", "friend_id").join(fs, "friend_id").join(us, ["user_id", "venue_id"], "inner")
    return j.select("user_id", "friend_id", "venue_id", "user_rating",
                    F.col("f_rating").alias("friend_rating"), F.col("f_visits").alias("friend_visits"))


def friend_closeness(users: DataFrame, checkins: DataFrame, ratings: DataFrame,
                     socialgraph: DataFrame, per: str = "checkin") -> DataFrame:
    """Score each distinct edge by rating agreement on shared venues.

    ``per='checkin'`` weights each shared venue by the friend's visits there;
    ``per='venue'`` counts each shared venue once. A friend with no shared rated
    venue scores 0. Columns: user_id, friend_id, score, rank.
    """
    pairs = profile_pair_stats(users, checkins, ratings)
    edges = weighted_profile_edges(users, checkins, socialgraph)
    return score_closeness(pairs, edges, per)


def score_closeness(pairs: DataFrame, edges: DataFrame, per: str = "checkin") -> DataFrame:
    """The closeness scorer over prepared pairs and edges."""
    if per not in ("checkin", "venue"):
        raise ValueError("per must be 'checkin' or 'venue'")
    sv = shared_pairs(pairs, edges).where(
        F.col("user_rating").isNotNull() & F.col("friend_rating").isNotNull())
    agree = F.lit(1.0) - F.abs(F.col("user_rating") - F.col("friend_rating"))
    weight = F.col("friend_visits") if per == "checkin" else F.lit(1)
    sums = sv.groupBy("user_id", "friend_id").agg(F.sum(weight * agree).alias("s"))
    scored = edges.select("user_id", "friend_id").join(sums, ["user_id", "friend_id"], "left").select(
        "user_id", "friend_id", F.coalesce(F.col("s"), F.lit(0.0)).alias("score"))
    ranked = position_within(scored, ["user_id"],
                             [_rounded("score").desc(), F.col("friend_id").asc()], "rank",
                             bucket=descending_bucket(_rounded("score"), 0.1))
    return ranked.select("user_id", "friend_id", "score", "rank")


def _as_of_literal(as_of) -> Column:
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int((as_of - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc))
                 / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def share_of_user_max(df: DataFrame, value: str, out: str) -> DataFrame:
    """Divide ``value`` by the user's largest ``value``; NULL when that largest is 0.

    The maximum is a partial aggregate joined back on user_id, so no window
    holds a whole user. The join is null-safe: its partitioning is then of no use to
    later steps, which leaves adaptive execution free to split a busy user.
    """
    mx = df.groupBy(F.col("user_id").alias("_max_user")).agg(F.max(value).alias("_user_max"))
    return df.join(mx, F.col("user_id").eqNullSafe(F.col("_max_user"))).withColumn(
        out, F.try_divide(F.col(value), F.col("_user_max"))).drop("_max_user", "_user_max")


def next_place(users: DataFrame, checkins: DataFrame, ratings: DataFrame,
               as_of=DEFAULT_AS_OF, weight: str = "rating") -> DataFrame:
    """Rank each user's visited venues by a weight decayed with days since the latest visit.

    days = floor((last visit - as_of) / 24 h) to the microsecond; raw = weight *
    exp(days / 3000); score = raw / the user's largest raw. ``weight='rating'``
    uses the pair rating, ``weight='visits'`` the visit count. Visits after
    ``as_of`` are boosted, not dropped. Columns: user_id, venue_id, score, rank.
    """
    if weight == "rating":
        pairs = profile_pair_stats(users, checkins, ratings, with_last=True)
    else:
        pairs = visits(checkins, with_last=True).join(
            users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return score_next_place(pairs, as_of, weight)


def score_next_place(pairs: DataFrame, as_of=DEFAULT_AS_OF, weight: str = "rating") -> DataFrame:
    """The next-place scorer over pairs with ``last_visit`` and ``rating`` or ``visits``."""
    if weight not in ("rating", "visits"):
        raise ValueError("weight must be 'rating' or 'visits'")
    w = F.col("rating") if weight == "rating" else F.col("visits").cast("double")
    days = floor_days_between(F.col("last_visit"), _as_of_literal(as_of))
    raw = pairs.where(w.isNotNull() & F.col("last_visit").isNotNull()).select(
        "user_id", "venue_id", (w * F.exp(days / F.lit(DECAY_DAYS))).alias("raw"))
    scored = share_of_user_max(raw, "raw", "score")
    ranked = position_within(
        scored, ["user_id"],
        [_rounded("score").desc_nulls_last(), F.col("venue_id").asc()], "rank",
        bucket=descending_bucket(_rounded("score"), 0.001))
    return ranked.select("user_id", "venue_id", "score", "rank")


def friend_recommendations_from_profiles(linked: DataFrame) -> DataFrame:
    """The friend-venue scorer reading only stored linked profiles.

    Own venues and ratings come from the profile's own history pages; each
    friend bundle (one per socialgraph row) contributes its friend's rating once
    per distinct rated venue in that friend's history.
    """
    own_rows = linked.where(F.col("chks").isNotNull()).select(
        F.col("id").alias("user_id"), F.explode("chks").alias("c"))
    own = (own_rows.where(F.col("c.venue_id").isNotNull())
           .groupBy("user_id", F.col("c.venue_id").alias("venue_id"))
           .agg(F.max("c.rating").alias("own")))
    el = linked.where(F.col("friends_profile").isNotNull()).select(
        F.col("id").alias("user_id"), F.explode("friends_profile").alias("el"))
    fc = el.select("user_id", F.col("el.user_id").alias("friend_id"), F.col("el.edge").alias("edge"),
                   F.explode("el.chks").alias("c"))
    rated = (fc.where(F.col("c.venue_id").isNotNull() & F.col("c.rating").isNotNull())
             .select("user_id", "friend_id", "edge", F.col("c.venue_id").alias("venue_id"), F.col("c.rating").alias("rating")))
    # Both sums below find their rows where this sends them.
    per_element = spread(rated, "user_id", "venue_id").groupBy("user_id", "venue_id", "friend_id", "edge").agg(F.max("rating").alias("r"))
    contrib = per_element.groupBy("user_id", "venue_id").agg(F.avg("r").alias("f"))
    scored = contrib.join(own, ["user_id", "venue_id"], "left")
    return _rank_friend_scores(scored, None)
