"""User profiles: friend sets, activity statistics and nested histories.

Nested check-in histories are stored in pages of at most ``PAGE_SIZE``
check-ins: one row per (user, page), the page being ``(checkin_seq - 1) div
PAGE_SIZE``. Concatenating a user's pages in page order gives the whole history
in timeline order. No row, group or array therefore grows with the activity of
one user, while ordinary users (fewer than ``PAGE_SIZE`` check-ins) get exactly
one page, the shape of a one-row profile. Friend lists of profiles are paged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import geohash
from venuescope.operators.checkins import long_timelines, short_timelines
from venuescope.operators.ordering import busy_keys, of_busy, of_others, position_within
from venuescope.operators.ranking import in_cohort
from venuescope.operators.ratings import pair_ratings, profile_users
from venuescope.storage import stored

PAGE_SIZE = 1000

# Fields of one history element, in stored order. checkin_seq comes first so
# that sorting the elements as structs orders them along the timeline.
HISTORY_FIELDS = [
    "checkin_seq", "id", "venue_id", "latitude", "longitude", "c_latitude", "c_longitude",
    "created_at", "rating", "total_chk", "total_venue_chk", "dst",
]

# Friends whose ids lie in the same range of this length are numbered together.
ID_RANGE = 4096

# Percentile levels of the activity statistics.
MEDIAN, P95 = 0.5, 0.95
APPROX_ACCURACY = 10000


def friend_sets(socialgraph: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL friend ids per listing user (``social_graph_rollup``).

    Edges are deduplicated by a grouped aggregate first, which combines repeats
    on the map side; the list of a user is empty when all of its rows have a
    NULL friend.
    """
    distinct_edges = socialgraph.select("first_user_id", "second_user_id").distinct()
    return distinct_edges.groupBy("first_user_id").agg(
        F.sort_array(F.collect_list("second_user_id")).alias("friends"))


def friend_pages(socialgraph: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The lists of ``friend_sets`` in pages of at most ``page_size`` ids: first_user_id, page, friends.

    Ids ascend within a page and from page to page. Ids are numbered before they
    are collected, so no task gathers a whole list.
    """
    edges = socialgraph.select("first_user_id", "second_user_id").distinct()
    numbered = position_within(edges.where("second_user_id IS NOT NULL"), ["first_user_id"], [F.col("second_user_id")],
                               "position", F.floor(F.col("second_user_id") / ID_RANGE))
    # A row without a friend gives its user a page, though nothing to put there.
    nobody = edges.where("second_user_id IS NULL").withColumn("position", F.lit(1))
    page = F.floor((F.col("position") - 1) / page_size).cast("int")
    return (numbered.unionByName(nobody).groupBy("first_user_id", page.alias("page"))
            .agg(F.sort_array(F.collect_list("second_user_id")).alias("friends")))


def rated_checkins(checkins: DataFrame, venues: DataFrame, ratings: DataFrame) -> DataFrame:
    """Enriched check-ins with the pair rating (NULL if unrated or an id is NULL)."""
    return long_timelines(checkins, venues, ratings)


def checkins_rollup(checkins: DataFrame, venues: DataFrame, ratings: DataFrame,
                    exact: bool = True, page_size: int = PAGE_SIZE) -> DataFrame:
    """Flat activity statistics per user id seen in check-ins, NULL and unknown ids included.

    Percentiles are discrete: the smallest value with at least p * n values at or
    below it, NULLs ignored. Both percentile aggregates keep a map from value to
    count, so a busy user costs one entry per distinct value, and offsets and
    pair ratings take few distinct values. Users with at most ``page_size``
    check-ins and ratings are sent to one task with all of both.
    """
    busy = busy_keys([checkins.select("user_id"), ratings.select("user_id")], page_size)
    short = short_timelines(of_others(checkins, "user_id", busy), venues, of_others(ratings, "user_id", busy), checkins.count() + ratings.count())
    long = _long_rollup(of_busy(checkins, "user_id", busy), venues, of_busy(ratings, "user_id", busy), exact)
    return short.groupBy("user_id").agg(*_counts_of_few(), *_percentiles(exact)).unionByName(long)


def _counts_of_few() -> list[Column]:
    """Check-ins and distinct venues of users who have few."""
    return [F.count(F.lit(1)).alias("total_chk"), F.size(F.collect_set("venue_id")).cast("long").alias("distinct_chk")]


def _long_rollup(checkins: DataFrame, venues: DataFrame, ratings: DataFrame, exact: bool) -> DataFrame:
    from venuescope.functions.geo import approx_distance_km
    from venuescope.operators.checkins import checkins_with_venue

    c = checkins_with_venue(checkins, venues)
    c = c.select("user_id", "venue_id",
                 approx_distance_km("latitude", "longitude", "c_latitude", "c_longitude").alias("dst"))
    c = c.join(pair_ratings(ratings), ["user_id", "venue_id"], "left")
    return c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_chk"),
        F.count_distinct("venue_id").alias("distinct_chk"),
        *_percentiles(exact),
    )


def rollup_from_rated(rated: DataFrame) -> DataFrame:
    """The flat statistics of ``checkins_rollup`` from already rated, enriched check-ins."""
    return rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_chk"),
        F.count_distinct("venue_id").alias("distinct_chk"),
        *_percentiles(True),
    )


def _percentiles(exact: bool) -> list:
    if exact:
        def pct(col, p):
            return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")
    else:
        def pct(col, p):
            return F.percentile_approx(col, p, APPROX_ACCURACY)
    return [pct("dst", MEDIAN).alias("median_dst"),
            pct("rating", MEDIAN).alias("median_rating"),
            pct("rating", P95).alias("p95_rating")]


def profile_percentiles_approx(users: DataFrame, checkins: DataFrame, venues: DataFrame,
                               ratings: DataFrame) -> DataFrame:
    """Per profile user: non-NULL counts and approximate percentiles at accuracy 10,000."""
    from venuescope.functions.geo import approx_distance_km
    from venuescope.operators.checkins import checkins_with_venue

    c = checkins_with_venue(checkins.where(F.col("user_id").isNotNull()), venues)
    c = c.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    c = c.select("user_id", "venue_id",
                 approx_distance_km("latitude", "longitude", "c_latitude", "c_longitude").alias("dst"))
    c = c.join(pair_ratings(ratings), ["user_id", "venue_id"], "left")
    return c.groupBy("user_id").agg(
        F.count("dst").alias("n_dst"), F.count("rating").alias("n_rating"),
        *_percentiles(exact=False))


def active_users(users: DataFrame, checkins: DataFrame) -> DataFrame:
    """Known users who have checked in: id, u_latitude, u_longitude, total_chk."""
    return profile_users(users, checkins)


def users_with_friends(users: DataFrame, checkins: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Profile users with their friend set; NULL when the user lists nobody."""
    p = profile_users(users, checkins).select("id", "total_chk")
    fs = friend_sets(socialgraph)
    return p.join(fs, p["id"] == fs["first_user_id"], "left").select("id", "total_chk", "friends")


def friend_edges(users: DataFrame, checkins: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Every socialgraph row whose friend has a profile, with the friend's check-in count.

    Repeated rows and self-loops stay; the lister need not have a profile.
    """
    p = profile_users(users, checkins).select(
        F.col("id").alias("second_user_id"), F.col("total_chk").alias("friend_total_chk"))
    return socialgraph.join(p, "second_user_id", "inner").select(
        "first_user_id", "second_user_id", "friend_total_chk")


def _history_element() -> Column:
    return F.struct(*[F.col(f) for f in HISTORY_FIELDS])


def checkin_history(checkins: DataFrame, venues: DataFrame, ratings: DataFrame,
                    page_size: int = PAGE_SIZE) -> DataFrame:
    """Each user's rated check-in history, nested in pages ordered by ``checkin_seq``.

    Columns: user_id, page, chks (array of ``HISTORY_FIELDS`` structs, ascending
    ``checkin_seq``). Every user id seen in check-ins appears, NULL included.
    Users whose history is a single page are gathered in one go.
    """
    busy = busy_keys([checkins.select("user_id"), ratings.select("user_id")], page_size)
    short, long = _histories(checkins, venues, ratings, busy, page_size)
    return short.unionByName(long)


def _histories(checkins: DataFrame, venues: DataFrame, ratings: DataFrame, busy: DataFrame, page_size: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``checkin_history`` of all but ``busy`` users, and theirs."""
    short = short_timelines(of_others(checkins, "user_id", busy), venues, of_others(ratings, "user_id", busy), checkins.count() + ratings.count())
    long = rated_checkins(of_busy(checkins, "user_id", busy), venues, of_busy(ratings, "user_id", busy))
    return short.groupBy("user_id").agg(F.lit(0).alias("page"), _timeline().alias("chks")), paged_history(long, page_size)


def _timeline() -> Column:
    return F.sort_array(F.collect_list(_history_element()))


def paged_history(rc: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    paged = rc.withColumn("page", F.floor((F.col("checkin_seq") - 1) / F.lit(page_size)).cast("int"))
    return paged.groupBy("user_id", "page").agg(_timeline().alias("chks"))


PROFILE_COLUMNS = [
    "id", "u_latitude", "u_longitude", "u_gh4", "total_chk", "distinct_chk",
    "median_dst", "median_rating", "p95_rating", "friends", "pages", "page", "chks",
]


def user_profiles(users: DataFrame, venues: DataFrame, checkins: DataFrame, ratings: DataFrame,
                  socialgraph: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Nested profiles of known users with check-ins (``profiles``).

    One row per (profile user, page). Every row carries the home position and
    cell, the flat statistics and ``pages``, the number of history pages. ``chks``
    holds that page of the rated history and ``friends`` that page of the friend
    ids; either is NULL where it has no such page, as ``friends`` is throughout
    when the user lists nobody.
    """
    busy = busy_users(checkins, ratings, socialgraph, page_size)
    return (short_profiles(users, venues, checkins, ratings, socialgraph, busy)
            .unionByName(long_profiles(users, venues, checkins, ratings, socialgraph, busy, page_size)))


def busy_users(checkins: DataFrame, ratings: DataFrame, socialgraph: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Users with more than ``page_size`` check-ins, ratings and friendships, in both directions, together.

    They are stored, as many steps ask for them.
    """
    return stored(busy_keys([checkins.select("user_id"), ratings.select("user_id"), socialgraph.select("first_user_id"),
                             socialgraph.select("second_user_id")], page_size), "busy-users")


def short_profiles(users: DataFrame, venues: DataFrame, checkins: DataFrame, ratings: DataFrame, socialgraph: DataFrame,
                   busy: DataFrame) -> DataFrame:
    """The rows of ``user_profiles`` for all but ``busy_users``, each of whom has a single one.

    Everything about a user is sent to the same task once; the result stays there.
    """
    rated = short_timelines(of_others(checkins, "user_id", busy), venues, of_others(ratings, "user_id", busy), checkins.count() + ratings.count())
    activity = rated.groupBy("user_id").agg(
        *_counts_of_few(), *_percentiles(True), _timeline().alias("chks"))
    listed = (of_others(socialgraph, "first_user_id", busy).groupBy(F.col("first_user_id").alias("user_id"))
              .agg(F.sort_array(F.collect_set("second_user_id")).alias("friends")))
    homes = users.select(F.col("id").alias("user_id"), F.col("latitude").alias("u_latitude"), F.col("longitude").alias("u_longitude"))
    return (activity.join(homes, "user_id").join(listed, "user_id", "left")
            .withColumns({"id": F.col("user_id"), "u_gh4": geohash("u_latitude", "u_longitude", 4), "pages": F.lit(1), "page": F.lit(0)})
            .select(*PROFILE_COLUMNS))


def long_profiles(users: DataFrame, venues: DataFrame, checkins: DataFrame, ratings: DataFrame, socialgraph: DataFrame,
                  busy: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The rows of ``user_profiles`` for ``busy_users``, spread over tasks by page."""
    checkins, ratings = of_busy(checkins, "user_id", busy), of_busy(ratings, "user_id", busy)
    # Statistics and histories read the same rated check-ins, so these are stored.
    rated = stored(rated_checkins(checkins, venues, ratings), "rated-checkins")
    return assemble_profiles(profile_users(users, checkins), rollup_from_rated(rated),
                             friend_pages(of_busy(socialgraph, "first_user_id", busy), page_size), paged_history(rated, page_size), page_size)


def assemble_profiles(active: DataFrame, rollup: DataFrame, friends: DataFrame, history: DataFrame,
                      page_size: int = PAGE_SIZE) -> DataFrame:
    """Join profile users, their statistics, friend pages and history pages into profile rows.

    Users are first given a row for each of their pages, so that histories are joined by user
    and page, as they were gathered, and aren't moved again.
    """
    base = active.select("id", "u_latitude", "u_longitude")
    base = base.withColumn("u_gh4", geohash("u_latitude", "u_longitude", 4))
    prof = base.join(rollup, base["id"] == rollup["user_id"], "inner").drop("user_id")
    prof = prof.withColumn("pages", F.ceil(F.col("total_chk") / F.lit(page_size)).cast("int"))
    listed = friends.groupBy("first_user_id").agg(F.max("page").alias("last_page"))
    prof = prof.join(listed, prof["id"] == listed["first_user_id"], "left")
    last = F.greatest(F.col("pages") - 1, F.col("last_page"))
    rows = prof.withColumn("page", F.explode(F.sequence(F.lit(0), last))).withColumn("user_id", F.col("id"))
    return (rows.join(history, ["user_id", "page"], "left")
            .join(friends.withColumnRenamed("first_user_id", "user_id"), ["user_id", "page"], "left").select(*PROFILE_COLUMNS))


def friend_bundles(users: DataFrame, venues: DataFrame, checkins: DataFrame, ratings: DataFrame,
                   socialgraph: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Friends' histories per listing user, one bundle per socialgraph row and history page.

    Columns: user_id (lister), edge (1..number of identical socialgraph rows),
    friend_id, page, chks. Only friends with a profile appear; self-loops bundle
    the user's own history.
    """
    pids = profile_users(users, checkins).select("id")
    busy = busy_users(checkins, ratings, socialgraph, page_size)
    short, long = _histories(checkins, venues, ratings, busy, page_size)
    # Bundled apart, so that short histories stay where they were gathered and only friendships move.
    return (bundle_friend_histories(pids, of_others(socialgraph, "second_user_id", busy), short)
            .unionByName(bundle_friend_histories(pids, of_busy(socialgraph, "second_user_id", busy), long)))


def bundle_friend_histories(profile_ids: DataFrame, socialgraph: DataFrame, history: DataFrame) -> DataFrame:
    """Edges to profile friends, numbered per repeated edge, joined to the friends' history pages."""
    pids = profile_ids.select(F.col("id").alias("second_user_id"))
    e = numbered_edges(socialgraph.join(pids, "second_user_id", "left_semi"))
    hist = history.where("chks IS NOT NULL").select(F.col("user_id").alias("friend_id"), "page", "chks")
    return e.join(hist, "friend_id").select("user_id", "edge", "friend_id", "page", "chks")


def numbered_edges(socialgraph: DataFrame) -> DataFrame:
    """``user_id``, ``friend_id`` and ``edge``, which numbers equal rows of the graph from 1."""
    e = socialgraph.groupBy("first_user_id", "second_user_id").agg(F.count(F.lit(1)).alias("copies"))
    return e.select(F.col("first_user_id").alias("user_id"), F.col("second_user_id").alias("friend_id"),
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("edge"))


def linked_profiles(users: DataFrame, venues: DataFrame, checkins: DataFrame, ratings: DataFrame,
                    socialgraph: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Profiles with the histories of the friends they list (``profiles_complete``).

    The profile's own rows come from ``user_profiles`` with ``friends_profile``
    NULL. Each bundle of ``friend_bundles`` whose lister has a profile adds one
    row with the lister's id and page NULL, no own history, and a one-element
    ``friends_profile`` (friend user_id, edge, page, chks). A profile without
    profile friends has no bundle rows.
    """
    busy = busy_users(checkins, ratings, socialgraph, page_size)
    known = profile_users(users, checkins).select(F.col("id").alias("user_id"))
    short = link_short_profiles(short_profiles(users, venues, checkins, ratings, socialgraph, busy), known,
                                of_others(socialgraph, "second_user_id", busy))
    # Stored, as the histories of friends are those of their own profiles.
    long = stored(long_profiles(users, venues, checkins, ratings, socialgraph, busy, page_size), "profiles")
    return short.unionByName(link_long_profiles(long, known, of_busy(socialgraph, "second_user_id", busy)))


def link_stored_profiles(profiles: DataFrame, socialgraph: DataFrame, busy: DataFrame) -> DataFrame:
    """The rows of ``linked_profiles`` from stored ``user_profiles`` and the ``busy_users`` they were made with."""
    known = profiles.where("page = 0").select(F.col("id").alias("user_id"))
    return (link_short_profiles(of_others(profiles, "id", busy), known, of_others(socialgraph, "second_user_id", busy))
            .unionByName(link_long_profiles(of_busy(profiles, "id", busy), known, of_busy(socialgraph, "second_user_id", busy))))


def link_long_profiles(profiles: DataFrame, known: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """The rows of ``linked_profiles`` made from profiles of any number of pages, whose histories are moved to those who list them."""
    history = profiles.select(F.col("id").alias("user_id"), "page", "chks")
    return link_profiles(profiles, bundle_friend_histories(profiles.where("page = 0").select("id"), socialgraph, history), known)


def link_short_profiles(profiles: DataFrame, known: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """The rows of ``linked_profiles`` made from profiles of a single page, each of which is computed only once.

    A profile meets itself, which gives its own row, and everyone ``known`` who lists its user, which gives
    the bundles. Profiles stay where they are, and only these pairs of ids move.
    """
    edges = numbered_edges(in_cohort(socialgraph, known, "first_user_id"))
    readers = edges.unionByName(known.select("user_id", F.col("user_id").alias("friend_id"), F.lit(0).alias("edge")))
    own, element = F.col("edge") == 0, F.struct(F.col("id").alias("user_id"), "edge", "page", "chks")
    return profiles.join(readers.withColumnRenamed("user_id", "reader"), F.col("id") == F.col("friend_id")).select(
        *[F.col("reader").alias("id") if c == "id" else F.when(own, F.col(c)).alias(c) for c in PROFILE_COLUMNS],
        F.when(~own, F.array(element)).alias("friends_profile"))


def link_profiles(profiles: DataFrame, bundles: DataFrame, known: DataFrame) -> DataFrame:
    """Append one row per friend bundle of a profile user to the profile rows; ``known`` has the ``user_id`` of all profile users."""
    element = F.struct(F.col("friend_id").alias("user_id"), "edge", "page", "chks")
    bundles = in_cohort(bundles, known)
    null_of = {f.name: f.dataType for f in profiles.schema.fields}
    bundle_rows = bundles.select(
        *[F.col("user_id").alias("id") if c == "id" else F.lit(None).cast(null_of[c]).alias(c)
          for c in PROFILE_COLUMNS],
        F.array(element).alias("friends_profile"),
    )
    own_rows = profiles.select(*PROFILE_COLUMNS).withColumn(
        "friends_profile", F.lit(None).cast(bundle_rows.schema["friends_profile"].dataType))
    return own_rows.unionByName(bundle_rows)


def flatten_history(linked: DataFrame) -> DataFrame:
    """Unnest stored linked profiles into one row per friend check-in.

    Columns: user_id, friend_id, id, venue_id, created_at, rating, checkin_seq,
    total_venue_chk. Repeated edges repeat their rows; rows without
    ``friends_profile`` give nothing.
    """
    el = linked.select(F.col("id").alias("user_id"), F.explode("friends_profile").alias("el"))
    chk = el.select("user_id", F.col("el.user_id").alias("friend_id"), F.explode("el.chks").alias("c"))
    return chk.select("user_id", "friend_id", "c.id", "c.venue_id", "c.created_at", "c.rating",
                      "c.checkin_seq", "c.total_venue_chk")


def own_history(linked_or_profiles: DataFrame) -> DataFrame:
    """Unnest the profile's own history pages: user_id plus the history fields."""
    rows = linked_or_profiles.where(F.col("chks").isNotNull())
    chk = rows.select(F.col("id").alias("user_id"), F.explode("chks").alias("c"))
    return chk.select("user_id", *[F.col(f"c.{f}").alias(f) for f in HISTORY_FIELDS])
