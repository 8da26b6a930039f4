"""A hand-checked example: four users, four venues, ten check-ins, nine ratings, five edges.

Users 1 and 2 live in one cell (New York), users 3 and 4 in another (Los
Angeles); user 4 never checks in, so has no profile.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from venuescope.operators import checkins as chk
from venuescope.operators import profiles as prof
from venuescope.operators import scoring
from venuescope.sources.tables import from_frames


@pytest.fixture(scope="module")
def src(spark):
    users = spark.createDataFrame(
        [(1, 40.75, -73.99), (2, 40.75, -73.99), (3, 34.05, -118.24), (4, 34.05, -118.24)],
        "id bigint, latitude double, longitude double")
    venues = spark.createDataFrame(
        [(10, 40.758, -73.9855), (11, 40.7484, -73.9857), (12, 34.0522, -118.2437), (13, 40.7061, -73.9969)],
        "id bigint, latitude double, longitude double")
    checkins = spark.createDataFrame([
        (1, 1, 10, 40.758, -73.9855, "2012-01-01 10:00:00"),
        (2, 1, 11, 40.758, -73.9855, "2012-02-01 10:00:00"),
        (3, 1, 10, 40.7061, -73.9969, "2012-03-01 10:00:00"),
        (4, 2, 10, 40.758, -73.9855, "2012-01-04 10:00:00"),
        (5, 2, 10, 40.758, -73.9855, "2012-01-05 10:00:00"),
        (6, 2, 10, 40.758, -73.9855, "2012-01-06 10:00:00"),
        (7, 2, 11, 40.7484, -73.9857, "2012-01-07 10:00:00"),
        (8, 2, 13, 40.7061, -73.9969, "2012-01-08 10:00:00"),
        (9, 3, 11, 34.05, -118.24, "2012-01-09 10:00:00"),
        (10, 3, 12, 34.05, -118.24, "2012-01-10 10:00:00"),
    ], "id bigint, user_id bigint, venue_id bigint, latitude double, longitude double, created_at string")
    ratings = spark.createDataFrame(
        [(1, 10, 5), (1, 10, 4), (1, 11, 2), (2, 10, 4), (2, 11, 5), (2, 13, 3), (3, 11, 4), (3, 12, 1), (4, 10, 5)],
        "user_id bigint, venue_id bigint, rating bigint")
    graph = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (1, 4), (2, 1)],
                                  "first_user_id bigint, second_user_id bigint")
    return from_frames({"users": users, "venues": venues, "checkins": checkins, "ratings": ratings,
                        "socialgraph": graph})


def _scores(df, key="venue_id"):
    return {(r["user_id"], r[key]): r["score"] for r in df.collect()}


def test_offsets(src):
    got = [r["dst"] for r in chk.checkin_offset(src.checkins, src.venues).orderBy("id").collect()]
    assert got == [0.0006, 3.803, 19.545, 0.0006, 0.0006, 0.0006, 0.0006, 0.0006, 20000.0, 3.803]


def test_friend_recommendations(src):
    s = _scores(scoring.friend_recommendations(src.users, src.checkins, src.ratings, src.socialgraph))
    want = {(1, 10): 8.5, (1, 11): 10 / 3, (1, 13): 3.0, (1, 12): 1.0, (2, 11): 7.0, (2, 10): 4.25}
    assert s.keys() == want.keys()
    assert all(math.isclose(s[k], v) for k, v in want.items())


def test_next_place(src):
    as_of = dt.datetime(2012, 3, 2, 12, tzinfo=dt.timezone.utc)
    s = _scores(scoring.next_place(src.users, src.checkins, src.ratings, as_of=as_of))
    assert math.isclose(s[(1, 10)], 1.0) and math.isclose(s[(1, 11)], 0.440169, abs_tol=1e-6)
    v = _scores(scoring.next_place(src.users, src.checkins, src.ratings, as_of=as_of, weight="visits"))
    assert math.isclose(v[(1, 10)], 1.0) and math.isclose(v[(1, 11)], 0.495190, abs_tol=1e-6)


def test_closeness(src):
    c = _scores(scoring.friend_closeness(src.users, src.checkins, src.ratings, src.socialgraph), "friend_id")
    assert c == {(1, 2): -0.5, (1, 3): -1.0, (2, 1): -1.0}
    v = _scores(scoring.friend_closeness(src.users, src.checkins, src.ratings, src.socialgraph, per="venue"),
                "friend_id")
    assert v == {(1, 3): -1.0, (1, 2): -1.5, (2, 1): -1.5}


def test_profiles(src):
    rows = {r["id"]: r for r in prof.user_profiles(src.users, src.venues, src.checkins, src.ratings,
                                                   src.socialgraph).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[2]["u_gh4"], rows[2]["total_chk"], rows[2]["distinct_chk"], rows[2]["median_dst"],
            rows[2]["median_rating"], rows[2]["p95_rating"], rows[2]["friends"]) == ("dr5r", 5, 3, 0.0006, 4.0, 5.0, [1])
    assert (rows[1]["median_dst"], rows[1]["median_rating"], rows[1]["p95_rating"], rows[1]["friends"]) == \
        (3.803, 4.5, 4.5, [2, 3, 4])
    assert (rows[3]["u_gh4"], rows[3]["median_rating"], rows[3]["p95_rating"], rows[3]["friends"]) == \
        ("9q5c", 1.0, 4.0, None)
    assert [c["checkin_seq"] for c in rows[2]["chks"]] == [1, 2, 3, 4, 5]


def test_profiles_page_long_friend_lists(spark, src):
    friends = [(1, i) for i in (*range(7, 0, -1), 20_000, 20_000, None)] + [(2, None)]
    graph = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(friends)], "id long, first_user_id long, second_user_id long")
    args = src.users, src.venues, src.checkins, src.ratings
    rows = prof.user_profiles(*args, graph, page_size=3).where("id < 3").collect()
    pages = {(r["id"], r["page"]): (r["friends"], len(r["chks"] or [])) for r in rows}
    assert len(rows) == len(pages)
    assert pages == {(1, 0): ([1, 2, 3], 3), (1, 1): ([4, 5, 6], 0), (1, 2): ([7, 20_000], 0), (2, 0): ([], 3), (2, 1): (None, 2)}
    once, paged = (prof.flatten_history(prof.linked_profiles(*args, graph, page_size=n)) for n in (1000, 3))
    assert once.count() == paged.count() > 0 and once.exceptAll(paged).isEmpty()


def test_linked_profiles_repeat_duplicate_edges(src):
    linked = prof.linked_profiles(src.users, src.venues, src.checkins, src.ratings, src.socialgraph)
    flat = prof.flatten_history(linked)
    counts = {(r["user_id"], r["friend_id"]): r["count"] for r in flat.groupBy("user_id", "friend_id").count().collect()}
    assert counts == {(1, 2): 10, (1, 3): 2, (2, 1): 3}
