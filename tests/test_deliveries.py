"""Check-ins that arrive later: refreshed answers, the intake stream, running counts and the backtest."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import functions as F
from venuescope.recommender.backtest import backtest
from venuescope.schemas import CHECKINS
from venuescope.streaming import activity
from venuescope.streaming.activity import read_activity_counts, start_activity_counts
from venuescope.streaming.intake import read_intake, start_intake


def _checkin(i, user, venue, at="2013-05-01 10:00:00"):
    return (i, user, venue, None, None, at)


def _rounded(answers):
    return answers.select("result", "user_id", "item_id", F.round("score", 6), "rank")


def test_intake_takes_every_checkin_once(spark, scratch_dir):
    users = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    venues = spark.createDataFrame([(7,)], "id long")
    first = [_checkin(1, 1, 7), _checkin(2, 9, 7), _checkin(2, 9, 7)]
    second = [_checkin(1, 1, 7), _checkin(2, 9, 7), _checkin(3, None, None, "yesterday"), _checkin(4, 1, 7)]
    for rows in (first, second, second):
        spark.createDataFrame(rows, CHECKINS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        for query in start_intake(spark, f"{scratch_dir}/in", users, venues, f"{scratch_dir}/out", f"{scratch_dir}/state"):
            query.awaitTermination()
        start_activity_counts(spark, f"{scratch_dir}/in", f"{scratch_dir}/counts", f"{scratch_dir}/counted").awaitTermination()
    taken = {r["id"]: r["faults"] for r in read_intake(spark, f"{scratch_dir}/out").collect()}
    assert taken == {1: [], 2: ["user"], 3: ["user", "venue", "time"], 4: []}
    assert read_intake(spark, f"{scratch_dir}/out").count() == 4
    counts = {r["user_id"]: (r["total_chk"], r["distinct_chk"]) for r in read_activity_counts(spark, f"{scratch_dir}/counts").collect()}
    assert counts == {1: (5, 1), 9: (4, 1), None: (2, 0)}


def test_streamed_counts_are_compacted(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(activity, "BATCHES_PER_GENERATION", 2)
    for i in range(9):
        spark.createDataFrame([_checkin(i, i % 3, 7), _checkin(100 + i, 5, i)], CHECKINS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    start_activity_counts(spark, f"{scratch_dir}/in", f"{scratch_dir}/counts", f"{scratch_dir}/state").awaitTermination()
    counts = {r["user_id"]: (r["total_chk"], r["distinct_chk"]) for r in read_activity_counts(spark, f"{scratch_dir}/counts").collect()}
    assert counts == {0: (3, 1), 1: (3, 1), 2: (3, 1), 5: (9, 9)}
    assert len([name for name in os.listdir(f"{scratch_dir}/counts") if name.startswith("generation")]) == 2


def test_backtest_of_a_small_town(spark):
    """User 1 returns to venue 7, user 2 goes where user 1 has been, user 3 somewhere new."""
    users = spark.createDataFrame([(i, 0.0, 0.0) for i in (1, 2, 3)], "id long, latitude double, longitude double")
    later = "2014-02-01 00:00:00"
    checkins = spark.createDataFrame([
        _checkin(1, 1, 7), _checkin(2, 2, 8), _checkin(3, 3, 8), _checkin(4, 1, 7, later), _checkin(5, 1, 9, later),
        _checkin(6, 2, 7, later), _checkin(7, 3, 9, later), _checkin(8, 3, 8, "N/A")], CHECKINS)
    ratings = spark.createDataFrame([(1, 7, 4.0), (2, 8, 3.0)], "user_id long, venue_id long, rating double")
    graph = spark.createDataFrame([(2, 1), (3, 1)], "first_user_id long, second_user_id long")
    found = {r["method"]: tuple(r)[1:] for r in backtest(users, checkins, ratings, graph).collect()}
    assert found == {"friend_venues": (3, 2, 1, 1, 1 / 3), "next_place": (3, 2, 1, 1, 1 / 3)}
    none = backtest(users, checkins.limit(0), ratings, graph).collect()
    assert sorted(tuple(r) for r in none) == [("friend_venues", 0, 0, 0, 0, None), ("next_place", 0, 0, 0, 0, None)]
