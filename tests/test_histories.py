"""Histories of users with few and with many check-ins, which are gathered in different ways."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuescope.operators import ordering
from venuescope.operators import profiles as prof
from venuescope.operators.checkins import enriched_checkins, short_timelines
from venuescope.operators.scoring import friend_recommendations_from_profiles
from venuescope.sources.tables import read_sources


def _entries(pages, *keys):
    return pages.select(*keys, F.explode("chks").alias("c")).select(*keys, "c.*")


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_short_and_long_histories_hold_the_same_checkins(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    by_size = [_entries(prof.checkin_history(s.checkins, s.venues, s.ratings, size), "user_id") for size in (2, 100_000)]
    assert _same(*by_size) and by_size[0].count() == s.checkins.count()


def test_short_timelines_are_grouped_where_they_are(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    rated = short_timelines(s.checkins, s.venues, s.ratings)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                for df in (rated, rated.groupBy("user_id").agg(F.collect_list("id")))]
    assert shuffles[0] == shuffles[1]


def test_timelines_and_statistics_of_busy_users_equal_those_of_others(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    for found in ([enriched_checkins(s.checkins, s.venues, size) for size in (2, 100_000)],
                  [prof.checkins_rollup(s.checkins, s.venues, s.ratings, page_size=size) for size in (2, 100_000)]):
        assert _same(*found) and not found[0].isEmpty()


def test_checkins_of_ordinary_users_are_sent_to_their_tasks_once(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    plan = enriched_checkins(s.checkins, s.venues)._jdf.queryExecution().executedPlan().toString()
    short = plan[:plan.index("LeftSemi")]
    assert short.count("Exchange hashpartitioning(user_id") == 1


def test_very_many_rows_are_gathered_in_more_tasks(spark, small_tables, monkeypatch):
    s = read_sources(spark, small_tables)
    few = prof.checkin_history(s.checkins, s.venues, s.ratings)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    many = prof.checkin_history(s.checkins, s.venues, s.ratings)
    tasks = (s.checkins.count() + s.ratings.count()) // 10
    assert f", {tasks}), REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()
    assert _same(_entries(few, "user_id", "page"), _entries(many, "user_id", "page"))


def test_ratings_of_friends_are_moved_once(spark, small_tables):
    s = read_sources(spark, small_tables)
    linked = prof.linked_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph)
    plan = friend_recommendations_from_profiles(linked)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+L, venue_id#\d+L, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+L, (venue_id#\d+L, )?friend_id", plan)
