"""Plan shapes: no Python evaluation, no Cartesian products, one full shuffle per timeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuescope.plans import answers

SCORERS = ["friend_recommendations", "next_place", "friend_closeness", "user_trajectory",
           "enriched_checkins", "checkins_rollup", "travel_distance", "friend_venue_stats"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SCORERS)
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(answers, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_timeline_shuffles_check_ins_once(spark):
    df = answers.checkin_sequence(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan
    physical = _plan(df)
    assert physical.count("Exchange hashpartitioning(user_id") >= 1
    assert "rangepartitioning" not in physical


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("name", ["friend_venue_stats", "friend_recommendations_top10"])
def test_sums_over_friends_are_not_merged_into_few_tasks(spark, small_tables, name):
    plan = getattr(answers, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_sums_over_friends_are_spread_over_tasks(spark, small_tables):
    assert _tasks(answers.friend_venue_stats(spark, small_tables)) > 1
