"""Moves between venues, counted alike for ordinary and for busy users and venues."""

from __future__ import annotations

from venuescope.operators.movements import venue_transitions
from venuescope.schemas import CHECKINS


def _found(moves):
    return {(r["from_venue_id"], r["to_venue_id"]): (r["moves"], r["movers"], round(r["share"], 3), r["rank"]) for r in moves.collect()}


def test_moves_of_busy_users_and_venues_count_alike(spark):
    """User 1 goes 7, 8, 7, 9 and stays; one check-in is delivered twice; user 2 goes 7, 8."""
    visits = [(1, 1, 7), (2, 1, 8), (2, 1, 8), (3, 1, 7), (4, 1, 9), (5, 1, 9), (6, 2, 7), (7, 2, 8), (8, None, 7), (9, 2, None)]
    rows = spark.createDataFrame([(i, u, v, None, None, f"2013-05-01 10:00:0{i}") for i, u, v in visits], CHECKINS)
    want = {(7, 8): (2, 2, 0.667, 1), (7, 9): (1, 1, 0.333, 2), (8, 7): (1, 1, 1.0, 1)}
    assert _found(venue_transitions(rows)) == want
    assert _found(venue_transitions(rows, page_rows=1, ranked_at_once=1)) == want


def test_moves_are_counted_only_once(spark):
    """Totals and ranks read the counted moves, and the check-ins aren't read again for them."""
    rows = spark.createDataFrame([(1, 1, 7, None, None, "2013-05-01"), (2, 1, 8, None, None, "2013-05-02")], CHECKINS)
    assert "created_at" not in venue_transitions(rows)._jdf.queryExecution().optimizedPlan().toString()
