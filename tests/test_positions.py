"""Positions within groups: rows are moved to be numbered, and not again for the join."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuescope.operators.ordering import position_within


def test_numbered_rows_are_moved_once(spark):
    rows = spark.range(100).selectExpr("IF(id < 10, NULL, id % 3) AS g", "id", "id AS payload")
    numbered = position_within(rows, ["g"], [F.col("id")], "place", bucket=F.floor(F.col("id") / 7))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        # The rows, their counts by bucket, these by group, and the sums for the join.
        assert plan.count("Exchange hashpartitioning") == 4
        places = sorted((-1 if r["g"] is None else r["g"], r["place"], r["id"]) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = {g: sorted(i for i in range(100) if (-1 if i < 10 else i % 3) == g) for g in (-1, 0, 1, 2)}
    assert places == [(g, n, i) for g in want for n, i in enumerate(want[g], 1)]
