"""Counts of source rows that break expectations the downstream jobs rely on.

Each rule is a conditional count; all rules of a table are evaluated in one
aggregate over that table, and membership tests against users and venues are
left-outer joins on the id, so each source is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.times import parse_utc_time


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def _count_if(cond) -> "F.Column":
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _melt(table: str, agg: DataFrame, rules: list[str]) -> DataFrame:
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg.select(F.lit(table).alias("table_name"),
                      F.expr(f"stack({len(rules)}, {stack}) AS (rule, rows)"))


def _flag_known(df: DataFrame, col: str, ids: DataFrame, flag: str) -> DataFrame:
    # Ids are unique; a distinct() here would keep adaptive execution from splitting a busy id.
    known = ids.select(F.col("id").alias(f"_{flag}_id")).withColumn(flag, F.lit(True))
    return df.join(known, df[col] == known[f"_{flag}_id"], "left").drop(f"_{flag}_id")


def source_validation(users: DataFrame, venues: DataFrame, checkins: DataFrame,
                      ratings: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with the number of matching rows (0 if none)."""
    c = _flag_known(checkins, "user_id", users, "_user_known")
    c = _flag_known(c, "venue_id", venues, "_venue_known")
    c_rules = ["repeated_id", "null_user", "unknown_user", "null_venue", "unknown_venue",
               "no_position", "bad_time"]
    c_agg = c.agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_id"),
        _count_if(F.col("user_id").isNull()).alias("null_user"),
        _count_if(F.col("user_id").isNotNull() & F.col("_user_known").isNull()).alias("unknown_user"),
        _count_if(F.col("venue_id").isNull()).alias("null_venue"),
        _count_if(F.col("venue_id").isNotNull() & F.col("_venue_known").isNull()).alias("unknown_venue"),
        _count_if(_missing("latitude") | _missing("longitude")).alias("no_position"),
        _count_if(parse_utc_time("created_at").isNull()).alias("bad_time"),
    )
    # Ratings and edges are first grouped by their pair, which counts repeats on
    # the map side; the rule counts then sum the group sizes.
    r = _flag_known(ratings, "user_id", users, "_user_known")
    r_pairs = r.groupBy("user_id", "venue_id", "_user_known").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("rating").isNull()).alias("n_null"))
    r_agg = r_pairs.agg(
        F.sum("n_null").alias("null_rating"),
        F.sum(F.when(F.col("_user_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_user"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_pair"),
    )
    g = _flag_known(socialgraph, "second_user_id", users, "_friend_known")
    g_pairs = g.groupBy("first_user_id", "second_user_id", "_friend_known").agg(
        F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    g_agg = g_pairs.agg(
        F.sum(F.when(F.col("second_user_id").isNull(), n).otherwise(0)).alias("null_friend"),
        F.sum(F.when(F.col("first_user_id") == F.col("second_user_id"), n).otherwise(0)).alias("self_loop"),
        F.sum(F.when(F.col("second_user_id").isNotNull() & F.col("_friend_known").isNull(), n)
              .otherwise(0)).alias("unknown_friend"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_edge"),
    )
    u_agg = users.agg(_count_if(_missing("latitude") | _missing("longitude")).alias("no_home"))
    v_agg = venues.agg(_count_if(_missing("latitude") | _missing("longitude")).alias("no_position"))
    parts = [
        _melt("checkins", c_agg, c_rules),
        _melt("ratings", r_agg, ["null_rating", "unknown_user", "repeated_pair"]),
        _melt("socialgraph", g_agg, ["null_friend", "self_loop", "unknown_friend", "repeated_edge"]),
        _melt("users", u_agg, ["no_home"]),
        _melt("venues", v_agg, ["no_position"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
