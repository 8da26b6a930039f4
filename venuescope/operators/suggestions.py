"""People that a user may know: those whom the user's friends list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.ordering import position_within


def friend_suggestions(users: DataFrame, socialgraph: DataFrame) -> DataFrame:
    """Rank, for every user, the people whom they don't list but their friends do.

    Only known users count, and repeated edges count once. ``common_friends`` is the
    number of the user's friends who list the person; ties go to the smaller id.
    Columns: user_id, suggested_id, common_friends, rank.
    """
    known = users.select(F.col("id"))
    edges = (socialgraph.where("first_user_id <> second_user_id").select("first_user_id", "second_user_id").distinct()
             .join(known.withColumnRenamed("id", "first_user_id"), "first_user_id", "left_semi")
             .join(known.withColumnRenamed("id", "second_user_id"), "second_user_id", "left_semi"))
    listed = edges.select(F.col("first_user_id").alias("user_id"), F.col("second_user_id").alias("friend_id"))
    of_friends = edges.select(F.col("first_user_id").alias("friend_id"), F.col("second_user_id").alias("suggested_id"))
    common = (listed.join(of_friends, "friend_id").where("user_id <> suggested_id")
              .groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("common_friends")))
    new = common.join(listed.withColumnRenamed("friend_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    # One account may get suggestions by the million, so ranks are counted by ranges of 4,096 ids.
    bucket = F.struct(-F.col("common_friends"), F.floor(F.col("suggested_id") / 4096))
    return position_within(new, ["user_id"], [F.col("common_friends").desc(), F.col("suggested_id").asc()], "rank", bucket)
