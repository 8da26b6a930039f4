"""Joining rows to one row per key where a few keys may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent from one in this many rows, so there are never more frequent keys than this.
ONE_IN = 1000


def join_counted(rows: DataFrame, by_key: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` to ``by_key``, whose ``count`` says how many rows have each ``key``.

    The few frequent keys are broadcast, so their rows stay where they are. Only
    the other rows are shuffled, and none of their keys fills a task. Every row's
    key must be in ``by_key`` and not null. ``rows`` are read twice.
    """
    by_key = by_key.checkpoint()
    total = by_key.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    frequent = F.col(count) * ONE_IN >= total
    common, rare = by_key.where(frequent), by_key.where(~frequent)
    in_place = rows.join(F.broadcast(common), key)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return in_place.unionByName(others.join(rare, key))
