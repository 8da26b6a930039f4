"""Positions of rows within groups without sending a whole group to one task.

A window ``row_number().over(partitionBy(g).orderBy(...))`` routes every row of a
group through a single task. One automated account holds about a tenth of all
check-ins, so that task would hold a tenth of the table. ``position_within``
numbers rows in two levels instead:

1. The caller names a coarse *bucket* that never decreases along the order,
   such as the day of a check-in or a score rounded down. Rows are numbered
   within (group, bucket) by an ordinary window, so a busy user's rows are
   spread over as many tasks as the user has buckets.
2. A grouped count per (group, bucket) - a partial aggregate over the same
   input - gives, by a running sum over each group's buckets, the number of the
   group's rows in earlier buckets. That table has one row per (group, bucket),
   and its window per group holds one row per bucket.
3. Joining the offsets back on (group, bucket) reuses the partitioning of the
   numbered rows: ``position = rows in earlier buckets + position in bucket``.

Only one shuffle moves the full rows. Ties in the order keys are broken
arbitrarily, so callers pass keys that are unique up to identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions that a task numbers or compares with their predecessors at once.
PAGE_ROWS = 1000
# Source rows about which a task may gather everything in memory.
ROWS_PER_TASK = 200_000

_BUCKET = "__pos_bucket"
_PART = "__pos_part"
_LOCAL = "__pos_local"
_COUNT = "__pos_count"
_BEFORE = "__pos_before"
_TOTAL = "__pos_total"
_OFFSET_PART = "__pos_offset_part"


def position_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    bucket: Column,
    size_name: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_by`` order.

    ``bucket`` must be non-decreasing along ``order_by`` within a group (NULL
    buckets sort first). NULL group values form one group. ``size_name``, if
    given, receives the number of rows of the group.
    """
    group_cols = list(group_cols)
    columns = df.columns
    keyed = df.withColumn(_BUCKET, bucket)
    parts = group_cols + [_BUCKET]
    # As one value, which is never NULL, the key sends rows to the same tasks for numbering and for the join.
    part = F.struct(*parts)

    numbered = keyed.withColumn(_PART, part).withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order_by)))

    counts = keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias(_COUNT))
    per_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    earlier = per_group.orderBy(F.col(_BUCKET).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        _BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0).cast("long")))
    extra = []
    if size_name is not None:
        offsets = offsets.withColumn(_TOTAL, F.sum(_COUNT).over(per_group))
        extra = [_TOTAL]
    offsets = offsets.select(part.alias(_OFFSET_PART), _BEFORE, *extra)
    joined = numbered.join(offsets, F.col(_PART) == F.col(_OFFSET_PART), "inner")
    out = [F.col(c) for c in columns] + [(F.col(_BEFORE) + F.col(_LOCAL)).cast("int").alias(name)]
    if size_name is not None:
        out.append(F.col(_TOTAL).alias(size_name))
    return joined.select(*out)


def with_previous(
    df: DataFrame,
    group: str,
    position: str,
    previous: dict[str, str],
) -> DataFrame:
    """Add values of the row before: ``previous`` names for each new column the column it repeats.

    ``position`` counts a group's rows from 1 without a gap. Rows are sent to tasks in
    pages of ``PAGE_ROWS`` positions, and the last row of a page also goes to
    the next one, so no task holds a whole group and no row is looked up.
    """
    page = F.floor((F.col(position) - 1) / F.lit(PAGE_ROWS))
    pages = F.when(F.col(position) % PAGE_ROWS == 0, F.array(page, page + 1)).otherwise(F.array(page))
    window = Window.partitionBy(group, _BUCKET).orderBy(position)
    return (df.withColumn(_BUCKET, F.explode(pages))
            .withColumns({new: F.lag(old).over(window) for new, old in previous.items()})
            .where(F.col(_BUCKET) == page).drop(_BUCKET))


def day_bucket(ts) -> Column:
    """Bucket for an ascending time order with NULLs first: days since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000.0)).cast("long")


def descending_bucket(value, step: float) -> Column:
    """Bucket for a descending order with NULLs last: ``-floor(value / step)``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(-F.floor(c / F.lit(step)), F.lit((1 << 62)).cast("long"))


def busy_keys(keys: Sequence[DataFrame], limit: int) -> DataFrame:
    """``busy``: the values that occur more than ``limit`` times in these one-column tables together; NULL may be one.

    Their number is at most that of all rows divided by ``limit``, which makes them fit to be broadcast.
    """
    rows = reduce(DataFrame.union, keys).toDF("busy")
    return rows.groupBy("busy").agg(F.count(F.lit(1)).alias(_COUNT)).where(F.col(_COUNT) > limit).select("busy")


def of_busy(df: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among ``busy_keys``."""
    return df.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("busy")), "left_semi")


def of_others(df: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """The rows whose ``key`` isn't among ``busy_keys``: a task may hold all rows of any such key."""
    return df.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("busy")), "left_anti")


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Send rows to tasks by ``keys``, with a number of tasks that keeps each one's memory small.

    Adaptive execution merges partitions by their packed size, though what a task makes of
    them may be many times larger and spill to disk. It leaves a number that is asked for alone:
    that of the session's shuffle partitions, or more if there are very many ``rows``. Few ``rows`` are left to it.
    """
    session = df.sparkSession
    tasks = 0 if rows is None else rows // ROWS_PER_TASK
    if rows is not None and tasks <= session.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(session.conf.get("spark.sql.shuffle.partitions"))), *keys)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    name: str = "rank",
    limit: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Rank rows within groups; with ``limit`` keep only ranks up to it.

    With a limit the plan is ``row_number() <= k``, which Spark executes as a
    per-partition group limit before the shuffle, so no task sees more than k
    rows of a group from each input partition. Without a limit every row is
    numbered by ``position_within`` with the given ``bucket``.
    """
    if limit is not None:
        w = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(limit))
    if bucket is None:
        raise ValueError("a bucket is needed to rank without a limit")
    return position_within(df, group_cols, order_by, name, bucket)
