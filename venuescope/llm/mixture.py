"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words by its weight. All documents of a
source have the same expected number of copies. Within the source, documents
are laid out by size; their expected copies are added up one after the other,
starting from one random offset, and a document is emitted once for every
whole number that the sum crosses on it. Neighbours in this order are alike in
size, so the words taken come near the target whatever the offset; of a few
random offsets, each source uses the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.storage import checkpoint_root

#: Weights of the sources in ascending order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Expected copies are whole multiples of 2 to the power of minus this, so that sums over many documents are exact.
FRACTION_BITS = 26
#: Offsets that are tried for each source.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source in ``sizes(source, size)``.

    The targets add up to the size of all sources and are in proportion to the
    weights, but none exceeds ``most_copies`` times its source; what a source can't
    take is shared again among the others. Names count in code-point order, with
    null, a source of its own, last. There is one row per source from here on.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    cap = most_copies * F.col("source_size")
    weighted = totals.withColumn("weight", weight).withColumn("cap", cap)
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    # Words per unit of weight if exactly the sources that fill up earlier are full: largest where that is so.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    return (weighted.withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0,
        carried: tuple[str, ...] = ()) -> DataFrame:
    """How many copies of each row of ``documents(doc_id, source, text)`` the mix takes.

    Returns ``doc_id``, ``size`` (words of the text, 0 if null), ``source_size``, ``target``,
    ``copies``, ``taken`` (words with repeats), and the columns named in ``carried``. The same rows give the same mix,
    in whatever order they are stored. Repeated rows are sampled one by one. A
    source without any word has target 0 and is left out. Other columns
    are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    laid_out = (documents.select("doc_id", "source", size.alias("size"), *carried)
                .repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
                .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    # The id counts from 0 within a partition and has the partition's number in its upper bits.
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    parts = laid_out.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = laid_out.join(F.broadcast(starts), part == F.col("part")).withColumn("place", F.col("start") + row)
    first = placed.groupBy("source").agg(F.min("place").alias("first"))
    targets = source_targets(laid_out, weights, most_copies)
    plan = (targets.join(first.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("step", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size")) * (1 << FRACTION_BITS)), F.lit(0)))
            .withColumnRenamed("source", "of_source"))
    # One source may hold most rows, so they meet its plan by partition and source, not by source alone.
    spots = laid_out.select(part.alias("in_part"), F.col("source").alias("in_source")).distinct()

    def with_plan(plan: DataFrame) -> DataFrame:
        by_part = spots.join(plan, F.col("in_source").eqNullSafe(F.col("of_source")))
        return placed.join(by_part, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("in_source")))

    planned = with_plan(plan)
    offsets = [F.pmod(F.xxhash64("of_source", F.lit(seed), F.lit(i)), F.lit(1 << FRACTION_BITS)) for i in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * _copies(offset)) - F.first("target")), offset) for offset in offsets]
    best = planned.groupBy("of_source").agg(F.array_min(F.array(*missed))["col2"].alias("offset"))
    chosen = plan.join(best.withColumnRenamed("of_source", "s"), F.col("of_source").eqNullSafe(F.col("s")))
    return (with_plan(chosen).withColumn("copies", _copies(F.col("offset")))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *carried))


def _copies(offset: Column) -> Column:
    """Whole numbers that the sum of expected copies, begun at the offset, crosses on a document."""
    before = offset + (F.col("place") - F.col("first")) * F.col("step")
    return F.shiftright(before + F.col("step"), FRACTION_BITS) - F.shiftright(before, FRACTION_BITS)
