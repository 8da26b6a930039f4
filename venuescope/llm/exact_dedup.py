"""Exact duplicates: texts that are equal once their white space is.

Two passes over the digests of the texts. The first counts how often each short
hash occurs, with partial counts before the shuffle, and puts the repeated
ones into a Bloom filter of fixed size. The second asks the filter about every
document: one that misses it is certainly unique and passes straight through,
and only the others are shuffled and grouped by their full digest. A group is
only ever reduced to its size and smallest id, and rows of large groups learn
those where they are, so a group may hold any share of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.frequent import join_counted
from venuescope.llm.membership import FILTER_BITS, bloom_filter, mark_possible
from venuescope.storage import checkpoint_root


def exact_duplicates(documents: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: which document of its group stays.

    ``keep_id`` is the smallest doc_id whose text is equal after each run of ASCII
    white space became one space, ``group_size`` counts those rows, ``kept`` says
    whether this document stays, and ``text_sha256`` is the digest of the
    normalised text. A null text counts as empty. Rows that share a doc_id are
    one document: they stay or go together. Other columns are ignored, and an
    empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    normalised = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = (documents.select("doc_id", F.sha2(normalised, 256).alias("text_sha256"))
               .withColumn("short", F.xxhash64("text_sha256")).checkpoint())
    repeated = digests.groupBy("short").count().where("count > 1")
    marked = mark_possible(digests, "short", "possible", bloom_filter(repeated, "short", filter_bits), filter_bits)
    unique = marked.where("NOT possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    possible = marked.where("possible").select("doc_id", "text_sha256").checkpoint()
    groups = possible.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = join_counted(possible, groups, "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)
