"""Choosing texts that resemble a target set, by importance resampling.

Two generative models of hashed words and word pairs, one of the target texts
and one of all raw texts, give every document the log of its importance
weight. Adding Gumbel noise and taking the k largest draws k documents without
replacement, each with a chance in proportion to its weight. The noise is
hashed from the document's id, so a rerun draws the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.counts import feature_counts, log_shares, sums_by_text
from venuescope.llm.text import chained, slices, word_hashes
from venuescope.storage import checkpoint_root

FEATURES = 1 << 14


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts in order, one for each word and one for it and the next, and where each text's begin."""
    words, offsets = word_hashes(texts)
    pairs = words.copy()
    if len(words) > 1:
        pairs[:-1] = chained([words[:-1], words[1:]])
    if len(words):
        last = offsets[1:][np.diff(offsets) > 0] - 1
        pairs[last] = words[last]
    found = np.stack([words, pairs], axis=1).ravel()
    return (found >> np.uint64(50)).astype(np.int64), 2 * offsets


def log_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_weight``: how much likelier each text is under the target's model than the raw one."""
    ratio = (log_shares(feature_counts(target, lambda t: hashed_words(t)[0], FEATURES))
             - log_shares(feature_counts(documents, lambda t: hashed_words(t)[0], FEATURES)))
    shared = documents.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, offsets = hashed_words(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sums_by_text(shared.value[found], offsets))], ["doc_id", "log_weight"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, log_weight double")


def resample(documents: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the rows of ``documents(doc_id, text)``, those like ``target(text)`` preferred.

    Returns every row's ``doc_id``, ``log_weight``, ``draw_key`` and whether it was
    ``kept``. Exactly the ``round(share * rows)`` largest keys are kept, among repeated
    rows too; ties go to the smaller doc_id. Null texts and texts without words weigh the same as
    an average text (log weight 0). Rows that share a doc_id get the same noise.
    With an empty target all rows weigh by the raw model alone. Other columns
    are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    uniform = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    keyed = log_weights(documents, target).withColumn("draw_key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    return keep_largest(keyed, "draw_key", round(share * keyed.count()))


def keep_largest(rows: DataFrame, key: str, k: int) -> DataFrame:
    """Add ``kept``: true for exactly the ``k`` rows with the largest ``key``, or for all if there are fewer.

    Ties go to the smaller doc_id, then to any row. Null keys and null ids come last.
    Rows are sorted across the cluster, and equal ones may lie in several parts. Only
    the sizes of the parts are collected, to find the part and the row where the k-th lies.
    """
    place = "place"
    while place in rows.columns:
        place += "_"
    order = F.col(key).desc_nulls_last(), F.col("doc_id").asc_nulls_last(), F.col(place)
    placed = (rows.withColumn(place, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(place, F.monotonically_increasing_id()).checkpoint())
    # The id counts from 0 within a part and has the part's number in its upper bits.
    end = 0
    for part, size in placed.groupBy(F.shiftright(place, 33).alias("part")).count().orderBy("part").collect():
        end = (part << 33) + min(k, size)
        k -= min(k, size)
        if not k:
            break
    return placed.withColumn("kept", F.col(place) < end).drop(place)
