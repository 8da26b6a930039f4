"""Exact top-k search by inner product, with whole blocks skipped by their bounds.

Vectors are stored in blocks of neighbouring ids, each with its forward index (the
components of its vectors) and the largest and smallest value of every
component. These give an upper bound for any query's score in the block. Blocks
are visited in falling order of their bounds, and a query skips those that can't reach
its k-th best score. Queries are packed, too, so that a block is scored
for many of them at once. A task keeps the best of all its blocks and returns only these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_VECTORS = 256
SHELF_BLOCKS = 8
PACKED_QUERIES = 1024


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``size`` usable vectors of equal length: ids, and scaled components."""
    waiting: dict[int, list] = {}

    def row(rows: list) -> pa.RecordBatch:
        ids, vectors = np.array([r[0] for r in rows], np.int64), np.stack([r[1] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]]), pa.array([ids.tobytes()]),
                                           pa.array([vectors.tobytes()])], ["dims", "ids", "vectors"])

    for batch in batches:
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            if vec_id is None or not values.is_valid or values.values.null_count or not len(values.values):
                continue
            vector = np.floor(SCALE * values.values.to_numpy().astype(np.float64))
            if not np.isfinite(vector).all():
                continue
            rows = waiting.setdefault(len(vector), [])
            rows.append((vec_id, vector))
            if len(rows) == size:
                yield row(waiting.pop(len(vector)))
    yield from map(row, waiting.values())


class _Best:
    """The ``k`` best scores so far of each query in a pack, and the ids of their vectors, best first."""

    NONE = np.iinfo(np.int64).min + 1

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), self.NONE)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def search(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
        """Take in a shelf; ``high`` and ``low`` bound the components of each of its blocks."""
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        for block in np.argsort(-bounds.max(axis=0), kind="stable"):
            hopeful = np.flatnonzero(bounds[:, block] >= self.scores[:, -1])
            if not len(hopeful):
                continue
            part = slice(block * BLOCK_VECTORS, (block + 1) * BLOCK_VECTORS)
            scores = queries[hopeful] @ vectors[part].T
            found = (scores >= self.scores[hopeful, -1:]) & (ids[part] != self.query_ids[hopeful, None])
            better = found.any(axis=1)
            rows, found = hopeful[better], found[better]
            scores = np.hstack([self.scores[rows], np.where(found, scores[better].astype(np.int64), self.NONE)])
            of = np.hstack([self.ids[rows], np.broadcast_to(ids[part], found.shape)])
            order = np.lexsort((of, -scores), axis=1)[:, :self.k]
            self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(of, order, 1)


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of all shelves in ``batches``, for every query that meets them."""
    packs: dict[bytes, _Best] = {}
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            dims, pack = row["dims"].as_py(), (row["query_ids"].as_py(), row["queries"].as_py())
            ids = np.frombuffer(row["ids"].as_buffer(), np.int64)
            vectors = np.frombuffer(row["vectors"].as_buffer()).reshape(-1, dims)
            queries = np.frombuffer(pack[1]).reshape(-1, dims)
            # Doubles hold whole numbers exactly up to 2 to the 53rd.
            largest = dims * np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0)
            if largest >= 1 << 63:
                raise OverflowError("these vectors are too long for their scores to fit 64 bits")
            if largest >= 1 << 53:
                vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
            begins = np.arange(0, len(ids), BLOCK_VECTORS)
            best = packs.setdefault(pack, _Best(np.frombuffer(pack[0], np.int64), k))
            best.search(queries, ids, vectors, np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins))
    for best in packs.values():
        found = best.scores != best.NONE
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(best.query_ids, found.sum(axis=1))), pa.array(best.ids[found]),
                                          pa.array(best.scores[found])], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` with the highest scores for every row of ``queries``, a like table.

    Components are scaled by 1,024 and rounded down, and the score is the inner
    product of these whole numbers. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller vec_id. A query isn't matched with its own
    vec_id, and gets fewer rows if there are fewer vectors. Vectors that are null or
    empty, or hold a null or a non-finite component, take no part; vectors of
    different lengths aren't compared. If scores might not fit 64 bits, the search fails. Repeated rows of
    ``vectors`` are ranked one by one. Other columns are ignored, and an empty
    table gives an empty result.
    """
    layout = "dims long, ids binary, vectors binary"
    shelves = (vectors.select("vec_id", "embedding").repartitionByRange("vec_id").sortWithinPartitions("vec_id")
               .mapInArrow(lambda b: _packed(b, SHELF_BLOCKS * BLOCK_VECTORS), layout))
    packs = (queries.select("vec_id", "embedding").repartitionByRange("vec_id")
             .mapInArrow(lambda b: _packed(b, PACKED_QUERIES), layout)
             .toDF("query_dims", "query_ids", "queries"))
    # Every shelf meets all queries. They are dealt to tasks by shelf, with a copy of the queries for each group of shelves.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = shelves.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    copies = packs.withColumn("of_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = (dealt.join(copies, (F.col("group") == F.col("of_group")) & (F.col("dims") == F.col("query_dims")))
             .select("dims", "ids", "vectors", "query_ids", "queries")
             .mapInArrow(lambda b: _searched(b, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
