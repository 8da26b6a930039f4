"""Whitening embeddings: rotated and scaled so that their components vary alike and independently.

Vectors are first rounded to whole numbers, so that equal ones are recognised and sums are exact.
The model is fitted to the distinct vectors. Their deviations from the mean form a distributed
block matrix. Multiplied by its own transpose it gives the scatter matrix, whose size depends only
on the length of a vector and which is decomposed locally. All rows are then projected by another
distributed multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix, Matrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from venuescope.storage import stored


COMPONENTS = 16
#: Rows and columns of a block, and how many blocks of rows one task multiplies.
BLOCK, BLOCKS_PER_TASK = 1024, 64
_RESULT = ("vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")


def whole_numbers(vectors: DataFrame, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vectors(vec_id, embedding)`` with each entry c as ``floor(steps * c) + shift``.

    Vectors that are null or hold an entry that is null or not finite are left out.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return (vectors.where(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(steps * c.cast("double")) + shift).alias("embedding")))


def _numbered(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Stored rows with ``index``, which counts from 0 without a gap, and how many there are."""
    written = stored(rows.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33).alias("part")
    # One row for each partition that was written.
    sizes = sorted(map(tuple, written.groupBy(part).count().collect()))
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    numbered = (written.withColumn("part", part).join(F.broadcast(starts), "part")
                .withColumn("index", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)))
    return numbered.drop("at", "part", "before"), before[-1]


def _blocks(numbered: DataFrame, n: int, sums: list[int], size: int) -> BlockMatrix:
    """The rows' deviations from the mean as a block matrix; they are exact before the one division by ``n``."""
    deviation = F.zip_with("embedding", F.lit(sums), lambda x, s: (n * x - s).cast("double") / n)
    rows = MLUtils.convertVectorColumnsFromML(numbered.select("index", array_to_vector(deviation).alias("vector")), "vector")
    return IndexedRowMatrix(rows, size, len(sums)).toBlockMatrix(BLOCK, BLOCK)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, with the blocks of rows dealt to several tasks.

    ``BlockMatrix.multiply`` has no such setting in Python, where one task would get all blocks.
    """
    splits = -(-blocks.numRowBlocks // BLOCKS_PER_TASK)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _rows_of(block: tuple[tuple[int, int], Matrix]) -> Iterator[tuple[int, list[float]]]:
    (row, _), values = block
    return ((row * BLOCK + i, x) for i, x in enumerate(values.toArray().tolist()))


def _whiten(vectors: DataFrame, length: int, components: int) -> DataFrame:
    """``whiten`` for vectors of one length."""
    spark = vectors.sparkSession
    rows, n_rows = _numbered(vectors, "vectors")
    distinct, n = _numbered(rows.select("embedding").distinct(), "distinct-vectors")
    totals = distinct.select(F.posexplode("embedding").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    sums = [x for _, x in sorted(map(tuple, totals.collect()))]
    fitted = _blocks(distinct, n, sums, n) if length else None
    covariance = _scatter(fitted) / n if fitted else np.zeros((0, 0))
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:components]
    # Smaller variances than this are rounding errors, or too close to them for accurate results.
    order = order[values[order] > 1e4 * np.finfo(float).eps * length * max(values, default=0)]
    explained = (values[order] / np.trace(covariance)).tolist() if len(order) else []
    number = F.lit(n).cast("decimal(19,0)")
    squares = F.zip_with("embedding", F.lit(sums).cast("array<long>"), lambda x, s: (number * x - s).cast("decimal(19,0)"))
    result = rows.select("index", "vec_id", F.lit(n).cast("long").alias("n"), F.aggregate(
        squares, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)")).alias("deviation"))
    if not len(order):
        nothing = F.array().cast("array<double>")
        return result.select("vec_id", "n", "deviation", nothing.alias("whitened"), nothing.alias("explained"), F.lit(0.0).alias("identity_error"))
    whitening = directions[:, order] / np.sqrt(values[order])
    parts = [((i, 0), DenseMatrix(len(part), len(order), part.ravel(order="F")))
             for i, part in enumerate(np.split(whitening, range(BLOCK, length, BLOCK)))]
    matrix = BlockMatrix(spark.sparkContext.parallelize(parts), BLOCK, len(order), length, len(order))
    error = float(np.abs(_scatter(fitted.multiply(matrix)) / n - np.eye(len(order))).max())
    projected = spark.createDataFrame(_blocks(rows, n, sums, n_rows).multiply(matrix).blocks.flatMap(_rows_of), "index long, whitened array<double>")
    return result.join(projected, "index").select(
        "vec_id", "n", "deviation", "whitened", F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten every row of ``vectors(vec_id, embedding)``, whose entries are whole numbers.

    The mean and the covariance are those of the distinct vectors. Returns for each row ``vec_id``, ``n`` (the number of
    distinct vectors), ``deviation`` (the exact squared distance from the mean, times the square of n), ``whitened`` (the first
    ``components`` components, by falling variance), ``explained`` (their shares of the whole variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity, at most).
    Directions in which nothing varies give no component. Vectors of different lengths have nothing in common, so
    each length is whitened by itself, in jobs of its own. Null vectors are left out; repeated rows and ids stay;
    other columns are ignored, and an empty table gives an empty result.
    """
    usable = vectors.where("embedding IS NOT NULL").select("vec_id", "embedding")
    lengths = [r[0] for r in usable.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    parts = [_whiten(usable.where(F.size("embedding") == length), length, components) for length in lengths]
    return reduce(DataFrame.unionByName, parts, vectors.sparkSession.createDataFrame([], _RESULT))
