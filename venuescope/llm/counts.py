"""Counts and log-probabilities over a fixed number of hashed features.

Counting tasks add up their share of the table in an array and return only the
features that occur, so what is gathered grows with the number of tasks, while
the summed model has a size that is known beforehand and may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.text import slices


def feature_counts(texts: DataFrame, features: Callable[[list[str | None]], np.ndarray], size: int) -> np.ndarray:
    """How often each of ``size`` features occurs in all texts of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in slices(batches):
            found = features(batch.column("text").to_pylist())
            np.add.at(total, found, 1) if len(found) < size // 8 else np.add(
                total, np.bincount(found, minlength=size), out=total)
        used = np.flatnonzero(total)
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(total[part])], ["feature", "n"])

    rows = (texts.select("text").mapInArrow(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size, np.int64)
    out[rows.column("feature").to_numpy()] = rows.column("n").to_numpy()
    return out


def log_shares(counts: np.ndarray, added: float = 1.0) -> np.ndarray:
    """Log of each feature's share of the counts, after ``added`` is added to each count."""
    smoothed = counts + added
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True)).astype(np.float32)


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive offsets; 0 where there are none."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return out
