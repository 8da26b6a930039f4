"""Language identification by naive Bayes over hashed character n-grams.

Training counts the two- and three-letter sequences of labelled texts, for each
language in one matrix of fixed width. The matrix of log-probabilities is
broadcast. Scoring treats a batch of texts as a sparse matrix of occurrences
and sums the rows of the log-probability matrix that they point to.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.counts import log_shares, sums_by_text
from venuescope.llm.text import slices

#: Columns of the log-probability matrix.
FEATURES = 1 << 16
#: More distinct labels than this aren't languages; training refuses them, as the model must stay small.
MOST_LANGUAGES = 500
UNDETERMINED = "und"
#: For every code point, whether it is a letter.
_IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in ascending order, log of their share of documents, and a row of log-probabilities each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in order, and where each text's features begin.

    Every letter gives two: itself with the letter before it, and with those on
    both sides. Everything that isn't a letter counts as the same gap.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _IS_LETTER[codes]
    codes = np.where(letter, codes, np.uint32(0))
    at = np.flatnonzero(letter)
    pair = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77)
    triple = pair * np.uint32(3) + codes[at + 1] * np.uint32(0xC2B2AE3D) + np.uint32(1)
    found = np.stack([pair, triple], axis=1).ravel()
    found ^= found >> np.uint32(15)
    found *= np.uint32(0x2C1B3C6D)
    begins = np.cumsum([1, *(len(t) + 1 for t in lowered)])
    return (found >> np.uint32(16)).astype(np.int64), 2 * np.searchsorted(at, begins)


def train(documents: DataFrame) -> LanguageModel:
    """Fit the model to all rows of ``documents(text, lang)`` in which neither is null."""
    labelled = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    shares = labelled.groupBy("lang").count().orderBy("lang").limit(MOST_LANGUAGES + 1).collect()
    if len(shares) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} distinct values")
    languages = [r["lang"] for r in shares]
    row_of = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in slices(batches):
            labels = np.array([row_of[x] for x in batch.column("lang").to_pylist()])
            found, offsets = ngrams(batch.column("text").to_pylist())
            of_text = np.repeat(labels, np.diff(offsets))
            for row in set(labels.tolist()):
                total[row] = total.get(row, 0) + np.bincount(found[of_text == row], minlength=FEATURES)
        for row, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), row)), pa.array(used), pa.array(counts[used])], ["row", "feature", "n"])

    rows = (labelled.mapInArrow(count, "row long, feature long, n long")
            .groupBy("row", "feature").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((len(languages), FEATURES), np.int64)
    counts[rows.column("row").to_numpy(), rows.column("feature").to_numpy()] = rows.column("n").to_numpy()
    priors = np.log(np.array([r["count"] for r in shares], float) / max(1, sum(r["count"] for r in shares)))
    return LanguageModel(languages, priors, log_shares(counts))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``documents(doc_id, text)``.

    ``score`` is the probability of the language given the text, from 0 to 1; ties
    go to the language that sorts first. Texts that are null or have no letter,
    and all texts if the model knows no language, get ``und`` and 0. Only ``text``
    is used for a prediction; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_priors, np.ascontiguousarray(model.log_probabilities.T)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_priors, weights = shared.value
        names = [*languages, UNDETERMINED]
        for batch in slices(batches):
            found, offsets = ngrams(batch.column("text").to_pylist())
            if languages:
                logs = sums_by_text(weights[found], offsets) + log_priors
                best = logs.argmax(axis=1)
                sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best, sure = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            scored = (np.diff(offsets) > 0) & bool(languages)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([names[i] for i in np.where(scored, best, len(names) - 1)], pa.string()),
                pa.array(np.where(scored, sure, 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")
