"""Keeping or dropping texts by fixed rules and by a model of labelled quality.

The rules count words and repetitions. The model is a logistic regression over hashed
character and word n-grams; a text's features are the shares of its n-grams of each
kind, so its length doesn't matter. A second regression, on labelled rows that the
first hasn't seen, turns its scores into probabilities. Weights and scores take a fixed
number of features, so the model is broadcast and texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.counts import sums_by_text
from venuescope.llm.text import chained, scramble, slices, word_hashes

#: Hashed features of each kind: three characters in a row, single words, and pairs of words.
FEATURES = 1 << 15
#: Labelled rows that the model is fitted to, on average; if there are more, a hash of doc_id chooses. One in four calibrates.
LABELLED_ROWS = 10_000
CALIBRATING = 4
#: Rows that one task of the fit holds; few tasks send few gradients.
ROWS_PER_TASK = 2_500
#: Texts with fewer words fail, and so do those of whose words more than this share lie in repeated runs of three.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Texts that are less likely to be good are dropped.
LEAST_QUALITY = 0.5
_SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"], np.uint32)
_SPACES = np.array([0x20, *range(0x09, 0x0E)], np.uint32)
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """A weight for each feature, and the line that turns a score into the log-odds of being good.

    Without labelled rows of both kinds there are no weights.
    """

    weights: np.ndarray | None
    slope: float = 1.0
    intercept: float = 0.0


@dataclass(frozen=True)
class Features:
    """The words of some texts, and their hashed n-grams of each kind, with where each text's begin."""

    codes: np.ndarray
    code_offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @staticmethod
    def of(texts: list[str | None]) -> Features:
        texts = [t or "" for t in texts]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        return Features(codes, np.cumsum([0, *map(len, texts)]), *word_hashes(texts, lower=False))

    def ngrams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Features and offsets for each kind; n-grams may reach into the next text of the batch only as gaps."""
        codes = np.concatenate([self.codes, np.zeros(2, np.uint32)])
        found = [codes[i:i + len(self.codes)].copy() for i in range(3)]
        ends = self.code_offsets[1:][np.diff(self.code_offsets) > 0]
        found[1][ends - 1] = found[2][ends - 1] = 0
        found[2][ends[np.diff(ends, prepend=0) > 1] - 2] = 0
        mixed = found[0] * np.uint32(0x9E3779B1) + found[1] * np.uint32(0x85EBCA77) + found[2] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        following = np.concatenate([self.words[1:], np.zeros(1, np.uint64)])[:len(self.words)]
        following[self.word_offsets[1:][np.diff(self.word_offsets) > 0] - 1] = 0
        pairs = chained([self.words, following])
        return [((mixed >> np.uint32(17)).astype(np.int64), self.code_offsets),
                ((self.words >> np.uint64(49)).astype(np.int64) + FEATURES, self.word_offsets),
                ((pairs >> np.uint64(49)).astype(np.int64) + 2 * FEATURES, self.word_offsets)]

    def repeated_words(self) -> np.ndarray:
        """For each text, how many words lie in runs of three that occur in it twice or more."""
        text = np.repeat(np.arange(len(self.word_offsets) - 1), np.diff(self.word_offsets))
        if len(text) < 3:
            return np.zeros(len(self.word_offsets) - 1, np.int64)
        at = np.flatnonzero(text[2:] == text[:-2])
        runs = chained([scramble(text[at].astype(np.uint64)), self.words[at], self.words[at + 1], self.words[at + 2]])
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
        repeated = np.zeros(len(text), bool)
        for i in range(3):
            repeated[twice + i] = True
        return np.bincount(text[repeated], minlength=len(self.word_offsets) - 1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum over the kinds of its n-grams' mean weight."""
        return sum(sums_by_text(weights[found], offsets) / np.maximum(1, np.diff(offsets)) for found, offsets in self.ngrams())


def _duplicate_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _labelled(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text``, ``label`` and whether a row calibrates, for about ``rows`` labelled documents at most."""
    usable = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    share = min(1.0, rows / max(1, usable.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = usable.where(place < share * (1 << 30)).withColumn("calibrates", F.pmod(place, F.lit(CALIBRATING)) == 0)
    # The chosen labels are few, by the bound on rows.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def train(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit the model to ``documents(doc_id, text)`` whose ``quality`` in ``labels`` is 0 or 1.

    About ``rows`` of them are used at most; rows with other labels aren't used, and repeated ones count each time.
    """
    labelled = _labelled(documents, labels, rows)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places, values = [], []
            for text in batch.column("text").to_pylist():
                kinds = [(found, len(found)) for found, _ in Features.of([text]).ngrams()]
                used = [(*np.unique(found, return_counts=True), n) for found, n in kinds]
                places.append(np.concatenate([x for x, _, _ in used]))
                values.append(np.concatenate([counts / max(1, n) for _, counts, n in used]))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(places, pa.list_(pa.int32())),
                                              pa.array(values, pa.list_(pa.float64()))], ["label", "places", "shares"])

    size = 3 * FEATURES
    vector = F.udf(lambda places, shares: Vectors.sparse(size, places, shares), VectorUDT())
    fitted = (labelled.where("NOT calibrates").select("text", "label").repartition(-(-rows // ROWS_PER_TASK)).mapInArrow(vectors, "label double, places array<int>, shares array<double>")
              .select("label", vector("places", "shares").alias("features"))).persist()
    try:
        if fitted.select("label").distinct().count() < 2:
            return QualityModel(None)
        weights = LogisticRegression(regParam=1e-3, maxIter=50).fit(fitted).coefficients.toArray()
    finally:
        fitted.unpersist()
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = Features.of(batch.column("text").to_pylist()).scores(shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(scores)], ["label", "score"])

    unseen = (labelled.where("calibrates").select("text", "label").mapInArrow(score, "label double, score double")
              .select("label", array_to_vector(F.array("score")).alias("features"))).persist()
    try:
        if unseen.select("label").distinct().count() < 2:
            return QualityModel(weights)
        line = LogisticRegression(regParam=1e-3).fit(unseen)
    finally:
        unseen.unpersist()
    return QualityModel(weights, float(line.coefficients[0]), float(line.intercept))


def judge(documents: DataFrame, model: QualityModel, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Judge every row of ``documents(doc_id, text)``.

    Words are parted by ASCII white space. Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in runs of
    three found twice or more), ``base_failed``, ``quality`` (the probability of being good) and ``kept``. Null texts count as empty and
    fail. If the model has no weights, ``quality`` is null and only the rules decide. Every row is judged by
    itself, so repeated rows fare alike; other columns are ignored, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.intercept))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, intercept = shared.value
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = Features.of(texts)
            n_words, repeated = np.diff(found.word_offsets), found.repeated_words()
            characters, symbols = (np.diff(np.concatenate([[0], np.cumsum(of)])[found.code_offsets])
                                   for of in (~np.isin(found.codes, _SPACES), np.isin(found.codes, _SYMBOLS)))
            failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
            quality = None if weights is None else 1 / (1 + np.exp(-np.clip(slope * found.scores(weights) + intercept, -500, 500)))
            kept = ~failed if quality is None else ~failed & (quality >= least_quality)
            counts = n_words, characters, symbols, [_duplicate_lines(t) for t in texts], repeated
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(failed),
                 pa.nulls(len(texts), pa.float64()) if quality is None else pa.array(quality), pa.array(kept)],
                ["doc_id", *_COUNTS, "base_failed", "quality", "kept"])

    columns = ", ".join(f"{c} long" for c in _COUNTS)
    return documents.select("doc_id", "text").mapInArrow(
        judged, f"doc_id long, {columns}, base_failed boolean, quality double, kept boolean")
