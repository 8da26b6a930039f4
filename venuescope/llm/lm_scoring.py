"""Scoring texts by the cross-entropy difference of two language models.

Both models are bigram models over all words of the corpus. One is counted on the
target texts, the other on all texts, and the second one's counts are scaled to the
first one's size, so neither is surer of rare words only because it has seen more
text. A document's score is its mean loss per word under the target model less that
under the background model: the lower, the more it resembles the target.

No step holds a whole model. Words are dealt to buckets of bounded size, so that all
occurrences of a word meet in one task, each with its predecessor and its document.
That task counts the word and its pairs and returns what they add to each document,
packed into one row for each slice of the corpus; each slice then adds up its rows.
Words that make up a large share of the text are dealt by pair instead, and pairs that
do are scored where they are read. There can only be a fixed number of either, so
their counts are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from venuescope.llm.text import chained, scramble, slices, word_hashes
from venuescope.storage import checkpoint_root

#: The weight of the word's overall share against the words seen after its predecessor.
BACKOFF = 20.0
#: Words of text that a bucket holds on average.
BUCKET_WORDS = 1 << 19
#: Words and pairs are frequent from one in this many words of either model's texts.
FREQUENT_WORD, FREQUENT_PAIR = 1 << 12, 1 << 20
#: Stands before the first word of every text.
START = np.uint64(0)
#: Losses are added up in whole multiples of one in this many nats, so their order doesn't matter.
UNIT = 1 << 24
_SLICE_BYTES, _SLICE_ROWS = 1 << 22, 1 << 14
_NAMES = ["row", "doc_id", "n_words", "target", "background"]
_SUMS = ", ".join(f"{name} long" for name in _NAMES)
_DEALT = f"bucket long, first_row long, words binary, pairs binary, places binary, sums array<struct<{_SUMS}>>"
_RETURNED = f"first_row long, texts binary, target binary, background binary, sums array<struct<{_SUMS}>>"


@dataclass(frozen=True)
class Totals:
    """The words of the target and of all texts, and how many distinct ones there are."""

    words: tuple[int, int]
    vocabulary: int = 0

    def losses(self, words: np.ndarray, pairs: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """What occurrences of words add to their texts' losses under both models, in units.

        ``words`` and ``pairs`` have a row of counts for each model. An occurrence adds the part of its own
        loss that depends on it, and, unless it is the last, the part of the next word's that depends on its predecessor.
        """
        found = []
        for size, word, pair, scale in zip(self.words, words, pairs, self.scales()):
            share = (word * scale + 1) / (size * scale + self.vocabulary)
            loss = np.where(last, 0, np.log(word * scale + BACKOFF)) - np.log(pair * scale + BACKOFF * share)
            found.append(np.rint(loss * UNIT))
        return found

    def scales(self) -> tuple[float, float]:
        """Factors of the counts that bring the background to the size of the target."""
        return 1.0, min(1.0, max(1, self.words[0]) / max(1, self.words[1]))


@dataclass(frozen=True)
class Frequent:
    """Sorted hashes, and their counts in the target and in all texts as two rows."""

    keys: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are frequent, and for those their place."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


def _bigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, their predecessors, and the offsets at which each text's words begin."""
    words, offsets = word_hashes(texts)
    previous = np.concatenate([[START], words[:-1]])[:len(words)].astype(np.uint64)
    previous[offsets[:-1][np.diff(offsets) > 0]] = START
    return words, previous, offsets


def _counted(rows: DataFrame, keys: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """``key`` and its counts ``target`` and ``background``, for the keys that a function finds in a list of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            wanted = batch.column("wanted")
            for part, counted in ((batch.filter(wanted), 1), (batch.filter(pc.invert(wanted)), 0)):
                found, n = np.unique(keys(part.column("text").to_pylist()), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n * counted), pa.array(n)],
                                                 ["key", "target", "background"])

    return (rows.select("text", "wanted").mapInArrow(count, "key long, target long, background long")
            .groupBy("key").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))


def _frequent(counts: DataFrame, totals: Totals, one_in: int) -> tuple[Frequent, int]:
    """The frequent keys, and the number of all keys but the start."""
    least = [max(1, size / one_in) for size in totals.words]
    seen = Observation()
    rows = (counts.observe(seen, F.count_if(F.col("key") != int(START)).alias("n"))
            .where((F.col("target") >= least[0]) | (F.col("background") >= least[1]) | (F.col("key") == int(START))).toArrow())
    keys = rows.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Frequent(keys[order], np.stack([rows.column(c).to_numpy()[order] for c in ("target", "background")])), seen.get["n"]


def cross_entropy_difference(documents: DataFrame, target: Column | str, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """Score every row of ``documents(doc_id, text)`` against those for which ``target`` holds.

    Returns ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss`` (mean per
    word, in nats), and ``score``, their difference. Texts that are null or have no
    word get ``n_words`` 0 and null losses and score. A null ``target`` doesn't hold. Where it never does, every
    word is equally likely under its model. Every row is scored on its own, so
    repeated rows score alike; other columns are ignored, and an empty table
    gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    condition = F.expr(target) if isinstance(target, str) else target
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                            F.coalesce(condition, F.lit(False)).alias("wanted"))

    def words_and_starts(texts: list[str | None]) -> np.ndarray:
        words, previous, _ = _bigrams(texts)
        return np.concatenate([words, previous[previous == START]])

    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    size = rows.agg(F.sum(F.when(F.col("wanted"), n_words)), F.sum(n_words)).first()
    totals = Totals((size[0] or 0, size[1] or 0))
    words, vocabulary = _frequent(_counted(rows, words_and_starts), totals, FREQUENT_WORD)
    totals = replace(totals, vocabulary=vocabulary)
    shared_words = context.broadcast(words)

    def pairs_of_frequent_words(texts: list[str | None]) -> np.ndarray:
        word, previous, _ = _bigrams(texts)
        both = shared_words.value.find(word)[0] & shared_words.value.find(previous)[0]
        return chained([previous[both], word[both]])

    pairs, _ = _frequent(_counted(rows, pairs_of_frequent_words), totals, FREQUENT_PAIR)
    shared_pairs = context.broadcast(pairs)
    n_buckets = totals.words[1] // bucket_words + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches, max_bytes=_SLICE_BYTES):
            for start in range(0, whole.num_rows, _SLICE_ROWS):
                yield _dealt(whole.slice(start, _SLICE_ROWS), totals, shared_words.value, shared_pairs.value, n_buckets)

    def score(bucket: pa.Table) -> pa.Table:
        return _scored(bucket, totals, shared_words.value)

    sums = (rows.mapInArrow(deal, _DEALT)
            .groupBy("bucket").applyInArrow(score, _RETURNED)
            .groupBy("first_row").applyInArrow(_added_up, _SUMS))
    starts = words.counts[:, words.keys == START].sum(axis=1) * totals.scales()
    losses = [F.when(F.col("n_words") > 0, (F.col(c) / UNIT + float(np.log(n + BACKOFF))) / F.col("n_words"))
              for c, n in zip(("target", "background"), starts)]
    return (sums.select("doc_id", "n_words", losses[0].alias("target_loss"), losses[1].alias("background_loss"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def _dealt(batch: pa.RecordBatch, totals: Totals, words: Frequent, pairs: Frequent, n_buckets: int) -> pa.RecordBatch:
    """The words of a few texts by bucket, and a row with what their frequent pairs add to each text."""
    word, previous, offsets = _bigrams(batch.column("text").to_pylist())
    first_row, n = batch.column("row")[0].as_py(), np.diff(offsets)
    text, pair = np.repeat(np.arange(len(n)), n), chained([previous, word])
    last = np.zeros(len(word), bool)
    last[offsets[1:][n > 0] - 1] = True
    (common, word_at), (known, pair_at) = words.find(word), pairs.find(pair)
    known &= common
    bucket = (scramble(np.where(common, pair, word)) % np.uint64(n_buckets)).astype(np.int64)
    sent = np.flatnonzero(~known)
    sent = sent[np.lexsort((word[sent], bucket[sent]))]
    used, begins = np.unique(bucket[sent], return_index=True)
    wanted = batch.column("wanted").to_numpy(zero_copy_only=False)
    place = (text << 2 | wanted[text] << 1 | last).astype("<u2")
    # A bucket holds so few pairs that 48 bits tell them apart.
    short = pair.astype("<u8").view("<u2").reshape(-1, 4)[:, :3]
    blobs = [[x[part].tobytes() for part in np.split(sent, begins[1:])] if len(sent) else [] for x in (word, short, place)]
    here = totals.losses(words.counts[:, word_at[known]], pairs.counts[:, pair_at[known]], last[known])
    added = [np.bincount(text[known], x, len(n)).astype(np.int64) for x in here]
    sums = pa.StructArray.from_arrays([batch.column("row"), batch.column("doc_id"), *map(pa.array, (n, *added))], _NAMES)
    used, blobs = np.append(used, first_row % n_buckets), [[*b, b""] for b in blobs]
    ends = np.zeros(len(used) + 1, np.int32)
    ends[-1] = len(sums)
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array(np.full(len(used), first_row)), *[pa.array(b, pa.binary()) for b in blobs],
         pa.ListArray.from_arrays(pa.array(ends), sums)],
        ["bucket", "first_row", "words", "pairs", "places", "sums"])


def _scored(bucket: pa.Table, totals: Totals, words: Frequent) -> pa.Table:
    """What the words of a bucket add to each text, and the sums that came with them."""
    word, short, place = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), t)
                          for c, t in (("words", "<u8"), ("pairs", "<u2"), ("places", "<u2")))
    pair = np.zeros((len(word), 4), "<u2")
    pair[:, :3] = short.reshape(-1, 3)
    lengths = [len(x) // 2 for x in bucket.column("places").to_pylist()]
    first_row = np.repeat(bucket.column("first_row").to_numpy(), lengths)
    text, wanted = place >> 2, (place >> 1 & 1).astype(bool)

    def count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct, at = np.unique(keys, return_inverse=True)
        return distinct, at, np.stack([np.bincount(found, minlength=len(distinct)) for found in (at[wanted], at)])

    distinct, word_at, word_counts = count(word)
    common, common_at = words.find(distinct)
    word_counts[:, common] = words.counts[:, common_at[common]]
    _, pair_at, pair_counts = count(pair.view("<u8")[:, 0])
    losses = totals.losses(word_counts[:, word_at], pair_counts[:, pair_at], (place & 1).astype(bool))
    rows, begins, at = np.unique(first_row + text, return_index=True, return_inverse=True)
    owners = first_row[begins]
    slices_here, cuts = np.unique(owners, return_index=True)
    # Whole numbers that are rounded to 24 bits stay whole, so their order doesn't matter either.
    columns = [(rows - owners).astype("<u2"), *[np.bincount(at, x, len(rows)).astype("<f4") for x in losses]]
    blobs = [[part.tobytes() for part in np.split(x, cuts[1:])] if len(rows) else [] for x in columns]
    brought = bucket.filter(pc.greater(pc.list_value_length(bucket.column("sums")), 0))
    names = ["first_row", "texts", "target", "background", "sums"]
    here = pa.table([pa.array(slices_here, pa.int64()), *[pa.array(b, pa.binary()) for b in blobs],
                     pa.nulls(len(slices_here), brought.schema.field("sums").type)], names)
    none = pa.nulls(len(brought), pa.binary())
    return pa.concat_tables([here, pa.table([brought.column("first_row"), none, none, none, brought.column("sums")], names)])


def _added_up(returned: pa.Table) -> pa.Table:
    """The texts of a slice, with all that its words add."""
    sums = pa.Table.from_struct_array(pc.list_flatten(returned.column("sums")))
    text, *added = (np.frombuffer(b"".join(returned.column(c).drop_null().to_pylist()), t)
                    for c, t in (("texts", "<u2"), ("target", "<f4"), ("background", "<f4")))
    for name, x in zip(("target", "background"), added):
        total = sums.column(name).to_numpy() + np.bincount(text, x, len(sums)).astype(np.int64)
        sums = sums.set_column(sums.schema.get_field_index(name), name, pa.array(total))
    return sums
