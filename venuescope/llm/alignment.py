"""Aligning the tokens of two tokenizers, and how well the corpus supports each link.

Both tokenizers cut the same bytes. Wherever tokens of both end at the same byte, a group
ends. Most groups hold one token of each, in long runs, so the search skips along
the diagonal: at the current shift between the two lists of ends it compares stretches
of doubling length, and only where they differ does it step through a single group, which
sets the shift anew.

Linked pairs of ids are counted over the whole corpus. Pairs that make up a large share of
all links are few, whatever the corpus, so their counts are broadcast; all others are joined.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from venuescope.llm.text import slices
from venuescope.llm.tokens import LONGEST_REMEMBERED, Encoder
from venuescope.storage import stored

#: Pairs with at least one in this many of all documents' distinct links have their counts broadcast.
FREQUENT_LINK = 1 << 20
#: Links of a group with more than this many are counted by distinct ids instead of one by one.
LARGE_GROUP = 1 << 16
#: A worker forgets the parts of texts that it has met once there are more than these.
REMEMBERED_PARTS = 400_000
_SLICE_BYTES = 1 << 20
#: Single spaces, and white space other than spaces and line ends.
_SPACES, _OTHER_SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"[^\S \n]")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "link_a array<int>, link_b array<int>, link_times array<int>")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both ascending lists of ends at which the lists hold the same value.

    The lists end with the same value.
    """
    raw_a, raw_b = ends_a.astype("=u4").tobytes(), ends_b.astype("=u4").tobytes()
    view_a, view_b = memoryview(raw_a).cast("I"), memoryview(raw_b).cast("I")
    # Both count in bytes of the raw lists, four for each end.
    n, i, j = len(raw_a), 0, 0
    inside_a, inside_b = [], []
    while i < n:
        step = 4
        # Stretches that reach over the end are equal only if both lists end there.
        while i < n and raw_a[i:i + step] == raw_b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 4 and i < n:
            step >>= 1
            if raw_a[i:i + step] == raw_b[j:j + step]:
                i, j = i + step, j + step
        if i < n:
            at_a, at_b = i >> 2, j >> 2
            a, b = view_a[at_a], view_b[at_b]
            while a != b:
                if a < b:
                    inside_a.append(at_a)
                    at_a += 1
                    a = view_a[at_a]
                else:
                    inside_b.append(at_b)
                    at_b += 1
                    b = view_b[at_b]
            i, j = at_a + 1 << 2, at_b + 1 << 2
    return tuple(np.delete(np.arange(len(view)), inside) for view, inside in ((view_a, inside_a), (view_b, inside_b)))


def _parts(text: str) -> list[str]:
    """The text cut at every space that stands between two characters which aren't white space."""
    if ("  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " " or _OTHER_SPACE.search(text)):
        return _SPACES.split(text)
    return text.split(" ")


@dataclass(frozen=True)
class Tokens:
    """The ids of several texts in order, and the offsets at which each text's begin."""

    ids: np.ndarray
    offsets: np.ndarray

    def ends(self, lengths: np.ndarray) -> np.ndarray:
        """Where tokens end, in bytes from the start of the first text."""
        return np.cumsum(lengths[self.ids])


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.encoder = Encoder(byte_path, {}, plain_names=True)
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.bytes_a, self.bytes_b = self._bytes_a(), self._bytes_b()
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        a, b = range(len(self.bytes_a)), range(len(self.bytes_b))
        #: Each id followed by what may stand after it in a list of groups.
        self.written = [f"{i}{mark}" for ids, mark in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in ids]

    def _bytes_a(self) -> list[bytes]:
        # Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others, in order, from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        vocabulary = self.encoder.tokenizer.get_vocab()
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            table[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        return table

    def _bytes_b(self) -> list[bytes]:
        p = self.pieces
        return [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
                for i in range(p.get_piece_size())]

    def encode(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """The tokens of a space and each text; none where they don't spell that exactly.

        Neither tokenizer has a token that goes on after a single space, so texts are cut there and the
        ids of each part are remembered.
        """
        cut = [_parts(text) if text else [] for text in texts]
        passing = self._learn(list(set().union(*cut) - self.known_a.keys()))
        found = [[], []]
        for text, parts in zip(texts, cut):
            both = [np.frombuffer(b"".join(map(known.__getitem__, parts)), "<u4") for known in (self.known_a, self.known_b)]
            if text and int(self.lengths_a[both[0]].sum()) != len(text.encode()) + 1:
                both = [x[:0] for x in both]
            for side in (0, 1):
                found[side].append(both[side])
        for part in passing:
            del self.known_a[part], self.known_b[part]
        if len(self.known_a) > REMEMBERED_PARTS:
            for memory in (self.known_a, self.known_b, self.encoder.memory):
                memory.clear()
        return tuple(Tokens(np.concatenate(x).astype(np.int64), np.cumsum([0, *map(len, x)])) for x in found)

    def _learn(self, parts: list[str]) -> list[str]:
        """Remember the ids of a space and each part, none if they don't spell it; returns parts too long to be kept."""
        for part, b in zip(parts, self.pieces.encode(parts, num_threads=1)):
            spaced = " " + part
            a, want = self.encoder.encode(spaced), spaced.encode()
            # A tokenizer that encodes bytes piece by piece spells everything.
            spelt = (b"".join(map(self.bytes_b.__getitem__, b)) == want
                     and (self.encoder.by_piece or b"".join(map(self.bytes_a.__getitem__, memoryview(a).cast("I"))) == want))
            self.known_a[part], self.known_b[part] = (a, struct.pack(f"<{len(b)}I", *b)) if spelt else (b"", b"")
        return [part for part in parts if len(part) > LONGEST_REMEMBERED]

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row of ``align`` for each row of ``batch(doc_id, text)``."""
        a, b = self.encode(batch.column("text").to_pylist())
        last_a, last_b = group_ends(a.ends(self.lengths_a), b.ends(self.lengths_b))
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        first_group = np.searchsorted(last_a, a.offsets)
        links_before = np.concatenate([[0], np.cumsum(size_a * size_b)])[first_group]
        keys, times, texts = self._links(a, b, last_a, last_b, size_a, size_b, first_group)
        per_text = len(self.bytes_a) * len(self.bytes_b)
        starts = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * per_text), pa.int32())
        columns = [*(np.diff(x) for x in (a.offsets, b.offsets, first_group, links_before))]
        lists = [keys % per_text // len(self.bytes_b), keys % len(self.bytes_b), times]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns), pa.array(texts, pa.string()),
             *[pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in lists]],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b", "link_times"])

    def _links(self, a: Tokens, b: Tokens, last_a, last_b, size_a, size_b, first_group) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Sorted keys of text and linked ids, how often each link occurs there, and each text's groups in writing."""
        text = np.repeat(np.arange(len(first_group) - 1), np.diff(first_group))
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        base = text * (n_a * n_b)
        single = (size_a == 1) & (size_b == 1)
        large = size_a * size_b > LARGE_GROUP
        keys = [base[single] + a.ids[last_a[single]] * n_b + b.ids[last_b[single]]]
        several = np.flatnonzero(~single & ~large)
        n = (size_a * size_b)[several]
        group = np.repeat(several, n)
        at = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        keys.append(base[group] + a.ids[last_a[group] - at // size_b[group]] * n_b + b.ids[last_b[group] - at % size_b[group]])
        found, times = np.unique(np.concatenate(keys), return_counts=True)
        for g in np.flatnonzero(large):
            ids_a, times_a = np.unique(a.ids[last_a[g] - size_a[g] + 1:last_a[g] + 1], return_counts=True)
            ids_b, times_b = np.unique(b.ids[last_b[g] - size_b[g] + 1:last_b[g] + 1], return_counts=True)
            more = (base[g] + ids_a[:, None] * n_b + ids_b).ravel()
            both, place = np.unique(np.concatenate([found, more]), return_inverse=True)
            found, times = both, np.bincount(place, np.concatenate([times, np.outer(times_a, times_b).ravel()])).astype(np.int64)
        # In writing, a group's tokens of one side stand before those of the other.
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        of_a, of_b = np.repeat(np.arange(len(last_a)), size_a), np.repeat(np.arange(len(last_b)), size_b)
        ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        ends_a[last_a], ends_b[last_b] = True, True
        codes[np.arange(len(a.ids)) + (last_b - size_b + 1)[of_a]] = a.ids + ends_a * n_a
        codes[np.arange(len(b.ids)) + (last_a + 1)[of_b]] = 2 * n_a + b.ids + ends_b * n_b
        cuts = (a.offsets + b.offsets).tolist()
        written = ["".join(map(self.written.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]
        return found, times, written


def align(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every text of ``documents(doc_id, text)`` under two tokenizers.

    ``byte_path`` is the file of a byte-level tokenizer (A) and ``piece_path`` that of a
    sentence-piece model (B) which puts a space before each text; A gets the same space. Names of special tokens are plain text. Returns a row
    for each document: ``doc_id``, how many tokens (``n_a``, ``n_b``), groups and links it has,
    ``groups`` (ids like ``a1,a2|b1;a3|b2,b3``), and its distinct links as three lists: ``link_a``, ``link_b``
    and ``link_times``. Every token of a group is linked with every token of the other side.
    Texts that are null or empty, or that either tokenizer can't spell exactly, have no tokens. Repeated
    rows are aligned one by one; other columns are ignored, and an empty table gives an empty result.
    """
    kept = documents.sparkSession.sparkContext.broadcast({})

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Python worker has its own dictionary, which lasts from task to task.
        if "aligner" not in kept.value:
            kept.value["aligner"] = Aligner(byte_path, piece_path)
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            yield kept.value["aligner"].align(batch)

    return documents.select("doc_id", "text").mapInArrow(aligned, _ALIGNED)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of a batch as single numbers, how often each occurs, and where each row's begin."""
    a, b, times = (batch.column(c) for c in ("link_a", "link_b", "link_times"))
    offsets = a.offsets.to_numpy()
    return (a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64),
            offsets.astype(np.int64) - offsets[0])


def with_support(aligned: DataFrame) -> DataFrame:
    """Add to rows of ``align`` how many documents of the whole table hold their links.

    ``count_sum`` adds up that number over all links of a row, and ``n_best`` counts the links that no other
    link of their A token surpasses; ties count. The lists of links are left out.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(_flat(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["link", "documents"])

    lists = ["link_a", "link_b", "link_times"]
    counts = (rows.select(lists).mapInArrow(count, "link long, documents long")
              .groupBy("link").agg(F.sum("documents").alias("documents")).checkpoint())
    total = counts.agg(F.sum("documents")).first()[0] or 0
    most = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("documents").alias("most")).toArrow()
    frequent = counts.where(F.col("documents") >= total / FREQUENT_LINK).toArrow()
    best = np.zeros(max([0, *most.column("a").to_pylist()]) + 1, np.int64)
    best[most.column("a").to_numpy()] = most.column("most").to_numpy()
    order = np.argsort(frequent.column("link").to_numpy())
    known = aligned.sparkSession.sparkContext.broadcast((best, *(frequent.column(c).to_numpy()[order] for c in ("link", "documents"))))

    def frequent_counts(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each link, 0 where that isn't broadcast, and the most of any link of its A token."""
        best, keys, documents = known.value
        if not len(keys):
            return np.zeros(len(links), np.int64), best[links >> 32]
        at = np.minimum(np.searchsorted(keys, links), len(keys) - 1)
        return np.where(keys[at] == links, documents[at], 0), best[links >> 32]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times, offsets = _flat(batch)
            documents, most = frequent_counts(links)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (times * (documents == most), times * documents)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times, offsets = _flat(batch)
            documents, most = frequent_counts(links)
            rare = np.flatnonzero(documents == 0)
            rows = np.repeat(batch.column("row").to_numpy(), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (links, rows, times, most)], ["link", "row", "times", "most"])

    sums = rows.select("row", *lists).mapInArrow(score, "row long, n_best long, count_sum long")
    rare = rows.select("row", *lists).mapInArrow(others, "link long, row long, times long, most long").join(counts, "link")
    reached = F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)
    sums = (sums.unionByName(rare.select("row", reached.alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum")))
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.drop(*lists).join(sums, "row").drop("row")
