"""Near duplicates: documents whose sets of word shingles overlap enough, in linked groups.

1. *Sketch.* One pass over the texts keeps, per document, a digest of its shingle
   set, band keys made of whole MinHash minima, and the low two bits of every
   minimum, packed into 64 bytes.
2. *Collapse.* Documents with equal sets are represented by the smallest id.
3. *Candidates.* Representatives that share a band are linked to one member of
   that band, drawn anew for each band. Packed bits are compared by bit counts;
   links of clearly different sets go. What remains connected is a family: two
   documents similar enough to be linked share about a dozen bands, so hardly any
   such pair ends in different families. The wanted similarity decides how many
   minima make a band.
4. *Confirmation.* Only families have their texts shuffled. They are cut into
   blocks of bounded size, and every pair of blocks of one family meets in one
   task. There, packed bits select the pairs to compare, whole shingle sets
   decide, and only links that connect something new are returned.

Large families therefore spread over many tasks, and no step returns all pairs
of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.llm.components import connected_components
from venuescope.llm.membership import rows_in
from venuescope.llm.text import chained, shingle_sets, slices
from venuescope.storage import checkpoint_root

SHINGLE_WORDS = 5
HASHES = 256
#: The chance at most that two documents just similar enough share no band.
MISSED = 5e-6
#: Shingles that a block of a family holds on average; a longer document has a block to itself.
BLOCK_SHINGLES = 1 << 17
#: Estimates this far below the wanted similarity, over five standard errors, are certain to be false.
MARGIN = 0.14
#: Sets with fewer shingles than the first number get the second as their margin, as estimates of small sets vary more.
SMALL_SET, SMALL_SET_MARGIN = 64, 0.3
#: Families hold together documents of at least this estimated similarity to a band's drawn member.
FAMILY_SIMILARITY = 0.5

_SKETCH = "doc_id long, n_shingles long, set_key string, bands array<long>, bits array<long>"
_random = np.random.default_rng(20)
_FACTORS = _random.integers(1 << 31, size=HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(1 << 32, size=HASHES, dtype=np.uint32)


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``documents(doc_id, text)`` with the group of near copies it belongs to.

    Two documents are linked when their sets of distinct five-word shingles share
    at least ``percent`` of their union. ``component_id`` is the smallest doc_id
    reachable by links, ``kept`` marks that document, and ``n_shingles`` is the
    size of the set. Letter case of A-Z and the kind of white space don't count.
    A text of fewer than five words is one shingle; a null text or one without
    words has no shingle and stays alone. Rows that share a doc_id are one
    document, with all their links. Other columns are ignored, and an empty table
    gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    rows = minima_per_band(percent)
    sketches = documents.select("doc_id", "text").mapInArrow(lambda batches: _sketches(batches, rows), _SKETCH).checkpoint()
    sets = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    distinct = sketches.where("n_shingles > 0").join(sets, ["set_key", "doc_id"], "left_semi")
    members = _blocks(distinct, _families(distinct)).checkpoint()
    links = (rows_in(documents.select("doc_id", "text"), members, "doc_id").join(members, "doc_id")
             .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
             .select("family", "low", "high", "own", "doc_id", "bits", "text")
             .mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long"))
    groups = connected_components(links)
    of_set = (sets.join(groups, sets["doc_id"] == groups["node"], "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("of_set")))
    alone = sketches.where("n_shingles = 0").withColumn("of_set", F.col("doc_id"))
    grouped = sketches.where("n_shingles > 0").join(of_set, "set_key").select(*alone.columns)
    return grouped.unionByName(alone).select(
        "doc_id", "n_shingles", F.col("of_set").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("of_set")).alias("kept"))


def minima_per_band(percent: int) -> int:
    """The most minima that a band can be made of, if pairs of this similarity are to share one."""
    similarity = percent / 100
    return max([r for r in range(1, HASHES) if (1 - similarity ** r) ** (HASHES // r) <= MISSED], default=1)


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of non-empty sets under ``HASHES`` hash functions, a column for each set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima, hashed = np.empty((HASHES, len(sets)), np.uint32), np.empty_like(values)
    for i in range(HASHES):
        np.multiply(values, _FACTORS[i], out=hashed)
        hashed += _SHIFTS[i]
        np.minimum.reduceat(hashed, starts, out=minima[i])
    return minima


def _sketches(batches: Iterator[pa.RecordBatch], per_band: int) -> Iterator[pa.RecordBatch]:
    n_bands = HASHES // per_band
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS)
        filled = [i for i, s in enumerate(sets) if len(s)]
        bands, bits = np.zeros((len(sets), n_bands), np.int64), np.zeros((len(sets), HASHES // 32), np.int64)
        if filled:
            minima = minhash([sets[i] for i in filled])
            for band in range(n_bands):
                rows = minima[band * per_band:(band + 1) * per_band].astype(np.uint64)
                bands[filled, band] = chained([np.full(len(filled), band, np.uint64), *rows]).view(np.int64)
            low = np.concatenate([minima & 1, minima >> 1 & 1]).astype(np.uint8)
            bits[filled] = np.ascontiguousarray(np.packbits(low, axis=0).T).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() for s in sets]),
            _lists(bands), _lists(bits)], ["doc_id", "n_shingles", "set_key", "bands", "bits"])


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets by their packed low bits, corrected for bits that agree by chance."""
    half = HASHES // 64
    differ = [F.bit_count((F.get(a, i).bitwiseXOR(F.get(b, i))).bitwiseOR(
        F.get(a, i + half).bitwiseXOR(F.get(b, i + half)))) for i in range(half)]
    return F.lit(1.0) - reduce(Column.__add__, differ) / F.lit(HASHES * 0.75)


def _families(distinct: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of the documents that resemble another one."""
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    drawn = (banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "doc_id"), "doc_id")).alias("first"),
                                        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
             .where("low <> high").select("band", F.col("first.doc_id").alias("b")))
    pairs = banded.join(drawn, "band").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    bits = distinct.select("doc_id", "bits")
    compared = (pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
                .where(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= FAMILY_SIMILARITY))
    return connected_components(compared.select("a", "b")).toDF("doc_id", "family")


def _blocks(distinct: DataFrame, families: DataFrame) -> DataFrame:
    """The members of families, once for every pair of blocks in which they are compared."""
    members = distinct.join(families, "doc_id").select("doc_id", "n_shingles", "bits", "family")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    return (members.join(sizes, "family").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select("doc_id", "bits", "family", "own", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")))


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks; the rows of a pair of blocks follow each other."""
    cell, rows, links = None, [], []
    for batch in slices(batches):
        columns = [batch.column(c).to_pylist() for c in ("family", "low", "high", "own", "doc_id")]
        bits = batch.column("bits").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
        sets = shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS)
        for family, low, high, own, doc_id, b, s in zip(*columns, bits, sets):
            if (family, low, high) != cell:
                links += _links(rows, cell, percent)
                cell, rows = (family, low, high), []
            rows.append((own, doc_id, b.copy(), s))
        if links:
            yield _pairs(links)
            links = []
    if links := _links(rows, cell, percent):
        yield _pairs(links)


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(rows: list[tuple], cell: tuple | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect the given documents, without those between documents already connected."""
    if len(rows) < 2:
        return []
    own, bits = np.array([r[0] for r in rows]), np.stack([r[2] for r in rows])
    sizes, half = np.array([len(r[3]) for r in rows]), HASHES // 64
    group, links = np.arange(len(rows)), []
    most_different = (1 - percent / 100 + np.where(sizes < SMALL_SET, SMALL_SET_MARGIN, MARGIN)) * HASHES * 0.75
    for i in range(len(rows) - 1):
        differ = bits[i + 1:] ^ bits[i]
        n_differ = np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1, dtype=np.int64)
        likely = n_differ <= np.maximum(most_different[i + 1:], most_different[i])
        likely &= 100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i])
        if cell[1] != cell[2]:
            likely &= own[i + 1:] != own[i]
        found = np.flatnonzero(likely)
        for j in (found[np.argsort(n_differ[found], kind="stable")] + i + 1).tolist():
            if group[i] == group[j]:
                continue
            shared = len(np.intersect1d(rows[i][3], rows[j][3], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((rows[i][1], rows[j][1]))
                group[group == group[j]] = group[i]
    return links
