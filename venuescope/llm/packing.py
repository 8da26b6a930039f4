"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into full sequences and, for the rest, one piece for
every binary digit of its length. Each piece is a sequence of its own, so no
sequence crosses documents and none needs padding; batches are formed from
sequences of equal length. This needs no shuffle: every task cuts the
documents that it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.text import slices
from venuescope.llm.tokens import Encoder

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
_COLUMNS = "doc_id long, start long, length long, doc_tokens long, tokens binary"


def cut_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths, all powers of two up to ``longest`` and in falling order, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack(documents: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Cut every row of ``documents(doc_id, text)`` into sequences of at most ``longest`` tokens.

    ``longest`` is a power of two, and ``tokenizer_path`` a tokenizer file that every
    executor can open. A document's tokens are those of its text, in which the name of a
    special token stands for that token, then ``end``; a null or empty text has only ``end``. Returns a row for each piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``doc_tokens``,
    ``tokens`` (little-endian unsigned 32-bit ids), and ``sequence_id`` and ``offset``,
    its place in the packed corpus; as every piece is a whole sequence, the
    offset is 0. ``length`` names the bucket to batch it with. Repeated rows are
    packed one by one; other columns are ignored, and an empty table gives an
    empty result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    remembered = documents.sparkSession.sparkContext.broadcast({})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = Encoder(tokenizer_path, remembered.value), np.array([end], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids, at = encoder.encode(text or "") + last, 0
                for length in cut_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, at, length, len(ids) // 4, ids[4 * at:4 * (at + length)]))
                    at += length
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "start", "length", "doc_tokens", "tokens"])

    return (documents.select("doc_id", "text").mapInArrow(cut, _COLUMNS)
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
