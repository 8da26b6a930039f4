"""Hashing the words of text batches inside Arrow tasks.

A word is a longest run of characters other than the six ASCII white-space
characters, with A-Z in lower case. Everything works on arrays over many
documents at once, and batches are cut into slices by their text size, so a
task's memory doesn't depend on how long its documents are, beyond the single
longest one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text, or a single row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def _pieces(raw: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``SLICE_BYTES``, cut at white space only."""
    start = 0
    while start < len(raw):
        gap = _SPACE.search(raw, start + SLICE_BYTES)
        end = gap.start() if gap else len(raw)
        yield raw[start:end]
        start = end


def word_hashes(texts: list[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the offsets at which each text's words begin.

    The offsets have one entry more than there are texts. A null text has no words.
    Without ``lower``, A-Z stay as they are.
    """
    parts, counts, words = [], np.zeros(len(texts), np.int64), []

    def flush() -> None:
        if words:
            column = np.empty(len(words), object)
            column[:] = words
            parts.append(pd.util.hash_array(column, categorize=False))
            words.clear()

    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "surrogatepass")
        for piece in _pieces(raw.lower() if lower else raw):
            found = piece.split()
            counts[i] += len(found)
            words += found
            if len(words) > 500_000:
                flush()
    flush()
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), offsets


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chained(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long columns of hashes; the order of the columns counts."""
    out = parts[0]
    for part in parts[1:]:
        out = (out * _MULTIPLIER) ^ part
    return scramble(out)


def shingle_sets(texts: list[str | None], n_words: int) -> list[np.ndarray]:
    """The sorted distinct ``n_words``-word shingles of each text, as 64-bit hashes.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, offsets = word_hashes(texts)
    rolled = (chained([words[i:len(words) - n_words + 1 + i] for i in range(n_words)])
              if len(words) >= n_words else np.empty(0, np.uint64))
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= n_words:
            sets.append(np.unique(rolled[start:end - n_words + 1]))
        elif end > start:
            length = np.array([end - start], np.uint64)
            sets.append(chained([length, *(words[i:i + 1] for i in range(start, end))]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
