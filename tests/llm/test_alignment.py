"""Token alignment against a plain version that compares sets of ends."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from venuescope.llm import alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text: str | None, tokenizer: Tokenizer, pieces: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of whole texts whose tokens can be told apart by their characters."""
    if not text or "▁" in text:
        return []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    shown = {token: i for i, token in enumerate(map(chr, [*range(33, 127), *range(161, 173), *range(174, 256), *range(256, 324)]))}
    ends_a = np.cumsum([len([c for c in tokenizer.id_to_token(i) if c in shown]) for i in a]).tolist()
    ends_b = np.cumsum([1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]).tolist()
    assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
    place_a, place_b = ({end: i + 1 for i, end in enumerate(ends)} for ends in (ends_a, ends_b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        last_a, last_b = place_a[end], place_b[end]
        groups.append((a[i:last_a], b[j:last_b]))
        i, j = last_a, last_b
    return groups


def test_alignment_equals_plain_version(spark, odd_documents, no_documents, paths):
    # Made up for the test.
    texts = ["it's  <|endoftext|> café \U0001F600\n\n x", "a ▁b", " lead and trail ", "=" * 500 + " " * 70 + "中文",
             "x" * 3000, "\t\n ", "the the the", "the the the", "naïve \x00   \x1f y"]
    rows = [(100 + i, t, None, None, i) for i, t in enumerate(texts)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    groups = {r["doc_id"]: plain_groups(r["text"], tokenizer, pieces) for r in documents.collect()}
    links = {d: Counter((a, b) for x, y in found for a in x for b in y) for d, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    got = {r["doc_id"]: r for r in alignment.with_support(alignment.align(documents, *paths)).collect()}
    assert got.keys() == groups.keys()
    for d, found in groups.items():
        row = got[d]
        assert row["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        assert (row["n_a"], row["n_b"]) == (sum(len(x) for x, _ in found), sum(len(y) for _, y in found))
        assert (row["n_groups"], row["n_links"]) == (len(found), links[d].total())
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in links[d].items())
        assert row["n_best"] == sum(n for pair, n in links[d].items() if counts[pair] == best[pair[0]])
    assert alignment.with_support(alignment.align(no_documents, *paths)).count() == 0


def test_counts_are_joined_where_they_are_not_broadcast(spark, odd_documents, paths, monkeypatch):
    aligned = alignment.align(odd_documents, *paths)
    want = sorted(map(tuple, alignment.with_support(aligned).collect()), key=str)
    monkeypatch.setattr(alignment, "FREQUENT_LINK", 20)
    assert sorted(map(tuple, alignment.with_support(aligned).collect()), key=str) == want


def test_ends_are_found_in_any_lists():
    draw = np.random.default_rng(0)
    for _ in range(500):
        a, b = (np.unique(np.append(draw.integers(1, 60, draw.integers(0, 50)), 60)) for _ in range(2))
        b = b if draw.integers(2) else np.unique(np.append(a[1:], 60))
        last_a, last_b = alignment.group_ends(a, b)
        assert a[last_a].tolist() == b[last_b].tolist() == np.intersect1d(a, b).tolist()


def test_large_groups_count_links_by_distinct_ids(paths, monkeypatch):
    aligner = alignment.Aligner(*paths)
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["some unusually hyphenated-words " * 3, "übergröße " * 4]})
    want = aligner.align(batch)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    assert aligner.align(batch).equals(want)
