"""Small tables that the tests of the corpus operators build."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, band int"


def prose(seed: int, n_words: int) -> str:
    """Random words made up for a test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and white-space texts, one of 30,000 words, copies, and a column named like an internal one."""
    long = prose(1, 30_000)
    base = prose(2, 200).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (20, 90, 150)]
    texts = [None, "", " \n\t ", "one two", "One  two", long, long + " end", " ".join(base), *near, prose(3, 200), "1234 !?", None]
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
