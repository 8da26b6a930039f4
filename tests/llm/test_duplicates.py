"""Exact and near duplicates against brute force, on odd rows and on generated documents."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

from tests.conftest import data_dir
from tests.llm.conftest import prose
from venuescope.llm.exact_dedup import exact_duplicates
from venuescope.llm.membership import mark_in, rows_in, rows_not_in
from venuescope.llm.near_dedup import near_duplicates


def _texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def _components(texts, percent):
    sets, smallest = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a, b in combinations(sorted(sets), 2)
              if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in texts}


def _near(documents):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(documents).collect()}


def test_near_duplicates_of_odd_rows(odd_documents):
    assert _near(odd_documents) == _components(_texts(odd_documents), 85)


def test_near_duplicates_of_generated_documents(spark):
    documents = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    assert _near(documents) == _components(_texts(documents), 85)


def test_exact_duplicates(odd_documents):
    groups = {}
    for i, text in _texts(odd_documents).items():
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append(i)
    want = {(i, min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(odd_documents).collect()} == want


def test_empty_tables(no_documents):
    assert near_duplicates(no_documents).count() == exact_duplicates(no_documents).count() == 0


def test_membership_is_exact_with_a_full_filter(spark):
    rows, keys = spark.range(5000).toDF("k"), spark.range(0, 5000, 3).toDF("k")
    assert rows_in(rows, keys, "k", bits=1 << 15).count() == keys.count()
    assert rows_not_in(rows, keys, "k", bits=1 << 15).count() == 5000 - keys.count()
    marked = mark_in(rows.union(rows.limit(1).selectExpr("CAST(NULL AS long)")), keys.union(keys), "k", "found", bits=1 << 15).collect()
    assert len(marked) == 5001 and all(r["found"] == (r["k"] is not None and r["k"] % 3 == 0) for r in marked)


def test_groups_of_any_size_learn_their_first_document(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 1, 'the same', concat('pair ', id div 4)) AS text", "1 AS group_size")
    groups = {}
    for i, text in _texts(rows).items():
        groups.setdefault(text, []).append(i)
    want = {(i, g[0], len(g)) for g in map(sorted, groups.values()) for i in g}
    found = exact_duplicates(rows).select("doc_id", "keep_id", "group_size").collect()
    assert len(found) == 6000 and {tuple(r) for r in found} == want


def test_near_duplicates_of_short_texts(spark):
    # Each pair shares four of five shingles.
    rows = [(2 * i + j, prose(i, 8) + " end" * j) for i in range(1500) for j in range(2)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert found.where("component_id <> doc_id - doc_id % 2").count() == 0
