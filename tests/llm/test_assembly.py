"""Mixing, packing, license notices, URL verdicts and vector search."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from venuescope.llm import vector_search
from venuescope.llm.licenses import license_notices
from venuescope.llm.mixture import mix
from venuescope.llm.packing import pack
from venuescope.llm.url_trust import judge
from venuescope.llm.vector_search import top_k


def test_mix_meets_targets(spark):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    mixed = mix(documents).checkpoint()
    assert mixed.where("taken > 3 * size").count() == 0 and mixed.count() == documents.count()
    by_source = mixed.join(documents.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        (F.sum("taken") / F.first("target")).alias("met"), F.first("target").alias("target"))
    assert by_source.where("abs(met - 1) > 0.15").count() == 0
    words = documents.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert abs(by_source.agg(F.sum("target")).first()[0] / words - 1) < 0.01
    assert mix(documents.repartition(5)).exceptAll(mixed).isEmpty()


def test_mix_of_null_sources_and_empty_tables(spark):
    rows = [(i, None if i % 3 else "a", "some words here") for i in range(60)] + [(60, "b", None), (61, "b", ""), (61, "b", "")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix(documents).collect()
    assert sorted(r["doc_id"] for r in mixed) == sorted(r[0] for r in rows)
    assert {r["source_size"] for r in mixed} == {120, 60, 0}
    assert all(r["taken"] == 0 for r in mixed if r["size"] == 0)
    assert mix(documents.limit(0)).count() == 0


def test_packing_loses_no_token(odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(odd_documents, path).orderBy("doc_id", "start").collect()
    for doc_id, text in odd_documents.select("doc_id", "text").collect():
        own = [p for p in pieces if p["doc_id"] == doc_id]
        ids = np.frombuffer(b"".join(p["tokens"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 2048 and p["doc_tokens"] == len(ids) for p in own)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert pack(no_documents, path).count() == 0


def test_packing_special_names_and_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up for the test.
    texts = ["one <|endoftext|> two<|endoftext|>three", "a" + " " * 1_200_000 + "b", "it's  \u00e9t\u00e9 d'\u00c5 x 1 a\n b \u4e2d c"]
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p["tokens"] for p in pieces if p["doc_id"] == i), "<u4").tolist()
        assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1]


def test_license_notices(spark, odd_documents, no_documents):
    rows = [(1, "Some words first. Released under the MIT License."), (2, "licensed under the apache license version 2.0"),
            (3, "This license plate is released under the bridge"), (4, None), (5, "MIT")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "license", "first_word")
    assert {tuple(r) for r in found.collect()} == {(1, "MIT", 3), (2, "Apache-2.0", 0)}
    assert license_notices(odd_documents).count() == license_notices(no_documents).count() == 0


def test_license_notices_at_the_start_of_texts(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", """concat(if(id % 2 = 0, '', 'It '), 'released under the MIT License ',
        md5(string(id)), ' ', md5(string(-id)), ' ', md5(string(id + 0.5)))""")
    assert license_notices(rows.toDF("doc_id", "text")).count() == 4000


def test_license_texts_and_file_headers(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = {"MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files (the \"Software\"), to deal in the Software without restriction",
             "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
             "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
             "LGPL-2.1": gnu.format("Lesser General Public License", 2.1), "LGPL-3.0": gnu.format("Lesser General Public License", 3),
             "AGPL-3.0": gnu.format("Affero General Public License", 3)}
    found = license_notices(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string"))
    assert sorted((r["doc_id"], r["license"]) for r in found.collect()) == list(enumerate(texts))


def test_url_verdicts(spark):
    bad, good = "http://bad.test/", "https://good.test/"  # made up for the test
    rows = [(1, bad + "a", None), (2, good + "ok/a", ""), (3, "http://FAN.test/x?y", f'<a href="{bad}">x</a>'), (4, None, None),
            (5, "http://friend.test", None), (6, good + "b", "<a href=//friend.test/z>"), (7, "no scheme", None)]
    found = judge(spark.createDataFrame(rows, "page_id long, url string, html string"), [("bad.test/", "block"), ("good.test/ok/", "allow")])
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert found == {1: ("bad.test", "/a", "bad.test/", "block"), 2: ("good.test", "/ok/a", "good.test/ok/", "allow"),
                     3: ("fan.test", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("friend.test", "", None, "allow"),
                     6: ("good.test", "/b", None, "allow"), 7: ("", "", None, "allow")}


def test_rules_judge_their_own_domain_only(spark):
    rows = [(1, "http://bad.blogs.test/", None), (2, "http://good.blogs.test/", None), (3, "http://blogs.test/", None)]
    found = judge(spark.createDataFrame(rows, "page_id long, url string, html string"), [("bad.blogs.test/", "block")])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_trust_and_distrust_equal_brute_force(spark):
    draw = random.Random(4)
    # A chain of 30 hosts to the blocked one, and links at random, all made up for the test.
    links = [(i, i + 1) for i in range(30)] + [(draw.randrange(31, 60), draw.randrange(60)) for _ in range(80)]
    links = [(a, b) for a, b in links if a != b]
    rows = [(i, f"http://h{a}.test/", f'<a href="http://H{b}.test/x">') for i, (a, b) in enumerate(links)] + [(-1, "http://h30.test/", "")]
    rules = [("h30.test/", "block"), ("h40.test/", "allow"), ("h50.test/", "allow")]
    pages = Counter(int(url[8:-6]) for _, url, _ in rows)

    def scores(seeds, links):
        out, start = Counter(a for a, _ in links), {h: n / sum(seeds.values()) for h, n in seeds.items()}
        found = Counter()
        for _ in range(300):
            moved = Counter({h: 0.15 * s for h, s in start.items()})
            for a, b in links:
                moved[b] += 0.85 * found[a] / out[a]
            found = moved
        return found

    trust = scores({h: pages[h] for h in (40, 50) if pages[h]}, links)
    distrust = scores({30: pages[30]}, [(b, a) for a, b in links])
    assert distrust[0] > 0
    for r in judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect():
        host = int(r["host"][1:-5])
        assert (r["trust"], r["distrust"]) == (pytest.approx(trust[host], abs=3e-6), pytest.approx(distrust[host], abs=3e-6))
        if not r["rule"] and abs(trust[host] - distrust[host]) > 1e-5:
            assert r["verdict"] == ("block" if distrust[host] > trust[host] else "allow")


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = {i: draw.normal(size=8).astype(np.float32) for i in range(700)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * v.astype(float)) for i, v in vectors.items()}
    want = set()
    for q in range(0, 700, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k(table, table.where("vec_id % 100 = 0")).collect()} == want
    assert top_k(table.limit(0), table).count() == 0


def test_vector_search_keeps_large_vectors_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.choice([0.25, 10_000.0, -20_000.0, 3e5 + i / 8], 6).tolist() for i in range(60)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [int(1024 * c // 1) for c in v] for i, v in vectors.items()}
    want = set()
    for q in range(0, 60, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert max(score for *_, score in want) > 1 << 53
    assert {tuple(r) for r in top_k(table, table.where("vec_id % 20 = 0")).collect()} == want


def test_a_task_returns_each_querys_best_of_all_its_shelves():
    values = pa.array(np.random.default_rng(2).normal(size=(900, 4)).tolist())
    vectors = pa.RecordBatch.from_arrays([pa.array(range(900)), values], ["vec_id", "embedding"])
    (queries,) = vector_search._packed(iter([vectors.slice(0, 5)]), 5)
    met = [pa.RecordBatch.from_arrays([*shelf.columns, *queries.columns[1:]], ["dims", "ids", "vectors", "query_ids", "queries"])
           for shelf in vector_search._packed(iter([vectors]), 300)]
    found = pa.Table.from_batches(vector_search._searched(iter(met), 10))
    assert len(met) == 3 and found.num_rows == 5 * 10
