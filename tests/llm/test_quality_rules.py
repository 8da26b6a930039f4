"""Quality verdicts: counts against a plain version, and the model on documents it hasn't seen."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuescope.llm.quality_rules import QualityModel, judge, train


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_counts_equal_plain_version(spark, odd_documents, no_documents):
    # Made up for the test.
    texts = ["a b c a b c", "a a a a", "a a a", "x\ny\nx\n \n \nx ", "A b c a b c", "# $5 |é|  <\U0001F600>", "a b\x0bc\fd\re\x1ff"]
    rows = [(200 + i, t, None, None, i) for i, t in enumerate(texts)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    want = {r["doc_id"]: plain_counts(r["text"]) for r in documents.collect()}
    for r in judge(documents, QualityModel(None)).collect():
        counts = want[r["doc_id"]]
        assert tuple(r)[1:6] == counts, r
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r["quality"] is None and r["kept"] == (not r["base_failed"])
    assert judge(no_documents, QualityModel(np.ones(3 << 15))).count() == 0


def test_unseen_documents_are_judged_right(spark):
    folder = data_dir("sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = train(documents, labels.where(~unseen))
    labelled = labels.where(unseen).select("doc_id", F.col("quality").alias("good"))
    rates = {r["good"]: r for r in judge(documents, model).where("NOT base_failed").join(labelled, "doc_id").groupBy("good").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"), F.count("*").alias("n")).collect()}
    assert rates[0]["n"] > 30 and rates[0]["kept"] < 0.05
    assert rates[1]["n"] > 500 and rates[1]["kept"] > 0.99


def test_labels_of_one_kind_teach_nothing(spark, odd_documents):
    labels = odd_documents.selectExpr("doc_id", "if(doc_id = 3, NULL, 1) AS quality")
    assert train(odd_documents, labels).weights is None
    assert train(odd_documents, labels.limit(0)).weights is None
