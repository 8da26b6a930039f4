"""The corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES, mixed_sources
from tests.llm.conftest import prose
from venuescope.llm.mixture import mix


def test_null_and_repeated_ids_pass_all_stages(spark, scratch_dir):
    rows = [(None if i < 20 else i, prose(i, 50), "xx", "a", 0) for i in range(40)] + [(99, prose(99, 50), "xx", "a", 0)] * 10
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, band int")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
    whole = Counter(r["doc_id"] for r in docs.where("start = 0").collect())
    # Of the ten equal rows one stays.
    assert whole == Counter(r[0] for r in rows[:41])


def test_texts_under_one_id_and_columns_named_like_internal_ones(spark, scratch_dir):
    texts = [prose(1, 60), prose(2, 60), prose(1, 60), prose(2, 60) + " end", prose(3, 60)]
    rows = [(7 if i < 4 else 8, t, "xx", "a", "kept", i, i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy string, copies int, row int, count int")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.columns == columns
    assert sorted((r["doc_id"], r["text"][:200], r["copy"]) for r in docs.collect()) == sorted(
        (d, t[:200], "kept") for d, t in ((7, texts[0]), (7, texts[1]), (8, texts[4])))


def test_mixed_rows_have_the_copies_of_the_mix(spark):
    rows = [(None if i % 3 else i % 4, prose(i, 20), f"s{i % 3}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixed_sources(spark, docs, "").count() == sum(r["copies"] for r in mix(docs).collect())
