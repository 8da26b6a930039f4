"""Language, quality and likeness models: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuescope.llm import queries
from venuescope.llm.language import identify, train
from venuescope.llm.lm_scoring import cross_entropy_difference
from venuescope.llm.quality_sampling import FEATURES, hashed_words, keep_largest, log_weights, resample


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    held_out = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(odd_documents, no_documents):
    found = {r["doc_id"]: r["lang_pred"] for r in identify(odd_documents, train(odd_documents)).collect()}
    assert len(found) == odd_documents.count()
    assert [found[i] for i in (0, 1, 2, 12)] == ["und"] * 4 and found[5] == "xx"
    assert {r["lang_pred"] for r in identify(odd_documents, train(no_documents)).collect()} == {"und"}
    assert identify(no_documents, train(no_documents)).count() == 0


def test_models_tell_good_from_bad_texts(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = queries.target_likeness(spark, folder).join(labels, "doc_id").groupBy("quality").agg(F.median("score")).collect()
    scores = dict(map(tuple, scores))
    assert scores[1] < scores[0] - 1
    kept = queries.quality_sample(spark, folder).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, kept))
    assert kept[1] > 0.9 > 0.3 > kept[0]


def test_odd_rows_are_scored(odd_documents, no_documents):
    scored = {r["doc_id"]: r for r in cross_entropy_difference(odd_documents, "doc_id < 8").collect()}
    assert len(scored) == odd_documents.count() and scored[0]["score"] is None and scored[5]["n_words"] == 30_000
    drawn = resample(odd_documents, odd_documents, share=0.5)
    assert drawn.where("kept").count() == round(odd_documents.count() / 2)
    assert cross_entropy_difference(no_documents, "doc_id < 8").count() == resample(no_documents, no_documents, 0.5).count() == 0


def _losses(texts, model_texts, vocabulary, scale):
    """Mean loss of each text under a bigram model of other texts."""
    lists = [["<start>", *t.split()] for t in model_texts]
    words, pairs = Counter(w for x in lists for w in x), Counter(p for x in lists for p in zip(x, x[1:]))
    total = sum(words.values()) - len(lists)

    def loss(previous, word):
        share = (words[word] * scale + 1) / (total * scale + vocabulary)
        return -math.log((pairs[previous, word] * scale + 20 * share) / (words[previous] * scale + 20))

    return [sum(map(loss, ["<start>", *t.split()], t.split())) / len(t.split()) for t in texts]


def test_likeness_counts_every_word_and_pair(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(draw.choice((3, 40, 300_000)))}" for _ in range(1500)) for _ in range(200)]
    vocabulary = len({w for t in texts for w in t.split()})
    assert vocabulary > 1 << 16
    rows = [(None if i < 2 else i // 2, t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = cross_entropy_difference(documents, "doc_id < 30", bucket_words=50_000).collect()
    want = zip(_losses(texts, texts[2:60], vocabulary, 1), _losses(texts, texts, vocabulary, 58 / 200))
    assert sorted((r["target_loss"], r["background_loss"]) for r in found) == [pytest.approx(x, abs=1e-6) for x in sorted(want)]
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)


def test_sample_of_repeated_rows_and_null_ids(spark):
    rows = [(1, "the same words")] * 100 + [(None, "other words")] * 101
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for part in (documents, documents.where("doc_id = 1"), documents.where("doc_id IS NULL")):
        drawn = resample(part, part, share=0.5)
        assert drawn.count() == part.count() and drawn.where("kept").count() == round(part.count() / 2)


def test_importance_weights_equal_brute_force(spark):
    texts = ["red fish swims", "blue fish swims fast", "stone", "red stone red", "", None, "RED\tfish"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = documents.where("doc_id < 2")

    def features(text):
        words = (text or "").lower().split()
        return [*words, *zip(words, words[1:]), *[(w, None) for w in words[-1:]]]

    def model(some):
        counts = Counter(slot(f) for t in some for f in features(t))
        return lambda f: math.log((counts[slot(f)] + 1) / (sum(counts.values()) + FEATURES))

    found, offsets = hashed_words(texts)
    slots = {}
    for text, start in zip(texts, offsets.tolist()):
        words = (text or "").lower().split()
        for i, word in enumerate(words):
            slots[word] = found[start + 2 * i]
            slots[word, words[i + 1] if i + 1 < len(words) else None] = found[start + 2 * i + 1]
    slot = slots.__getitem__
    wanted, general = model(texts[:2]), model(texts)
    want = [sum(wanted(f) - general(f) for f in features(t)) for t in texts]
    weights = {r["doc_id"]: r["log_weight"] for r in log_weights(documents, target).collect()}
    assert [weights[i] for i in range(len(texts))] == pytest.approx(want, abs=1e-4)


def test_keep_largest_breaks_ties_by_id(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("double").alias("key"))
    kept = keep_largest(rows, "key", 10_500).where("kept")
    assert kept.count() == 10_500 and kept.where("key = 1").agg(F.max("doc_id")).first()[0] == 3 * 499 + 1
