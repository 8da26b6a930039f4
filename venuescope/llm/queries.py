"""The corpus operators, each applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm import alignment, language, licenses, lm_scoring, mixture, near_dedup, packing, quality_rules, quality_sampling, url_trust, vector_search, whitening
from venuescope.llm import exact_dedup as exact
from venuescope.llm.membership import mark_in, rows_in

#: The share of documents that importance resampling keeps.
SAMPLED_SHARE = 0.8
#: Hosts and paths that are blocked or allowed whatever links to them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: One in this many vectors, those with ids divisible by it, is a query.
QUERY_STEP = 100


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _good_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of documents that are good and not toxic."""
    return _table(spark, source_dir, "labels").where("quality = 1 AND toxic = 0")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a held-out quarter of them."""
    documents = _table(spark, source_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.train(documents.where("NOT held_out"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sample of the documents, drawn for their likeness to those labelled as good."""
    documents = _table(spark, source_dir, "documents")
    good = rows_in(documents.select("doc_id", "text"), _good_labels(spark, source_dir), "doc_id")
    return quality_sampling.resample(documents, good, SAMPLED_SHARE)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.license_notices(_table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to allow and which to block, by rules and by what is linked with what."""
    return url_trust.judge(_table(spark, source_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact.exact_duplicates(_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixture.mix(_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed corpus, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, source_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def target_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's cross-entropy difference against those labelled as good."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return lm_scoring.cross_entropy_difference(mark_in(documents, _good_labels(spark, source_dir), "doc_id", "good"), "good")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    return alignment.with_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents to keep for their quality, by counts and by a model of labelled documents."""
    documents = _table(spark, source_dir, "documents")
    return quality_rules.judge(documents, quality_rules.train(documents, _table(spark, source_dir, "labels")))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main components of every vector, scaled to vary alike: a row for each vector and component."""
    rows = whitening.whiten(whitening.whole_numbers(_table(spark, source_dir, "embeddings")))
    # A deviation that a long can't hold is null.
    return (rows.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "found"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained", "identity_error"))
