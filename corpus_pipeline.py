"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents its predecessor kept and the
folder of source tables. Its result is written as Parquet and read back for the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm import language, packing
from venuescope.llm.exact_dedup import exact_duplicates
from venuescope.llm.membership import rows_not_in
from venuescope.llm.mixture import mix
from venuescope.llm.near_dedup import near_duplicates
from venuescope.storage import checkpoint_root, stored

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Stored documents with a number for each row, and that column's name.

    Stages tell rows apart by it, as ids may be null or repeated.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name


def _by_row(numbered: DataFrame, row: str) -> DataFrame:
    """The texts and their labels, with the number of the row for an id."""
    return numbered.select(F.col(row).alias("doc_id"), "text", "lang")


def _without(numbered: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The documents whose row number isn't among the ids of ``dropped``."""
    return rows_not_in(numbered, dropped.select(F.col("doc_id").alias(row)), row).drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language can't be told."""
    numbered, row = _numbered(docs)
    found = language.identify(_by_row(numbered, row), language.train(numbered))
    return _without(numbered, row, found.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_CERTAIN)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    numbered, row = _numbered(docs)
    return _without(numbered, row, exact_duplicates(_by_row(numbered, row)).where("NOT kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    numbered, row = _numbered(docs)
    return _without(numbered, row, near_duplicates(_by_row(numbered, row), percent=80).where("NOT kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    numbered, row = _numbered(docs)
    times = f"{row}_times"
    taken = mix(numbered, carried=(row,)).where("copies > 0").select(row, F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias(times))
    return (numbered.join(taken, row).select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(times).alias(times)).drop(times))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into token sequences that need no padding."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; their results stay in a new shared folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
