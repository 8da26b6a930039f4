"""Finding license notices in documents, by MinHash over short overlapping windows.

A document's words are read in windows of two five-word shingles, one from every
word on and one that begins before the first. Sixteen MinHash minima of a window are
looked up among those of the notices. Every shingle lies in two windows and is the
minimum of either with a chance of two in three, so even a notice of one shingle is
missed in only one of 3^16, or 43 million, places; longer notices have more windows. Where
one is found, the words around it are compared with the whole notice. All of this
happens within the row that holds the document; only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS, WINDOW_SHINGLES, MINIMA = 5, 2, 16
CONTAINMENT = 0.8

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"

#: Notices as they stand in files and pages, and openings of license texts, by the license that they name.
NOTICES = {
    "AGPL-3.0": (_GNU.format("Affero General Public License", "3"),
                 "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "CC-BY-4.0": ("Licensed under a Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "GPL-2.0": (_GNU.format("General Public License", "2"), "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                _GNU.format("General Public License", "3"), "GNU General Public License Version 3, 29 June"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "LGPL-2.1": (_GNU.format("Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": (_GNU.format("Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29 June"),
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0 1. Definitions"),
}


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingle(words: Column, at: Column) -> Column:
    """Hash of the shingle that begins at a position; null if it isn't whole."""
    return F.when((at >= 0) & (at + SHINGLE_WORDS <= F.size(words)), F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)]))


def _windows(texts: DataFrame) -> DataFrame:
    """``at`` and, row by row, every ``minimum`` of every window, beside the row's other columns.

    The expressions are kept short so that they are compiled.
    """
    starts = F.sequence(F.lit(1 - WINDOW_SHINGLES), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    names = [f"shingle_{i}" for i in range(WINDOW_SHINGLES)]
    whole = [F.coalesce(name, *names) for name in names]
    minima = [F.least(*[F.xxhash64(name, F.lit(i)) for name in names]) for i in range(MINIMA)]
    return (texts.withColumn("at", F.explode(starts))
            .select("*", *[_shingle(F.col("words"), F.col("at") + i).alias(name) for i, name in enumerate(names)])
            .where(F.coalesce(*names).isNotNull()).withColumns(dict(zip(names, whole)))
            .withColumn("minimum", F.explode(F.array(*minima))).drop(*names))


def _shingles(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
                       lambda i: F.xxhash64(F.slice(words, i + 1, SHINGLE_WORDS)))


def license_notices(documents: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """The notices that rows of ``documents(doc_id, text)`` contain.

    A notice is found where at least ``containment`` of its five-word shingles lie within
    its own length, and as much again on either side. Only letters and digits count, in
    any case. Returns ``doc_id``, ``license``, ``containment`` of the best place, and
    ``first_word``, that place's position among the document's words, from 0. A document
    without notices has no row, nor has a null or empty text. Repeated rows give one row per
    license; other columns are ignored. Notices must have five words or more. ``notices`` are
    a list for people to maintain, so their hashes are broadcast.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts], "license string, notice string").select(
        "license", "notice", _words(F.col("notice")).alias("words"))
    known = known.withColumn("shingles", F.array_distinct(_shingles(F.col("words")))).withColumn("length", F.size("words"))
    keys = _windows(known.select("notice", "length", "words")).select("minimum", "notice", "length").distinct()
    begin = F.greatest(F.col("at") - F.col("length"), F.lit(0))
    found = (_windows(documents.select("doc_id", _words(F.col("text")).alias("words")))
             .join(F.broadcast(keys), "minimum").select("doc_id", "notice", begin.alias("begin"),
                                                        F.slice("words", begin + 1, 3 * F.col("length")).alias("near")).distinct())
    compared = found.join(F.broadcast(known.select("notice", "license", "shingles")), "notice").withColumn("near", _shingles(F.col("near")))
    shared = F.size(F.array_intersect("shingles", "near")) / F.size("shingles")
    place = F.greatest(F.array_position("near", F.get("shingles", 0)) - 1, F.lit(0))
    return (compared.select("doc_id", "license", shared.alias("containment"), (F.col("begin") + place).alias("first_word"))
            .where(F.col("containment") >= containment).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))
