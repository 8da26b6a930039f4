"""Finding the rows of a large table whose key is in a long list, without shuffling the others.

A blocked Bloom filter is built from the keys with grouped bitwise ors. It has a
fixed number of bits whatever the number of keys, so it can be broadcast. Rows
that miss it are certainly not in the list and stay where they are. Only rows
that hit it are shuffled and joined exactly, so results never depend on the
filter's size; a fuller filter only lets more rows into the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.storage import checkpoint_root

#: 16 MB when every block is in use.
FILTER_BITS = 1 << 27
_WORDS_PER_BLOCK = 512
_BLOCK, _WORDS, _KEY = "__filter_block", "__filter_words", "__filter_key"
_MISTAKEN = "__filter_mistaken"
_PROBES = 4


def _block(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits // (64 * _WORDS_PER_BLOCK))).cast("int")


def _probe(key: Column, i: int) -> tuple[Column, Column]:
    """The word within the block, and the bit within the word, that probe ``i`` looks at."""
    spread = F.pmod(F.xxhash64(key, F.lit(i)), F.lit(64 * _WORDS_PER_BLOCK)).cast("int")
    return F.shiftright(spread, 6), F.pmod(spread, F.lit(64))


def bloom_filter(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The filter of the non-null values of ``key``: one row of 512 words per block in use."""
    k = F.col(key)
    hits = F.array(*[F.struct(word.alias("word"), bit.alias("bit"))
                     for word, bit in (_probe(k, i) for i in range(_PROBES))])
    words = (keys.where(k.isNotNull()).select(_block(k, bits).alias(_BLOCK), F.inline(hits))
             .groupBy(_BLOCK, "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("value")))
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "value")))
    return (words.groupBy(_BLOCK).agg(by_word.alias("m"))
            .select(_BLOCK, F.expr(f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), "
                                   "w -> coalesce(try_element_at(m, w), 0L))").alias(_WORDS)))


def mark_possible(rows: DataFrame, key: str, name: str, keys_filter: DataFrame,
                  bits: int = FILTER_BITS) -> DataFrame:
    """Add ``name``: false only where the value of ``key`` is certainly not in the filter."""
    k = F.col(key)
    bit_set = [F.getbit(F.get(_WORDS, word), bit) == 1 for word, bit in (_probe(k, i) for i in range(_PROBES))]
    hit = F.coalesce(reduce(Column.__and__, bit_set), F.lit(False))
    blocks = F.broadcast(keys_filter.withColumnRenamed(_BLOCK, _KEY))
    return (rows.join(blocks, _block(k, bits) == F.col(_KEY), "left")
            .select(*[F.col(f"`{c}`") for c in rows.columns], hit.alias(name)))


def rows_in(rows: DataFrame, keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """Rows whose ``key`` is in the column of that name in ``keys``; only rows that may be are shuffled."""
    wanted = keys.select(key)
    marked = mark_possible(rows, key, "__possible", bloom_filter(wanted, key, bits), bits)
    return marked.where("__possible").drop("__possible").join(wanted, key, "left_semi")


def rows_not_in(rows: DataFrame, keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """Rows whose ``key`` isn't in ``keys``, null keys included; only rows that may be are shuffled."""
    unwanted = keys.select(key)
    marked = mark_possible(rows, key, "__possible", bloom_filter(unwanted, key, bits), bits)
    certain = marked.where(~F.col("__possible")).drop("__possible")
    checked = marked.where("__possible").drop("__possible").join(unwanted, key, "left_anti")
    return certain.unionByName(checked)


def mark_in(rows: DataFrame, keys: DataFrame, key: str, name: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add ``name``: whether ``key`` is in the column of that name in ``keys``; null isn't.

    A second filter holds the keys that the first lets through by mistake, found from the keys alone.
    Rows that hit only the first are certain, so whole rows are shuffled only if they hit both.
    """
    checkpoint_root(rows.sparkSession)
    wanted = keys.select(key).distinct()
    listed = bloom_filter(wanted, key, bits).checkpoint()
    let_through = mark_possible(rows.select(key), key, name, listed, bits).where(name).select(key).distinct()
    mistakes = bloom_filter(let_through.join(wanted, key, "left_anti"), key, bits).checkpoint()
    marked = mark_possible(mark_possible(rows, key, name, listed, bits), key, _MISTAKEN, mistakes, bits)
    unsure = F.col(name) & F.col(_MISTAKEN)
    checked = (marked.where(unsure).join(wanted.select(F.col(key).alias(_KEY)), F.col(key) == F.col(_KEY), "left")
               .withColumn(name, F.col(_KEY).isNotNull()).drop(_KEY))
    return marked.where(~unsure).unionByName(checked).drop(_MISTAKEN)
