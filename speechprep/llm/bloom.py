"""Blocked Bloom filters in built-in column functions: one 64-bit word per block."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
HASHES = 4
MAX_BLOCKS = 1 << 20     # 8 MB of filter; more keys only let more false positives pass


def _bits(key: Column) -> Column:
    """HASHES bits of one word, each named by six bits of a second hash."""
    h = F.xxhash64(key, F.lit(1))
    word = F.lit(0).cast("bigint")
    for k in range(HASHES):
        at = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), at))
    return word


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_words(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row holding the filter as array<bigint>, a word per block."""
    words = listed.groupBy(_block(F.col(key), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col(key))).alias("word"))
    every = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    return (every.join(words, "block", "left")
            .agg(F.sort_array(F.collect_list(F.struct(
                "block", F.coalesce("word", F.lit(0)).alias("word")))).alias("words"))
            .select(F.col("words.word").alias("words")))


def bloom_test(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A condition that holds for every value in ``keys`` and for few others."""
    blocks = max(1, min(MAX_BLOCKS, math.ceil(keys.count() * BITS_PER_KEY / 64)))
    words = bloom_words(keys, key, blocks).scalar()

    def may_hold(value: Column) -> Column:
        bits = _bits(value)
        return F.get(words, _block(value, blocks)).bitwiseAND(bits) == bits
    return may_hold
