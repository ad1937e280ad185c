"""Bloom filter joins that filter rows by a key set of any size without shuffling the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_WORDS = 1 << 20


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on its columns, plus a few false positives.

    The Bloom filter has at most 2^20 words regardless of the key count, so its false positive rate climbs beyond
    roughly ten million keys. Which rows pass depends only on the keys, not on any configuration.
    """
    return _probe_bloom_filter(df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _probe_bloom_filter(df, keys, "left_anti")


def _probe_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    word_index = shiftrightunsigned(key_hash, 18) % _WORDS
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )
