"""A Bloom filter that Spark builds and applies at runtime to prefilter a large table before a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
# The filter is sent to every task, so cap it at this many 64-bit words (8 MB).
MAX_WORDS = 1 << 20


def bloom_might_contain(keys: DataFrame, n_keys: int) -> Column:
    """Return a predicate that is true for every row matching ``keys``, with a false positive rate of about 0.5%.

    The rate rises above four million keys; once most rows would pass, it is always true. Column types must match.
    """
    if n_keys > 4 * KEYS_PER_WORD * MAX_WORDS:
        return F.lit(True)
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 32) % n_words
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    zero_words = keys.sparkSession.range(n_words).select("id", F.lit(0))
    words = (
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    bloom = words.agg(F.bit_or("bits").alias("bits")).agg(sorted_words).scalar()
    return F.get(bloom, word_index.cast("int")).bitwiseAND(mask) == mask
