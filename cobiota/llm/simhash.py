"""SimHash fingerprints of word windows and join keys for exact Hamming radius search, in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4
BLOCK_BITS = 16
MAX_WINDOW = 126

# A fingerprint's 64 counters are packed into the bytes of eight longs, so one addition updates eight of them (SWAR).
_LANES = range(8)
_LOW_BITS = 0x0101010101010101
_MAJORITY_BIT = 6
_FEATURES_PER_STEP = 8


def with_fingerprints(texts: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Return a row for every ``stride``-th ``start`` in the ``words`` array, with a ``print_<size>`` column per size.

    A window's features are the ``size`` word bigrams from its start; unigrams would make all windows with many stop
    words look alike. A fingerprint bit is set if it is set in the majority of the feature hashes.
    Windows with the same start share their counters, so computing all sizes costs as much as the largest alone.
    """
    max_size = max(sizes)
    bigram_hashes = F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))
    )
    padded_hashes = F.concat(
        bigram_hashes, F.array_repeat(F.lit(0).cast("long"), max_size)
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - min(sizes), F.lit(0)), F.lit(stride)
    )
    windows = texts.withColumn("hashes", padded_hashes).withColumn(
        "start", F.explode(starts)
    )
    windows = windows.withColumns(
        {f"lane_{lane}": F.lit(0).cast("long") for lane in _LANES}
    )

    output_columns = [*texts.columns, "start"]
    prev_size = 0
    for size in sorted(
        {*sizes, *range(_FEATURES_PER_STEP, max_size, _FEATURES_PER_STEP)}
    ):
        feature_indices = range(prev_size, size)
        windows = windows.selectExpr(
            "*",
            *(
                f"coalesce(get(hashes, start + {k}), 0L) AS feature_{k}"
                for k in feature_indices
            ),
        )
        windows = windows.selectExpr(
            *output_columns,
            "hashes",
            *(_lane_update_sql(lane, feature_indices) for lane in _LANES),
        )
        # The explode makes codegen start a new method. A single method would be too large for the JIT to compile.
        windows = windows.selectExpr(
            "*", f"explode(array({_majority_fingerprint_sql(size)})) AS print_{size}"
        )
        output_columns += [f"print_{size}"] * (size in sizes)
        prev_size = size
    return windows.select(*output_columns)


def block_key(size: Column, fingerprint: Column, block: int) -> Column:
    """Return a join key shared by windows of the same size whose fingerprints match in the given block of bits."""
    bits = F.shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(
        (1 << BLOCK_BITS) - 1
    )
    return F.shiftleft((size * BLOCKS + block).cast("long"), BLOCK_BITS).bitwiseOR(bits)


def bit_flip_masks(radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius // BLOCKS`` bits of a block.

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // BLOCKS`` bits in at least one
    block, so indexing every block under all of these masks produces no false negatives.
    """
    bit_combinations = (
        bits
        for n in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def build_hamming_index(windows: DataFrame, radius: int) -> DataFrame:
    """Index rows of ``size`` and ``fingerprint`` under every ``key`` that a fingerprint within ``radius`` may have."""
    keys = F.array(
        *(
            block_key(F.col("size"), F.col("fingerprint"), block)
            for block in range(BLOCKS)
        )
    )
    exploded = windows.withColumn("key", F.explode(keys)).withColumn(
        "flip", F.explode(F.lit(bit_flip_masks(radius)))
    )
    return exploded.withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def join_within_radius(
    windows: DataFrame, sizes: Sequence[int], index: DataFrame, radius: int
) -> DataFrame:
    """Join fingerprinted windows to the :func:`build_hamming_index` rows within Hamming distance ``radius``.

    The index must be small enough to broadcast. A match may be returned more than once.
    """
    fingerprints = F.array(*(F.col(f"print_{size}") for size in sizes))
    exploded = windows.select(
        "*", F.posexplode(fingerprints).alias("nth", "probe")
    ).drop(*(f"print_{size}" for size in sizes))
    size = F.coalesce(F.get(F.lit(list(sizes)), "nth"), F.lit(0))
    probes = exploded.withColumn(
        "key",
        F.explode(
            F.array(*(block_key(size, F.col("probe"), b) for b in range(BLOCKS)))
        ),
    )
    distance = F.bit_count(F.col("probe").bitwiseXOR(F.col("fingerprint")))
    return (
        probes.join(F.broadcast(index), "key")
        .filter(distance <= radius)
        .drop("key", "nth")
    )


def _lane_update_sql(lane: int, feature_indices: range) -> str:
    increment_sql = " + ".join(
        f"(shiftright(feature_{k}, {lane}) & {_LOW_BITS}L)" for k in feature_indices
    )
    return f"lane_{lane} + {increment_sql} AS lane_{lane}"


def _majority_fingerprint_sql(size: int) -> str:
    """Build the fingerprint SQL. Adding the bias sets the majority bit of each counter above half of ``size``."""
    bias = ((1 << _MAJORITY_BIT) - size // 2 - 1) * _LOW_BITS
    return " | ".join(
        f"shiftleft(shiftright(lane_{lane} + {bias}L, {_MAJORITY_BIT}) & {_LOW_BITS}L, {lane})"
        for lane in _LANES
    )
