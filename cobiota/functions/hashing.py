"""Deterministic bucketing and sampling. Both hash the data, so a retried task produces the same result."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Assign each row to a bucket in ``[0, n_buckets)`` by hashing its keys."""
    return F.pmod(F.xxhash64(*keys), n_buckets).cast("int")


def hash_bucket_numpy(n_buckets: int, salt: int, keys: np.ndarray) -> np.ndarray:
    """Reproduce ``hash_bucket(n_buckets, F.lit(salt), key)`` in NumPy for 64-bit keys, for use inside a task."""
    p1, p2, p3, p4, p5 = map(np.uint64, _XXH64_PRIMES)

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    def avalanche(bits: np.ndarray) -> np.ndarray:
        bits = (bits ^ bits >> 33) * p2
        bits = (bits ^ bits >> 29) * p3
        return bits ^ bits >> 32

    # Each value's hash starts from the previous hash (initially Spark's seed, 42) plus the value's width in bytes.
    salt_hash = avalanche(
        rotate_left((42 + p5 + 4) ^ (np.array([salt], np.uint64) * p1), 23) * p2 + p3
    )
    key_hashes = avalanche(
        rotate_left(
            (salt_hash + p5 + 8) ^ (rotate_left(keys.view(np.uint64) * p2, 31) * p1), 27
        )
        * p1
        + p4
    )
    return key_hashes.view(np.int64) % n_buckets


def explode_buckets(n_buckets: Column | int) -> Column:
    """Emit one row per bucket: the counterpart of :func:`hash_bucket` for the replicated side of a salted join."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))


def bucket_count(n_rows: Column, rows_per_bucket: Column | int) -> Column:
    """Return the number of buckets needed for about ``rows_per_bucket`` rows each, with a minimum of one."""
    return F.greatest(F.ceil(n_rows / rows_per_bucket), F.lit(1)).cast("int")


def held_out(key: Column, sixteenths: int) -> Column:
    """Flag about ``sixteenths / 16`` of the keys as the holdout set, using the first hex digit of their MD5."""
    return F.conv(F.substring(F.md5(key), 1, 1), 16, 10).cast("int") < sixteenths


def assign_train_test_split(label: Column, key: Column) -> Column:
    """Return ``unlabelled`` for a null label; otherwise ``test`` for a quarter of keys and ``train`` for the rest."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(held_out(key, 4), "test")
        .otherwise("train")
    )
