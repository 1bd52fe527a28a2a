"""Range-partition records into shards of near-equal size, using splitters drawn from size-weighted samples.

The key space is split into many more ranges than there are shards. Range sizes are computed exactly, oversized ranges
are resampled and subdivided, and adjacent ranges are then packed into shards. Records are numbered within their
range, so no task ever sorts a whole shard.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cobiota.llm.texts import unique_column_name
from cobiota.plans.scratch import stage_with_metric, stage

SAMPLES_PER_RANGE = 8
MAX_RANGES = 1 << 16

_RANGE_START = pa.struct({"range": pa.int32(), "shard": pa.int32(), "slot": pa.int64()})


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    tie: Column,
    size: Column,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add each record's zero-based ``shard`` and its ``slot``, a consecutive zero-based position within the shard.

    Records are ordered by ``key`` and then by the tiebreaker ``tie``, both integers or strings, nulls first. Records
    that share a key stay together unless their range is oversized, so even a heavily skewed key is spread evenly.
    Each shard's total ``size`` differs from the mean by at most two ranges plus the largest record; a null or
    non-positive size counts as 1. About ``SAMPLES_PER_RANGE`` keys are collected to the driver for each of at most
    ``MAX_RANGES`` ranges.

    Rows with the same key and tiebreaker count as one record and get adjacent slots. Existing ``shard`` and ``slot``
    columns are replaced. Small or empty input leaves some shards empty.
    """
    if not 0 < n_shards <= MAX_RANGES:
        raise ValueError(f"shards must be between 1 and {MAX_RANGES}")
    weighted = records.select(
        key.alias("key"),
        tie.alias("tie"),
        F.greatest(size, F.lit(1)).cast("long").alias("size"),
    )
    key_sizes = weighted.groupBy("key", "tie").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    key_sizes, total_size = stage_with_metric(
        stage, key_sizes, F.coalesce(F.sum("size"), F.lit(0))
    )
    splitters, ranges = _split_into_ranges(
        key_sizes, total_size / min(n_shards * ranges_per_shard, MAX_RANGES)
    )

    starts_broadcast = records.sparkSession.sparkContext.broadcast(
        _assign_ranges_to_shards(ranges, total_size, n_shards)
    )

    def get_range_starts(range_indices: pa.Array) -> pa.Array:
        starts = starts_broadcast.value.take(range_indices)
        if starts.null_count:
            raise ValueError(
                "the records have changed since their ranges were measured"
            )
        return starts

    start_column = unique_column_name(records, "range_start")
    range_start = F.col(start_column)
    start_expr = F.arrow_udf(get_range_starts, "range int, shard int, slot bigint")(
        _range_index(records, splitters, key, tie)
    )
    offset_in_range = (
        F.row_number().over(Window.partitionBy(range_start["range"]).orderBy(key, tie))
        - 1
    )
    shard_columns = {
        "shard": range_start["shard"],
        "slot": range_start["slot"] + offset_in_range,
    }
    return (
        records.withColumn(start_column, start_expr)
        .withColumns(shard_columns)
        .drop(start_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded records to a new directory ``path`` as ``shard=<n>/`` partitions, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _split_into_ranges(
    key_sizes: DataFrame, target_size: float
) -> tuple[list[tuple], list[Row]]:
    """Return splitters and range statistics. No range exceeds twice ``target_size``, excluding its largest record."""
    # The initial splitters omit the tiebreaker, so they sort before all records with the same key.
    splitters = sorted(
        {
            sort_key[:2]
            for sort_key in _estimate_weighted_quantiles(key_sizes, target_size, seed=0)
        }
    )
    for attempt in count(1):
        with_range = key_sizes.withColumn(
            "range", _range_index(key_sizes, splitters, F.col("key"), F.col("tie"))
        )
        aggregates = [
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.sum("rows").alias("rows"),
        ]
        ranges = sorted(with_range.groupBy("range").agg(*aggregates).collect())
        oversized = [
            stats.range
            for stats in ranges
            if stats.size - stats.largest > 2 * target_size
        ]
        if not oversized:
            return splitters, ranges
        splitters = sorted(
            {
                *splitters,
                *_estimate_weighted_quantiles(
                    with_range.filter(F.col("range").isin(oversized)),
                    target_size,
                    attempt,
                ),
            }
        )


def _estimate_weighted_quantiles(
    key_sizes: DataFrame, target_size: float, seed: int
) -> list[tuple]:
    """Return sort keys spaced about ``target_size`` apart, estimated from a size-weighted sample."""
    sample_interval = target_size / SAMPLES_PER_RANGE
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64("key", "tie", F.lit(seed)), 11
    ) / float(1 << 53)
    sample = (
        key_sizes.filter(uniform_hash * sample_interval < F.col("size"))
        .select("key", "tie", "size")
        .collect()
    )
    quantiles, running_size = [], 0.0
    for sort_key, size in sorted(
        (_nulls_first_sort_key(key, tie), size) for key, tie, size in sample
    ):
        if running_size >= target_size or size >= target_size:
            quantiles.append(sort_key)
            running_size = 0.0
        running_size += max(size, sample_interval)
    return quantiles


def _assign_ranges_to_shards(
    ranges: list[Row], total_size: int, n_shards: int
) -> pa.StructArray:
    """Return each range's shard, chosen by the range's midpoint, and first slot. Empty ranges are null."""
    starts = {}
    cumulative_size = 0
    next_slots = [0] * n_shards
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        starts[stats.range] = stats.range, shard, next_slots[shard]
        cumulative_size += stats.size
        next_slots[shard] += stats.rows
    return pa.array(
        [starts.get(index) for index in range(max(starts, default=0) + 1)], _RANGE_START
    )


def _nulls_first_sort_key(key: object, tie: object) -> tuple:
    return key is not None, key, tie is not None, tie


def _range_index(
    df: DataFrame, splitters: list[tuple], key: Column, tie: Column
) -> Column:
    """Count the splitters at or before each row. A key-only splitter has a null tiebreaker, which sorts first."""
    columns = [
        pa.array([splitter[i] if i < len(splitter) else None for splitter in splitters])
        for i in (1, 3)
    ]
    boundaries = [
        np.unique(column.drop_null().to_numpy(zero_copy_only=False))
        for column in columns
    ]
    splitters_broadcast = df.sparkSession.sparkContext.broadcast(
        (boundaries, _encode_sort_keys(boundaries, *columns))
    )

    def find_ranges(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        boundaries, splitter_keys = splitters_broadcast.value
        return pa.array(
            splitter_keys.searchsorted(
                _encode_sort_keys(boundaries, keys, tiebreakers), "right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(find_ranges, "int")(key, tie)


def _encode_sort_keys(
    boundaries: list[np.ndarray], keys: pa.Array, tiebreakers: pa.Array
) -> np.ndarray:
    """Encode each (key, tiebreaker) pair as an integer that preserves its order relative to the splitters."""
    key_boundaries, tie_boundaries = boundaries
    return _rank_against_boundaries(key_boundaries, keys) * (
        2 * len(tie_boundaries) + 2
    ) + _rank_against_boundaries(tie_boundaries, tiebreakers)


def _rank_against_boundaries(boundaries: np.ndarray, values: pa.Array) -> np.ndarray:
    """Rank values against sorted ``boundaries``: 0 for null, odd between boundaries, and even on a boundary."""
    is_valid, non_null = (
        array.to_numpy(zero_copy_only=False)
        for array in (values.is_valid(), values.drop_null())
    )
    ranks = np.zeros(len(values), np.int64)
    ranks[is_valid] = (
        1
        + boundaries.searchsorted(non_null, "left")
        + boundaries.searchsorted(non_null, "right")
    )
    return ranks
