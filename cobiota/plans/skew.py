"""Joins, ranking and pair generation that keep partitions balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobiota.functions.hashing import explode_buckets, hash_bucket, bucket_count

STREAM_SALTS = 16
ROWS_PER_TASK = 500_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` so that a hot key in ``df`` can be split across tasks.

    Equivalent to ``df.join(lookup_df, on, how)`` for inner, left, semi and anti joins. Spark broadcasts
    ``lookup_df`` when it is under the broadcast threshold; otherwise it shuffles both sides and AQE splits
    skewed partitions. With a plain join, AQE skips that optimization whenever an aggregation before or
    after the join shares the join's partitioning, so a very large network ends up in a single task.
    Null-safe equality partitions on derived expressions that no aggregation shares, so the skew join
    optimization always applies and the next aggregation shuffles by its own finer-grained key.

    AQE does not apply to stateful streams, so a streaming ``df`` is salted with ``STREAM_SALTS`` values and
    ``lookup_df`` is replicated for each. It is then never broadcast, since its size estimate ignores the replication.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if df.isStreaming and "_salt" not in join_keys:
        replicated_df = lookup_df.withColumn(
            "_salt", explode_buckets(STREAM_SALTS)
        ).hint("merge")
        salted_df = df.withColumn("_salt", hash_bucket(STREAM_SALTS, *df.columns))
        return lookup(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
            "_salt"
        )
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    non_null_df = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    )
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(non_null_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def shuffled_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` without broadcasting, for a lookup table that grows with the data and has few rows per key.

    Spark uses the compressed size of Parquet, so a broadcast could collect millions of highly compressible rows from
    either side on the driver. With a shuffle hash join, each task holds only its partition of ``lookup_df`` and
    ``df`` needs no sort.
    """
    return lookup(
        df, lookup_df if df.isStreaming else lookup_df.hint("shuffle_hash"), on, how
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark also applies the limit on the map side, so a skewed group shuffles only ``k`` rows per
    input task. For larger ``k``, pre-filter the groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def tiled_pairs(
    df: DataFrame, group_cols: Sequence[str], item_col: str, tile: int = 1000
) -> DataFrame:
    """Generate all pairs of rows within each group, for reports with one row per pair.

    Returns the group columns and structs ``a`` and ``b`` of the other columns, with ``a[item_col] < b[item_col]``.
    Large groups are split into tiles of about ``tile`` rows and each pair of tiles gets its own join key,
    so no single task has to produce all pairs of a group.
    """
    sizes_df = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > 1)
    )
    n_tiles = bucket_count(F.col("_size"), tile)
    member = F.struct(*[name for name in df.columns if name not in group_cols])
    tiled_df = lookup(df, sizes_df, group_cols).select(
        *group_cols,
        member.alias("_member"),
        hash_bucket(n_tiles, item_col).alias("_own"),
        explode_buckets(n_tiles).alias("_other"),
    )
    left_df = tiled_df.withColumnsRenamed(
        {"_member": "a", "_own": "_tile_a", "_other": "_tile_b"}
    )
    right_df = tiled_df.withColumnsRenamed(
        {"_member": "b", "_own": "_tile_b", "_other": "_tile_a"}
    )
    join_keys = [*group_cols, "_tile_a", "_tile_b"]
    pairs_df = force_repartition(left_df, *join_keys).join(
        right_df.hint("merge"), join_keys
    )
    return pairs_df.filter(F.col("a")[item_col] < F.col("b")[item_col]).select(
        *group_cols, "a", "b"
    )


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``df`` would otherwise leave cores idle during expensive per-row work.

    Inputs that already have enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *keys)
    )


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce partitions that are small but costly to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Split up to ``n_rows`` rows into partitions of about ``ROWS_PER_TASK``, for aggregations that include ``keys``.

    When groups have few rows, map-side aggregation saves little and holds an entire input split in memory.
    """
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK + 1
        ),
        *keys,
    )


def repeat_rows(
    df: DataFrame, count_col: str, at_once: int = 1_000_000, most: int | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Counts above ``at_once`` are split into batches across tasks. This requires a shuffle, unless ``most``, an upper
    bound on the counts, shows that no row needs batching.
    """
    n_copies = F.col(count_col)
    if most is not None and most <= at_once:
        return df.withColumn("_copy", explode_buckets(n_copies)).drop(
            "_copy", count_col
        )
    batches_df = df.filter(n_copies > at_once).withColumn(
        "_made",
        F.explode(F.sequence(F.lit(0).cast("long"), n_copies - 1, F.lit(at_once))),
    )
    batches_df = force_repartition(batches_df, "_made").withColumn(
        count_col, F.least(n_copies - F.col("_made"), F.lit(at_once))
    )
    bounded_df = df.filter(n_copies <= at_once).union(batches_df.drop("_made"))
    return repeat_rows(bounded_df, count_col, at_once, most=at_once)
