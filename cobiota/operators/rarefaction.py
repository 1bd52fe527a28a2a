"""Subsample every sample to the same read depth so that richness is comparable across samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cobiota.functions.hashing import hash_bucket, bucket_count
from cobiota.operators.abundance import cells
from cobiota.operators.metadata import SAMPLE_KEY
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import repartition_by_row_count, lookup

CELLS_PER_BLOCK = 10_000


def rarefy_counts(
    reads: DataFrame, depth: int, seed: int = 0, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Draw ``depth`` reads uniformly without replacement from each sample that has at least that many.

    Returns each cell's integer read count as ``n_reads`` and the number drawn as ``n_drawn``. Sampling runs in
    two stages, first across blocks of a sample's cells and then within each block. This gives exactly the same
    distribution as a single draw, and no draw needs more than one block of cells, even for the richest sample.
    """
    read_counts = cells(reads).select(
        *SAMPLE_KEY, "taxon", F.floor("abundance").alias("n_reads")
    )
    sample_window = Window.partitionBy(*SAMPLE_KEY)
    size_columns = {
        "total": F.sum("n_reads").over(sample_window),
        "blocks": bucket_count(F.count("*").over(sample_window), cells_per_block),
    }
    eligible_cells = (
        read_counts.where(F.col("n_reads") > 0)
        .withColumns(size_columns)
        .where(F.col("total") >= depth)
        .drop("total")
    )
    block_key = [*SAMPLE_KEY, "block"]
    bucketed = eligible_cells.withColumn("block", hash_bucket(F.col("blocks"), "taxon"))
    bucketed, n_cells = stage_with_metric(stage, bucketed, F.count("*"))

    multi_block_cells = bucketed.where(F.col("blocks") > 1)
    block_totals = multi_block_cells.groupBy(*block_key).agg(
        F.sum("n_reads").alias("n_reads")
    )
    quotas = _allocate_draws(
        block_totals, SAMPLE_KEY, "block", F.lit(depth), seed
    ).select(*block_key, "n_drawn")
    quota = F.coalesce("n_drawn", F.lit(depth))
    with_quotas = union_all(
        [
            bucketed.where(F.col("blocks") == 1),
            lookup(multi_block_cells, quotas, block_key, "left"),
        ]
    )
    return _allocate_draws(
        repartition_by_row_count(with_quotas, n_cells, *block_key),
        block_key,
        "taxon",
        quota,
        seed,
    ).drop("block")


def _allocate_draws(
    rows: DataFrame, group_key: list[str], item_column: str, quota: Column, seed: int
) -> DataFrame:
    """Randomly allocate each group's quota of draws across its items, as ``n_drawn``."""
    items = F.sort_array(F.collect_list(F.struct(item_column, "n_reads")))
    groups = rows.groupBy(*group_key, quota.alias("quota")).agg(items.alias("items"))
    sampled = groups.withColumn(
        "n_drawn",
        _sample_reads("items.n_reads", "quota", F.xxhash64(F.lit(seed), *group_key)),
    )
    return sampled.select(
        *group_key, F.inline(F.arrays_zip("items", "n_drawn"))
    ).select(*group_key, "items.*", "n_drawn")


@F.pandas_udf(ArrayType(LongType()))
def _sample_reads(n_reads: pd.Series, quotas: pd.Series, seeds: pd.Series) -> pd.Series:
    def subsample(read_counts: np.ndarray, quota: int, seed: int) -> np.ndarray:
        cumulative_counts = np.cumsum(read_counts)
        read_indices = np.random.default_rng(seed % 2**64).choice(
            cumulative_counts[-1], quota, replace=False, shuffle=False
        )
        return np.bincount(
            np.searchsorted(cumulative_counts, read_indices, side="right"),
            minlength=len(read_counts),
        )

    return pd.Series(
        list(map(subsample, n_reads, quotas.tolist(), seeds.tolist())), dtype=object
    )
