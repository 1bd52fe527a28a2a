"""Partitioning by group size: bucket the many small groups and distribute the few large ones across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.plans.combine import run_concurrently, union_all
from cobiota.plans.placement import (
    BUCKETED_JOIN_CONF,
    BucketedStrategy,
    PartitionStrategy,
)
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import lookup
from cobiota.session import use_default_settings

# Target row count per bucket. Larger groups are distributed across tasks instead of being bucketed.
BUCKET_ROWS = 250_000


def stage_by_group_size(
    transform: Callable[..., DataFrame], key: str, dfs: Sequence[DataFrame]
) -> DataFrame:
    """Stage ``transform(*dfs, placement=...)``, which must never combine rows with different values of ``key``.

    Small groups are bucketed once, so the joins and aggregations in ``transform`` need no further shuffle for them.
    """
    spark = dfs[0].sparkSession
    sizes_df = union_all(df.select(key) for df in dfs).groupBy(key).count()
    is_large = F.col("count") > BUCKET_ROWS
    totals = F.struct(
        F.count_if(is_large), F.zeroifnull(F.sum(F.when(~is_large, F.col("count"))))
    )
    sizes_df, (n_large_groups, n_bucketed_rows) = stage_with_metric(
        stage, sizes_df, totals
    )
    large_keys_df = (
        stage(sizes_df.filter(is_large).select(key)) if n_large_groups else None
    )

    def run_with_strategy(strategy: PartitionStrategy, how: str) -> DataFrame:
        filtered_dfs = [
            lookup(df, large_keys_df, key, how) if n_large_groups else df for df in dfs
        ]
        staged_dfs = run_concurrently(
            spark, *[partial(strategy.stage, df) for df in filtered_dfs]
        )
        return stage(transform(*staged_dfs, placement=strategy))

    bucketed_strategy = BucketedStrategy(
        key, max(spark.sparkContext.defaultParallelism, n_bucketed_rows // BUCKET_ROWS)
    )
    jobs = [partial(run_with_strategy, bucketed_strategy, "left_anti")]
    if n_large_groups:
        jobs.append(partial(run_with_strategy, PartitionStrategy(), "left_semi"))
    with use_default_settings(spark, BUCKETED_JOIN_CONF):
        return union_all(run_concurrently(spark, *jobs))
