"""Partitioning strategies for iterative jobs: shuffle at each step, or keep the data bucketed by a key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.plans import scratch
from cobiota.plans.combine import union_all
from cobiota.plans.skew import lookup, shuffled_lookup
from cobiota.session import use_default_settings

# Lets Spark join bucketed tables without a shuffle when the join keys are a superset of the bucket keys.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Spark sizes partitions by compressed bytes. With the defaults, highly compressible data makes tasks spill.
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class PartitionStrategy:
    """Default strategy: every join and aggregation shuffles by its own keys, so groups can be of any size."""

    def stage(self, df: DataFrame) -> DataFrame:
        return scratch.stage(df)

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return lookup(df, lookup_df, on, how)

    def stack(self, dfs: Iterable[DataFrame]) -> DataFrame:
        return union_all(dfs)


@dataclass(frozen=True)
class ShuffleStrategy(PartitionStrategy):
    """Uses small partitions, at least ``parts`` initial shuffle partitions, and no broadcast joins."""

    parts: int

    def stage(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        n_partitions = max(
            self.parts, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_conf = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                n_partitions
            )
        }
        with use_default_settings(
            spark, SMALL_PARTITIONS_CONF | ZSTD_COMPRESSION_CONF | partition_conf
        ):
            return scratch.stage(df)

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return shuffled_lookup(df, lookup_df, on, how)


@dataclass(frozen=True)
class BucketedStrategy(PartitionStrategy):
    """Buckets staged tables by ``key``, so joins and aggregations that include it need no shuffle.

    A single task processes all rows of a key, so use this only when every group is known to be small.
    """

    key: str
    buckets: int

    def stage(self, df: DataFrame) -> DataFrame:
        return self._written(self._placed(df))

    def stack(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Stage the union as one bucketed table, since Spark would reshuffle a plain union of bucketed tables."""
        return self._written(union_all(map(self._placed, dfs)))

    def _written(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = scratch.create_scratch_folder(spark, "buckets")
        table_name = folder.name.replace("-", "_")
        with use_default_settings(spark, BUCKETED_JOIN_CONF):
            writer = df.write.bucketBy(self.buckets, self.key)
            writer.saveAsTable(
                table_name, "parquet", path=str(folder), compression="zstd"
            )
        # The scan retains the files and bucket spec; the catalog entry was only needed to declare the bucketing.
        staged_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return staged_df

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if how in ("left_semi", "left_anti"):
            # Spark would push semi and anti joins below the repartition, and might then redistribute the lookup table.
            keys_df = (
                self._placed(lookup_df.select(*on))
                .distinct()
                .withColumn("_found", F.lit(True))
            )
            keep_condition = F.col("_found").isNotNull() == (how == "left_semi")
            return (
                self.lookup(df, keys_df, on, "left")
                .filter(keep_condition)
                .drop("_found")
            )
        return self._placed(df).join(
            self._placed(lookup_df).hint("shuffle_hash"), list(on), how
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key. Spark skips the shuffle if the data is already bucketed this way."""
        return df.repartition(self.buckets, self.key)
