"""Encode community composition as MLlib feature vectors.

Each feature is the square root of a label's relative abundance in the sample (the Hellinger transform), which
removes the effect of sequencing depth and makes Euclidean distance meaningful for compositional data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cobiota.functions.hashing import hash_bucket
from cobiota.operators.abundance import cells
from cobiota.operators.metadata import SAMPLE_KEY
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import lookup
from cobiota.schema import Rank


def vocabulary(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return the column's distinct non-null values with a zero-based ``index`` in sorted order, and their count."""
    ordered = (
        df.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .withColumn("run", F.spark_partition_id())
    )
    values, vocab_size = stage_with_metric(stage, ordered, F.count("*"))
    # This window processes only one row per sorted partition, regardless of the vocabulary size.
    offset = F.sum("count").over(
        Window.partitionBy(F.col("run") >= 0).orderBy("run")
    ) - F.col("count")
    partition_offsets = (
        values.groupBy("run").count().select("run", offset.alias("start"))
    )
    index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("run").orderBy(column))
        - 1
    )
    return (
        stage(
            values.join(partition_offsets, "run").select(
                column, index.cast("int").alias("index")
            )
        ),
        vocab_size,
    )


def label_vectors(reads: DataFrame, rank: Rank | str) -> DataFrame:
    """Build a ``features`` vector per sample, with one entry per label at ``rank`` and one for unassigned taxa."""
    totals = stage(
        cells(reads.withColumnRenamed(Rank.of(rank).column, "label"), ["label"])
    )
    labels, vocab_size = vocabulary(totals, "label")
    indexed = lookup(totals, labels, "label", "left").withColumn(
        "index", F.zeroifnull(F.col("index") + 1)
    )
    return _assemble_vectors(indexed, max(vocab_size + 1, 2))


def hashed_vectors(
    reads: DataFrame, ranks: Sequence[Rank], n_features: int
) -> DataFrame:
    """Build a ``features`` vector per sample by hashing the labels at ``ranks`` into ``n_features`` buckets."""
    indices = F.array(
        *[hash_bucket(n_features, F.lit(rank.name), rank.column) for rank in ranks]
    )
    lineages = cells(reads.withColumn("indices", indices), ["indices"])
    return _assemble_vectors(
        cells(lineages.withColumn("index", F.explode("indices")), ["index"]), n_features
    )


def _assemble_vectors(entries: DataFrame, n_features: int) -> DataFrame:
    """Build an MLlib ``features`` vector and a plain ``sparse`` struct per sample (at most ``n_features`` entries)."""
    samples = entries.groupBy(*SAMPLE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("index", "abundance"))).alias("entries"),
        F.sum("abundance").alias("depth"),
    )
    # Round to remove floating-point noise that depends on the order in which the reads were summed.
    values = F.transform(
        "entries.abundance",
        lambda abundance: F.round(F.sqrt(abundance / F.col("depth")), 12),
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(n_features),
        "indices": F.col("entries.index"),
        "values": values,
    }
    sparse = F.struct(*[value.alias(name) for name, value in fields.items()])
    # A JSON round trip is the only way to build a sparse vector from columns without leaving the JVM.
    parsed = F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType([StructField("vector", VectorUDT())]),
    )
    return samples.select(
        *SAMPLE_KEY,
        parsed.vector.alias("features"),
        sparse.dropFields("type").alias("sparse"),
    )
