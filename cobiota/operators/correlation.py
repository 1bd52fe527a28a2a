"""Correlations between taxon abundances, and between abundances and environmental measurements.

Missing entries are implicit zeros. They are accounted for through the sample count and are never materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.pairs import ordered_pair, swap_columns_when
from cobiota.operators.abundance import (
    TAXON_KEY,
    composition,
    positive_counts,
    reads_by_word,
    study_sizes,
    with_sample_facts,
)
from cobiota.operators.edges import ENDS, drop_self_loops
from cobiota.operators.metadata import SAMPLE_KEY, sample_keys
from cobiota.plans.placement import PartitionStrategy
from cobiota.plans.scratch import stage
from cobiota.plans.sizing import stage_by_group_size
from cobiota.schema import Rank


def _sparse_moments(value_column: str) -> list[Column]:
    return [
        F.count("*").alias("present"),
        F.avg(value_column).alias("mean"),
        F.var_pop(value_column).alias("variance"),
        (F.min(value_column) == F.max(value_column)).alias("level"),
    ]


def _deviation_norm_with_zeros(n: Column) -> Column:
    """Return the L2 norm of ``n`` mean-centered values, including implicit zeros, or null if all are equal.

    Combining the variances of the stored values and the zeros avoids the cancellation of subtracting two large sums.
    """
    n_present, mean = F.col("present"), F.col("mean")
    sum_of_squares = (
        n_present * F.col("variance") + mean * mean * n_present * (n - n_present) / n
    )
    return F.when((n_present < n) | ~F.col("level"), F.sqrt(sum_of_squares))


def _pearson(co_deviation: Column, norm_product: Column) -> Column:
    return F.round(F.try_divide(co_deviation, norm_product), 9).alias("correlation")


def edge_abundance_correlation(
    counts: DataFrame, samples: DataFrame, taxonomy: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of each pair of taxa linked in a study's networks, over all of its samples.

    Only samples containing both taxa contribute to the sum of products. Each pair is joined to blocks of samples
    rather than individual samples, starting from its rarer taxon, so the cost of a pair with a ubiquitous hub is
    bounded by the rarer taxon's block count.
    """
    tables = [
        positive_counts(counts).select(*TAXON_KEY, "sample_id", "abundance"),
        samples.select(*SAMPLE_KEY),
        taxonomy.select(*TAXON_KEY),
        drop_self_loops(edges).select("study_id", *ENDS),
    ]
    return stage_by_group_size(
        _linked_correlations,
        "study_id",
        [df.dropna(subset="study_id") for df in tables],
    )


def _linked_correlations(
    counts: DataFrame,
    samples: DataFrame,
    taxonomy: DataFrame,
    links: DataFrame,
    placement: PartitionStrategy,
) -> DataFrame:
    abundances = reads_by_word(counts, samples, "number", placement=placement).agg(
        F.sum("abundance").alias("x")
    )
    abundance_map = F.map_from_entries(F.collect_list(F.struct("number", "x")))
    blocks = placement.stage(
        abundances.groupBy(*TAXON_KEY, "word").agg(abundance_map.alias("x"))
    )
    taxon_stats = placement.stage(
        placement.lookup(
            taxonomy, _taxon_summaries(blocks, samples, placement), TAXON_KEY, "left"
        )
    )

    pairs = links.distinct()
    for endpoint in ENDS:
        endpoint_stats = taxon_stats.toDF(
            "study_id",
            endpoint,
            f"{endpoint}_present",
            f"{endpoint}_total",
            f"{endpoint}_spread",
        )
        pairs = placement.lookup(pairs, endpoint_stats, ["study_id", endpoint])
    pairs = pairs.withColumns(
        swap_columns_when(F.col("source_present") > F.col("target_present"))
    ).select(
        "study_id",
        *ENDS,
        (F.col("source_total") * F.col("target_total")).alias("by_chance"),
        (F.col("source_spread") * F.col("target_spread")).alias("spreads"),
    )
    pair_blocks = placement.lookup(
        pairs,
        blocks.toDF("study_id", "source", "word", "x"),
        ["study_id", "source"],
        "left",
    )
    pair_blocks = placement.lookup(
        pair_blocks,
        blocks.toDF("study_id", "target", "word", "y"),
        ["study_id", "target", "word"],
        "left",
    )

    dot_product = F.aggregate(
        "shared", F.lit(0.0), lambda acc, i: acc + F.col("x")[i] * F.col("y")[i]
    )
    correlation = _pearson(
        F.zeroifnull(F.sum("products")) - F.max("by_chance"), F.max("spreads")
    )
    return (
        pair_blocks.withColumn(
            "shared", F.array_intersect(F.map_keys("x"), F.map_keys("y"))
        )
        .withColumns({"products": dot_product, **ordered_pair()})
        .groupBy("study_id", *ENDS)
        .agg(F.zeroifnull(F.sum(F.array_size("shared"))).alias("n_both"), correlation)
    )


def _taxon_summaries(
    blocks: DataFrame, samples: DataFrame, placement: PartitionStrategy
) -> DataFrame:
    """Compute abundance statistics per taxon.

    ``total`` is divided by sqrt(n), so the product of two totals is the expected sum of products under independence.
    """
    moments = (
        blocks.select(*TAXON_KEY, F.explode("x"))
        .groupBy(*TAXON_KEY)
        .agg(*_sparse_moments("value"))
    )
    return placement.lookup(
        moments, study_sizes(sample_keys(samples)), ["study_id"]
    ).select(
        *TAXON_KEY,
        "present",
        (F.col("mean") * F.col("present") / F.sqrt("n")).alias("total"),
        _deviation_norm_with_zeros(F.col("n")).alias("spread"),
    )


def gradient_correlation(
    reads: DataFrame, measurements: DataFrame, rank: Rank | str
) -> DataFrame:
    """Compute the Pearson correlation of each label's relative abundance with a measurement, over samples with both.

    ``measurements`` has one ``value`` per sample. A label's relative abundance is 0 in samples where it is absent.
    """
    shares = stage(with_sample_facts(composition(reads, rank), measurements))
    gradient_stats = (
        shares.select(*SAMPLE_KEY, "value")
        .distinct()
        .agg(*_sparse_moments("value"))
        .first()
    )
    gradient_norm = (
        None
        if gradient_stats.level in (True, None)
        else (gradient_stats.variance * gradient_stats.present) ** 0.5
    )

    co_deviation = F.sum(
        F.col("share") * (F.col("value") - F.lit(gradient_stats.mean))
    ).alias("co_deviation")
    label_stats = (
        shares.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(co_deviation, *_sparse_moments("share"))
    )
    norm_product = _deviation_norm_with_zeros(F.lit(gradient_stats.present)) * F.lit(
        gradient_norm
    )
    return label_stats.select(
        "label",
        F.col("present").alias("n_present"),
        _pearson(F.col("co_deviation"), norm_product),
    )
